"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.directory import all_queries
from tillhouse.incremental.deliveries import merge_into_raw
from tillhouse.incremental.fingerprints import changed_days
from tillhouse.incremental.jobs import REFRESH_JOBS
from tillhouse.incremental.logs import publish_views
from tillhouse.incremental.products import merge_delivery
from tillhouse.marts.states import current_orders
from tillhouse.metrics.answer import compute_metrics
from tillhouse.metrics.catalog import MODELS, get_time_grains
from tillhouse.metrics.request import Condition, MetricRequest, RequestError
from tillhouse.operators.changes import changed_columns
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.plans.build import BUILT, BuildFailed, BuildOutcome, build, build_changes
from tillhouse.plans.dictionary import (
    COLUMN_CATALOG,
    METRIC_CATALOG,
    publish_dictionary,
)
from tillhouse.plans.glossary import get_column_description
from tillhouse.plans.live import LiveRelations
from tillhouse.plans.manifest import with_dependents
from tillhouse.plans.relations import PROJECTS, RELATIONS
from tillhouse.plans.warehouse import DEV, PRD, Warehouse
from tillhouse.schema import SchemaError
from tillhouse.session import get_spark
from tillhouse.sources.delivery import load_delivery
from tillhouse.sources.seeds import load_seeds
from tillhouse.sources.tables import Sources
from tillhouse.storage.expiry import KEEP_FOR, expire
from tillhouse.storage.store import MissingTableError, Store
from tillhouse.streaming.jobs import STREAM_JOBS

_READ_PUBLISHED_HELP = (
    "read dimensions and rates from this warehouse instead of deriving them"
)

_PUBLISHABLE = (*RELATIONS.values(), COLUMN_CATALOG, METRIC_CATALOG)

_SHARED_OPTIONS = {
    "--data": {"required": True, "help": "folder of the raw tables"},
    "--warehouse": {"required": True, "help": "folder that holds the targets"},
    "--store": {"required": True, "help": "folder for this job's tables and progress"},
    "--target": {"choices": (DEV, PRD), "default": DEV},
    "--project": {
        "choices": PROJECTS,
        "default": "daily",
        "help": "which relations to build",
    },
    "--seeds": {
        "help": "folder of raw_<dataset>.csv files that stand in for those raw tables"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 for a failed build or an invalid request."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (BuildFailed, MissingTableError, RequestError, SchemaError) as error:
        if isinstance(error, BuildFailed):
            _print_outcomes(error.outcomes)
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *shared_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for option in shared_options:
            sub.add_argument(option, **_SHARED_OPTIONS[option])
        return sub

    sub = add_command(
        "build", _build, "--data", "--warehouse", "--target", "--project", "--seeds"
    )
    sub.add_argument(
        "--select",
        nargs="+",
        choices=RELATIONS,
        metavar="RELATION",
        help="build only these relations and their dependents",
    )
    add_command(
        "check-changes", _check_changes, "--data", "--warehouse", "--project", "--seeds"
    )
    add_command("load-csv", _load_csv, "--data", "--store")
    add_command(
        "build-delivery",
        _build_delivery,
        "--data",
        "--store",
        "--warehouse",
        "--target",
    )
    add_command("catalog", _catalog, "--warehouse", "--target", "--project", "--output")
    add_command("merge-products", _merge_products, "--data", "--store")
    add_command("changed-days", _changed_days, "--data", "--store", "--output")

    sub = add_command("refresh", _refresh, "--data", "--store", "--target")
    sub.add_argument(
        "--warehouse", help=f"{_READ_PUBLISHED_HELP}, and serve the job's views there"
    )
    sub.add_argument("job", choices=REFRESH_JOBS)
    sub.add_argument(
        "--until", type=datetime.fromisoformat, help="skip arrivals from then on"
    )
    sub.add_argument(
        "--reprice", nargs="+", metavar="SKU", help="restate a fact for these too"
    )

    sub = add_command("stream", _stream, "--data", "--store", "--target")
    sub.add_argument("--warehouse", help=_READ_PUBLISHED_HELP)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    sub.add_argument("--files-per-batch", type=int)

    add_command("show", _show, "--store", "--output").add_argument("table")
    add_command("compact", _compact, "--store")

    sub = add_command("expire", _expire, "--target")
    location_group = sub.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--store", help="a job's folder")
    location_group.add_argument("--warehouse", help="a folder that holds targets")
    sub.add_argument(
        "--days", type=int, default=KEEP_FOR.days, help="how long versions are kept"
    )

    sub = add_command("metrics", _metrics, "--warehouse", "--target", "--output")
    sub.add_argument("relation")
    sub.add_argument("metrics", nargs="+")
    sub.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    sub.add_argument("--time", metavar="DIMENSION")
    sub.add_argument("--grains", nargs="+", default=[], metavar="GRAIN")
    sub.add_argument(
        "--where",
        nargs="+",
        default=[],
        type=_parse_equality_filter,
        metavar="DIMENSION=VALUE",
    )

    add_command("describe", _describe).add_argument(
        "relation", choices=MODELS, metavar="RELATION"
    )
    add_command("sql", _sql, "--warehouse", "--target", "--output").add_argument(
        "statement"
    )
    sub = add_command("query", _query, "--data", "--output")
    sub.add_argument("name", choices=all_queries(), metavar="NAME")
    sub.add_argument(
        "--prepaid", type=float, help="for remaining_balance_daily: the amount paid"
    )
    sub.add_argument(
        "--as-of", type=date.fromisoformat, help="for dq_load_volumes: the last day"
    )
    add_command("list", _list)
    return parser


def _build(args: argparse.Namespace) -> None:
    """Build, test and publish a project (all three layers by default)."""
    warehouse = Warehouse(get_spark(), args.warehouse, args.target)
    project = PROJECTS[args.project]
    selection = args.select and with_dependents(args.select, project)
    _print_outcomes(
        build(_seeded_sources(args, warehouse), warehouse, project, selection)
    )


def _check_changes(args: argparse.Namespace) -> None:
    """Build modified relations in dev and report which columns differ from production."""
    spark = get_spark()
    development, production = (
        Warehouse(spark, args.warehouse, target) for target in (DEV, PRD)
    )
    sources = _seeded_sources(args, development)
    project = PROJECTS[args.project]
    outcomes = build_changes(sources, development, production, project)
    _print_outcomes(outcomes)
    for name, outcome in outcomes.items():
        if outcome.action == BUILT and name in production:
            diff_columns = changed_columns(production[name], development[name])
            print(
                f"{name} differs from production in: {', '.join(diff_columns) or 'nothing'}"
            )


def _load_csv(args: argparse.Namespace) -> None:
    """Load the CSV delivery into typed tables and quarantine invalid lines."""
    spark = get_spark()
    store = Store(spark, args.store)
    load_delivery(Sources(spark, args.data)["csv_lines"], store)
    store["files"].groupBy("dataset").sum("accepted", "rejected").show(truncate=False)


def _build_delivery(args: argparse.Namespace) -> None:
    """Merge the CSV delivery into stored copies of the raw tables, and build the mart from them."""
    spark = get_spark()
    merged = merge_into_raw(Store(spark, args.store), Sources(spark, args.data))
    _print_outcomes(
        build(merged, Warehouse(spark, args.warehouse, args.target), PROJECTS["sales"])
    )


def _catalog(args: argparse.Namespace) -> None:
    """Publish the data dictionary of a built project and show its column catalog."""
    warehouse = Warehouse(get_spark(), args.warehouse, args.target)
    publish_dictionary(warehouse, PROJECTS[args.project])
    _write_or_show(warehouse[COLUMN_CATALOG.name], args.output)


def _merge_products(args: argparse.Namespace) -> None:
    """Merge incoming products into the stored product table."""
    spark = get_spark()
    merged_df = merge_delivery(Store(spark, args.store), Sources(spark, args.data))
    merged_df.groupBy("action").count().show()


def _changed_days(args: argparse.Namespace) -> None:
    """List the days whose orders have changed since the last run."""
    spark = get_spark()
    orders_df = current_orders(Sources(spark, args.data)["raw_orders"])
    _write_or_show(
        changed_days(Store(spark, args.store), orders_df).filter("changed"), args.output
    )


def _refresh(args: argparse.Namespace) -> None:
    """Run an incremental job once."""
    spark = get_spark()
    warehouse = args.warehouse and Warehouse(spark, args.warehouse, args.target)
    tables = LiveRelations(Sources(spark, args.data), published=warehouse)
    store = Store(spark, args.store)
    job = REFRESH_JOBS[args.job]
    if args.reprice:
        if "reprice" not in inspect.signature(job).parameters:
            raise RequestError(f"{args.job} holds no prices")
        job = partial(
            job,
            reprice=create_small_dataframe(
                spark, list(zip(args.reprice)), "product_id string"
            ),
        )
    job(store, tables, args.until)
    if warehouse:
        publish_views(store, warehouse)
    _print_progress(store)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job."""
    spark = get_spark()
    sources = Sources(spark, args.data)
    store = Store(spark, args.store)
    warehouse = args.warehouse and Warehouse(spark, args.warehouse, args.target)
    STREAM_JOBS[args.job].run(
        sources, store, args.files_per_batch, args.every, warehouse
    )
    _print_progress(store)


def _show(args: argparse.Namespace) -> None:
    """Read a table from a job's store."""
    _write_or_show(Store(get_spark(), args.store)[args.table], args.output)


def _compact(args: argparse.Namespace) -> None:
    """Compact each table in a store, dropping superseded rows, and print the output paths."""
    with Store(get_spark(), args.store).run() as run:
        for name in run:
            run.compact(name)
    for name in run:
        for folder in run.folders(name):
            print(f"{name:34}{folder}")


def _expire(args: argparse.Namespace) -> None:
    """Expire old versions, and list the folders that can now be removed."""
    if args.store:
        stores = [Store(get_spark(), args.store)]
    else:
        warehouse = Warehouse(get_spark(), args.warehouse, args.target)
        stores = [warehouse.store(relation.name) for relation in _PUBLISHABLE]
    for store in stores:
        for folder in expire(store, keep_for=timedelta(args.days)).unused:
            print(folder)


def _metrics(args: argparse.Namespace) -> None:
    """Compute the requested metrics from a built warehouse."""
    request = MetricRequest(
        args.relation, args.metrics, args.by, args.time, args.grains, dict(args.where)
    )
    df = compute_metrics(request, Warehouse(get_spark(), args.warehouse, args.target))
    _write_or_show(df if args.output else df.orderBy(*df.columns), args.output)


def _describe(args: argparse.Namespace) -> None:
    """Show a relation's inputs, columns, tests, time grains, metrics and joins."""
    relation = RELATIONS[args.relation]
    model = MODELS[args.relation]
    print(relation.description)
    print(
        f"{relation.materialization} in {relation.layer}, from {', '.join(relation.inputs)}"
    )
    for column, data_type in relation.columns.items():
        tests = [check.test for check in relation.checks if check.column == column]
        print(
            f"column  {column:36}{data_type}",
            *tests,
            *get_time_grains(relation.name, column),
        )
        print(f"{'':10}{get_column_description(relation.name, column)}")
    for name, metric in model.metrics.items():
        print(f"metric  {name:36}{metric.kind} of {metric.column}")
    for name, join in model.joins.items():
        print(f"related {name:36}by {join.key}")


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement over the published layers."""
    warehouse = Warehouse(get_spark(), args.warehouse, args.target)
    for relation in _PUBLISHABLE:
        is_registered = warehouse.spark.catalog.tableExists(
            warehouse.catalog_name(relation)
        )
        if relation.name in warehouse and not is_registered:
            warehouse.attach(relation)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query on the raw tables."""
    query = all_queries()[args.name]
    cli_options = {"prepaid": args.prepaid, "as_of": args.as_of}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported_options := options.keys() - inspect.signature(query).parameters:
        raise RequestError(
            f"{args.name} takes no {', '.join(sorted(unsupported_options))}"
        )
    _write_or_show(query(get_spark(), args.data, **options), args.output)


def _list(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _seeded_sources(args: argparse.Namespace, warehouse: Warehouse) -> Sources:
    spark = warehouse.spark
    seeds = args.seeds and load_seeds(
        args.seeds, Store(spark, f"{warehouse.folder}/seeds")
    )
    return Sources(spark, args.data, seeds)


def _parse_equality_filter(written: str) -> tuple[str, Condition]:
    dimension, separator, value = written.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"{written!r} is not of the form DIMENSION=VALUE"
        )
    return dimension, lambda column: column == value


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _print_progress(store: Store) -> None:
    for name, value in store.current().progress.items():
        if name != "files_read":
            print(f"{name:34}{value}")


def _print_outcomes(outcomes: dict[str, BuildOutcome]) -> None:
    for name, outcome in outcomes.items():
        passed = outcome.tests_run - outcome.tests_failed
        test_summary = (
            f"{passed} of {outcome.tests_run} tests passed" if outcome.tests_run else ""
        )
        print(
            f"{outcome.seconds:8.1f}s  {name:34}{outcome.action:10}{test_summary}".rstrip()
        )
