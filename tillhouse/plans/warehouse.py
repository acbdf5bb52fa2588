"""Storage and Spark catalog registration for the relations of a build target."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.glossary import get_column_description
from tillhouse.plans.relations import TABLE, Relation
from tillhouse.schema import Columns, to_ddl, quote_sql_string
from tillhouse.scratch import new_scratch_path
from tillhouse.session import known_bytes
from tillhouse.storage.files import Journal, Location
from tillhouse.storage.layouts import PERIOD, BucketedByPeriod, ByPeriod, Plain
from tillhouse.storage.store import MissingTableError, Snapshot, Store

DEV, PRD = "dev", "prd"

# Input bytes per bucket. A task joins and sorts this much in memory and writes one file per month.
BUCKET_BYTES = 12 << 20

# Production schemas are the unprefixed layer names, e.g. SILVER.fct_orders.
_SCHEMA_PREFIXES = {DEV: "dev_", PRD: ""}

# Replacing a Spark catalog entry is not atomic, so updates are serialized with a lock per name.
_CATALOG_LOCKS: dict[str, Lock] = defaultdict(Lock)


class Warehouse:
    """Stores the relations, manifests and run records of the ``dev`` or ``prd`` target.

    A table is replaced by writing to a new directory and then updating its catalog location.
    Readers see either the old or the new version, and an interrupted write has no effect.

    A table partitioned by month is registered as ``<name>_by_month``. ``<name>`` is a view that
    hides the partition column while still allowing partition pruning for single-day filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str = DEV,
        schema_prefix: str | None = None,
    ):
        if target not in _SCHEMA_PREFIXES:
            raise ValueError(
                f"the target must be one of {list(_SCHEMA_PREFIXES)}, not {target!r}"
            )
        self.spark = spark
        self.target = target
        self.folder = f"{Location(spark, str(root)).uri()}/{target}"
        self.manifests = Journal(spark, f"{self.folder}/manifests")
        self.runs = Journal(spark, f"{self.folder}/runs")
        self._schema_prefix = (
            _SCHEMA_PREFIXES[target] if schema_prefix is None else schema_prefix
        )
        self._stores: dict[str, Store] = {}

    @classmethod
    def sandbox(cls, spark: SparkSession, target: str = DEV) -> Warehouse:
        """Create an empty warehouse in scratch storage with isolated catalog schemas."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), target, f"sandbox_{target}_"
        )

    def __contains__(self, name: str) -> bool:
        return bool(self.record(name))

    def __getitem__(self, name: str) -> DataFrame:
        published = self.store(name).current()
        if not published.progress:
            raise MissingTableError(f"{name} has not been built in {self.folder}")
        if "rows" not in published:
            return self.spark.sql(published.progress["sql"])
        if isinstance(
            layout := published.layout("rows"), ByPeriod
        ) and published.folders("rows"):
            columns = published.columns("rows")
            base_path = self._home(name, published)
            if isinstance(layout, BucketedByPeriod):
                df = layout.table(self.spark, columns, base_path)
            else:
                df = self.spark.read.schema(
                    to_ddl({**columns, PERIOD: "date"})
                ).parquet(base_path)
            return df.filter(_month_partition_predicate(layout)).drop(PERIOD)
        return published["rows"]

    def store(self, name: str) -> Store:
        """Return a relation's versioned store. Except for SQL views, data is in table ``rows``."""
        if name not in self._stores:
            self._stores.setdefault(
                name, Store(self.spark, f"{self.folder}/relations/{name}")
            )
        return self._stores[name]

    def record(self, name: str) -> dict:
        """Return the metadata of the latest version, or an empty dict if none was published."""
        return self.store(name).current().progress

    def catalog_name(self, relation: Relation) -> str:
        """Return the relation's schema-qualified name."""
        return f"{self._schema_prefix}{relation.layer.lower()}.{relation.name}"

    def layout_for(self, relation: Relation, inputs: Sequence[DataFrame]) -> Plain:
        """Choose the storage layout for a relation built from the given inputs.

        It inherits the bucketing of its first input, or is bucketed once its inputs reach
        ``BUCKET_BYTES``. A smaller table is cheap to repartition by month, giving fewer files.
        """
        if not (relation.by_month_of and relation.takes("deal", "align")):
            return relation.layout
        first_input = self.store(relation.inputs[0]).current()
        if "rows" in first_input and isinstance(
            input_layout := first_input.layout("rows"), BucketedByPeriod
        ):
            bucket_key = input_layout.key
            num_buckets = input_layout.buckets
        elif relation.bucketed_by and (
            buckets_by_size := sum(map(known_bytes, inputs)) // BUCKET_BYTES
        ):
            bucket_key = relation.bucketed_by
            num_buckets = max(
                buckets_by_size, self.spark.sparkContext.defaultParallelism
            )
        else:
            return relation.layout
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        if num_buckets > max_buckets:
            return relation.layout
        return BucketedByPeriod(
            relation.by_month_of, "MONTH", key=bucket_key, buckets=num_buckets
        )

    def publish(
        self,
        relation: Relation,
        content: DataFrame | str,
        metadata: dict,
        now: datetime | None = None,
        layout: Plain | None = None,
    ) -> None:
        """Publish a DataFrame or view SQL as the relation's new version, with its ``metadata``.

        A DataFrame published as a view is also written to storage, and the view exposes it as is.
        The stored metadata gets a unique version ``id``. See ``to_publish`` for ``layout``.
        """
        with self.store(relation.name).run(from_scratch=True, now=now) as run:
            run.progress.update(metadata, id=uuid.uuid4().hex)
            if isinstance(content, str):
                run.progress["sql"] = content
            else:
                run.replace("rows", content, layout or relation.layout)
        self._register(relation, run)

    def attach(self, relation: Relation) -> None:
        """Register a published relation in the catalog of a session without a metastore."""
        self._register(relation, self.store(relation.name).current())

    def _register(self, relation: Relation, published: Snapshot) -> None:
        name = self.catalog_name(relation)
        schema = name.partition(".")[0]
        with _CATALOG_LOCKS[name]:
            location = quote_sql_string(f"{self.folder}/schemas/{schema}")
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
            if "rows" not in published:
                self._replace_view(
                    relation, relation.columns, published.progress["sql"]
                )
            elif isinstance(published.layout("rows"), ByPeriod):
                self._point_table(f"{name}_by_month", relation, published)
                view_sql = self._over_months(relation.name, published)
                self._replace_view(relation, published.columns("rows"), view_sql)
            elif relation.materialization == TABLE:
                self._point_table(name, relation, published)
            else:
                self._replace_view(
                    relation, published.columns("rows"), published.sql("rows")
                )

    def _over_months(self, name: str, published: Snapshot) -> str:
        """Return SQL that reads files directly, as partitioned tables have no atomic swap."""
        if not published.periods("rows"):
            return published.sql("rows")
        base_path = self._home(name, published)
        layout = published.layout("rows")
        return f"SELECT * FROM parquet.`{base_path}` WHERE {_month_partition_predicate(layout)}"

    def _point_table(self, name: str, relation: Relation, published: Snapshot) -> None:
        table_type = self._kind_of(name)
        location = quote_sql_string(self._home(relation.name, published))
        is_partitioned = isinstance(published.layout("rows"), ByPeriod)
        columns = [
            (column, data_type, get_column_description(relation.name, column))
            for column, data_type in published.columns("rows").items()
        ]
        if (
            table_type == "EXTERNAL"
            and not is_partitioned
            and self._listed_columns(name) == columns
        ):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        if table_type:
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
        columns_ddl = ", ".join(
            f"`{c}` {t} COMMENT {quote_sql_string(comment)}"
            for c, t, comment in columns
        )
        partition_clause = f"PARTITIONED BY ({PERIOD} date)" if is_partitioned else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} "
            f"LOCATION {location} COMMENT {quote_sql_string(relation.description)}"
        )
        if is_partitioned and published.folders("rows"):
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def _replace_view(self, relation: Relation, columns: Columns, text: str) -> None:
        name = self.catalog_name(relation)
        if self._kind_of(name) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        column_defs = (
            f"`{c}` COMMENT {quote_sql_string(get_column_description(relation.name, c))}"
            for c in columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({', '.join(column_defs)}) "
            f"COMMENT {quote_sql_string(relation.description)} "
            f"AS SELECT {', '.join(f'`{column}`' for column in columns)} FROM ({text})"
        )

    def _listed_columns(self, name: str) -> list[tuple[str, str, str]]:
        fields = self.spark.table(name).schema
        return [
            (f.name, f.dataType.simpleString(), f.metadata.get("comment", ""))
            for f in fields
        ]

    def _kind_of(self, name: str) -> str | None:
        """Return 'VIEW', 'EXTERNAL' or None if absent. Dropping either type deletes no files."""
        if not self.spark.catalog.tableExists(name):
            return None
        table_type = self.spark.catalog.getTable(name).tableType
        if table_type not in ("VIEW", "EXTERNAL"):
            raise RuntimeError(
                f"{name} is a {table_type} table, which a build will not replace"
            )
        return table_type

    def _home(self, name: str, published: Snapshot) -> str:
        """Return the base path of a version's data files or partitions."""
        paths = published.folders("rows") or [f"{self.store(name).root}/no-rows"]
        return paths[0].rsplit(f"/{PERIOD}=", 1)[0]


def _month_partition_predicate(layout: ByPeriod) -> str:
    """Return an always-true predicate that lets Spark prune partitions for a single-day filter."""
    return f"{PERIOD} <=> trunc({layout.column}, 'MONTH')"
