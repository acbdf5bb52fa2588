"""Build orchestration: publish relations in dependency order, test them, and record the results."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.select import Select
from tillhouse.plans.live import LiveRelations
from tillhouse.plans.manifest import (
    find_changed_relations,
    definition_hash,
    manifest_of,
    with_dependents,
)
from tillhouse.plans.relations import DAILY, RELATIONS, VIEW, Project, Relation
from tillhouse.plans.warehouse import PRD, Warehouse
from tillhouse.quality.checks import summarize
from tillhouse.schema import require_columns
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.tables import Sources
from tillhouse.storage.store import MissingTableError

log = logging.getLogger(__name__)

# Long enough to cover a same-day retry, but short enough that each daily run rebuilds everything.
MAX_REUSE_AGE = timedelta(hours=12)

BUILT = "built"
REUSED = "reused"
DEFERRED = "deferred"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class CheckResult:
    """Result of one data test: 'pass', 'fail' or 'skipped'. ``failures`` is None if skipped."""

    column_name: str
    test: str
    status: str
    failures: int | None


@dataclass(frozen=True)
class BuildOutcome:
    """Build result for a single relation."""

    action: str
    tests: list[CheckResult] = field(default_factory=list)
    seconds: float = 0.0
    error: str | None = None

    @property
    def tests_run(self) -> int:
        return sum(test.status != SKIPPED for test in self.tests)

    @property
    def tests_failed(self) -> int:
        return sum(test.status == "fail" for test in self.tests)

    @property
    def is_sound(self) -> bool:
        """Whether downstream relations can be built from this one."""
        return self.action not in (FAILED, SKIPPED) and not self.tests_failed


class BuildFailed(RuntimeError):
    """Raised when a relation fails to build or fails a test. ``outcomes`` covers all relations."""

    def __init__(self, outcomes: dict[str, BuildOutcome]):
        error_messages = [
            f"{name}: {outcome.error or f'{outcome.tests_failed} of its tests failed'}"
            for name, outcome in outcomes.items()
            if outcome.action == FAILED or outcome.tests_failed
        ]
        super().__init__("; ".join(error_messages))
        self.outcomes = outcomes


def build(
    sources: Sources,
    warehouse: Warehouse,
    project: Project = DAILY,
    select: Collection[str] | None = None,
    defer_to: Warehouse | None = None,
    now: datetime | None = None,
) -> dict[str, BuildOutcome]:
    """Build and test the project's relations in a warehouse, and return the outcome of each.

    If a relation fails to build or fails a test, its downstream relations are skipped. The rest
    are still built, the run is recorded, and ``BuildFailed`` is raised at the end.

    Inputs outside the project or ``select`` are read from ``defer_to`` (default: ``warehouse``)
    if they are published there, and computed on the fly otherwise.

    Production reuses relations built within ``MAX_REUSE_AGE`` from the same definition and inputs,
    but always reruns their tests. Its manifest is updated only when the whole project succeeds.
    """
    selected = set(project if select is None else select)
    dependencies = set().union(*[relation.needs for relation in project.values()])
    if (
        unknown := (selected | dependencies.difference(RELATIONS, RAW_TABLES))
        - project.keys()
    ):
        raise MissingTableError(
            f"the project has no relation {', '.join(sorted(unknown))}"
        )
    run = _BuildRun(
        sources, warehouse, project, selected, defer_to, now or datetime.now(UTC)
    )
    outcomes = run.execute()

    succeeded = all(outcome.is_sound for outcome in outcomes.values())
    warehouse.runs.append(
        {
            "started_at": run.started_at.isoformat(),
            "status": "succeeded" if succeeded else "failed",
            "relations": {name: asdict(outcome) for name, outcome in outcomes.items()},
        }
    )
    if not succeeded:
        raise BuildFailed(outcomes)
    if warehouse.target == PRD and selected == project.keys():
        warehouse.manifests.append(warehouse.manifests.latest() | manifest_of(project))
    return outcomes


def build_changes(
    sources: Sources,
    development: Warehouse,
    production: Warehouse,
    project: Project = DAILY,
) -> dict[str, BuildOutcome]:
    """Build relations that differ from the production manifest, and their dependents, in development."""
    if development.target == PRD:
        raise ValueError("proposed changes are built in a development target")
    changed = find_changed_relations(production.manifests.latest(), project)
    return build(
        sources, development, project, with_dependents(changed, project), production
    )


def build_in_sandbox(
    spark: SparkSession, data_dir: str, name: str, along_with: Iterable[str] = ()
) -> DataFrame:
    """Publish and test one relation in a sandbox warehouse, and read it back."""
    warehouse = Warehouse.sandbox(spark)
    build(Sources(spark, data_dir), warehouse, RELATIONS, select={name, *along_with})
    return warehouse[name]


class _BuildRun:
    """A single build run. Implements ``Tables``, resolving each relation to the version it uses."""

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        project: Project,
        selected: set[str],
        defer_to: Warehouse | None,
        started_at: datetime,
    ):
        self.started_at = started_at
        self._sources = sources
        self._warehouse = warehouse
        self._project = project
        self._selected = selected
        self._outcomes: dict[str, Future[BuildOutcome]] = {}
        unselected = {
            name: r
            for name, r in {**RELATIONS, **project}.items()
            if name not in selected
        }
        self._defer_to = defer_to or warehouse
        self._unselected = LiveRelations(self, unselected, published=self._defer_to)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name in self._sources:
                self._sources.verify(name)
                self._frames[name] = self._sources[name]
            else:
                tables = self._warehouse if name in self._selected else self._unselected
                self._frames[name] = tables[name]
        return self._frames[name]

    def execute(self) -> dict[str, BuildOutcome]:
        """Build the selected relations concurrently, each as soon as its dependencies finish."""
        sorter = TopologicalSorter(
            {name: self._waits_for(name) for name in self._selected}
        )
        with ThreadPoolExecutor(max_workers=len(self._project)) as pool:
            for name in sorter.static_order():
                build_relation = inheritable_thread_target(self._warehouse.spark)(
                    self._handle
                )
                self._outcomes[name] = pool.submit(build_relation, name)
        return {
            name: (
                self._outcomes[name].result()
                if name in self._selected
                else BuildOutcome(DEFERRED)
            )
            for name in self._project
        }

    def _waits_for(self, name: str) -> set[str]:
        """Return the selected relations that ``name`` depends on, directly or via unselected ones."""
        upstream = self._project[name].needs & self._project.keys()
        return (upstream & self._selected).union(
            *map(self._waits_for, upstream - self._selected)
        )

    def _handle(self, name: str) -> BuildOutcome:
        relation = self._project[name]
        skipped_tests = [
            CheckResult(c.column, c.test, SKIPPED, None) for c in relation.checks
        ]
        if not all(
            self._outcomes[upstream].result().is_sound
            for upstream in self._waits_for(name)
        ):
            return BuildOutcome(SKIPPED, skipped_tests)
        start_time = time.monotonic()
        try:
            action = self._publish(relation)
            test_results = self._test(relation)
        except Exception as error:
            log.exception("%s could not be built", name)
            return BuildOutcome(
                FAILED,
                skipped_tests,
                time.monotonic() - start_time,
                _summarize_error(error),
            )
        return BuildOutcome(action, test_results, time.monotonic() - start_time)

    def _publish(self, relation: Relation) -> str:
        fingerprint = {
            "definition": definition_hash(relation),
            "inputs": {name: self._version_of(name) for name in relation.inputs},
        }
        if self._can_reuse(relation, fingerprint):
            self._warehouse.attach(relation)
            return REUSED
        input_dfs = [self[name] for name in relation.inputs]
        layout = self._warehouse.layout_for(relation, input_dfs)
        output_df = relation.to_publish(*input_dfs, layout=layout)
        require_columns(
            relation.name, output_df, relation.columns, exact=bool(relation.columns)
        )
        metadata = {"basis": fingerprint, "built_at": self.started_at.isoformat()}
        content = self._view_text(relation) or output_df
        self._warehouse.publish(relation, content, metadata, self.started_at, layout)
        return BUILT

    def _view_text(self, relation: Relation) -> str | None:
        """Return the SQL for a view over a raw table, or None if the relation must be materialized."""
        is_sql_view = relation.materialization == VIEW and isinstance(
            relation.define, Select
        )
        if is_sql_view and relation.columns and relation.inputs[0] in self._sources:
            return relation.define.over(self._sources.sql_name(relation.inputs[0]))
        return None

    def _version_of(self, name: str) -> str | None:
        """Return the identifier of an input's current version, or None if it has none."""
        if name in self._sources:
            return self._sources.signature(name)
        warehouse = self._warehouse if name in self._selected else self._defer_to
        return warehouse.record(name).get("id")

    def _can_reuse(self, relation: Relation, fingerprint: dict) -> bool:
        if self._warehouse.target != PRD or None in fingerprint["inputs"].values():
            return False
        last_build = self._warehouse.record(relation.name)
        if last_build.get("basis") != fingerprint:
            return False
        age = self.started_at - datetime.fromisoformat(last_build["built_at"])
        return timedelta(0) <= age <= MAX_REUSE_AGE

    def _test(self, relation: Relation) -> list[CheckResult]:
        if not relation.checks:
            return []
        results = summarize(relation.name, relation.checks, self).collect()
        return [
            CheckResult(r.column_name, r.test, r.status, r.failures) for r in results
        ]


def _summarize_error(error: Exception) -> str:
    """Return the first line of an error, using the underlying Java exception for JVM errors."""
    cause = getattr(error, "java_exception", None)
    message = (
        cause.toString() if cause else f"{type(error).__name__}: {str(error).strip()}"
    )
    return message.partition("\n")[0]
