"""Relations as lazy DataFrames derived directly from the raw tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import Tables
from tillhouse.plans.relations import RELATIONS, Project
from tillhouse.plans.warehouse import Warehouse
from tillhouse.scratch import materialize
from tillhouse.sources.tables import Sources


class LiveRelations:
    """Resolves relations and raw tables by name without publishing anything.

    A report built on these compiles to a single query plan, so Spark prunes unused columns and
    tables. Relations that exist in the ``published`` warehouse are read from there instead. Those
    in ``reused`` are materialized once, for jobs that read them repeatedly.
    """

    def __init__(
        self,
        sources: Tables,
        project: Project = RELATIONS,
        published: Warehouse | None = None,
        reused: Collection[str] = (),
    ):
        self._sources = sources
        self._project = project
        self._published = published
        self._reused = reused
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._derive(name)
        return self._frames[name]

    def store_once(self, name: str, columns: Collection[str]) -> LiveRelations:
        """Eagerly materialize ``columns`` of a relation for later reads, including downstream ones.

        Reading any other column raises an error. Returns ``self`` for chaining.
        """
        df = self[name]
        error_cols = {
            column: F.raise_error(f"{name}.{column} was not stored").cast(dtype)
            for column, dtype in df.dtypes
            if column not in columns
        }
        self._frames[name] = materialize(df.select(*columns)).withColumns(error_cols)
        return self

    def _derive(self, name: str) -> DataFrame:
        if name not in self._project:
            return self._sources[name]
        if self._published and name in self._published:
            return self._published[name]
        relation = self._project[name]
        df = relation.define(*[self[upstream] for upstream in relation.inputs])
        return materialize(df) if name in self._reused else df


def load_live_relations(
    spark: SparkSession, data_dir: str, reused: Collection[str] = ()
) -> LiveRelations:
    """Return ``LiveRelations`` backed by the raw tables in ``data_dir``."""
    return LiveRelations(Sources(spark, data_dir), reused=reused)
