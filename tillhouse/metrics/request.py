"""Metric requests, validated against the catalog before any data is read."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column

from tillhouse.metrics.catalog import (
    MODELS,
    Join,
    Metric,
    get_dimensions,
    get_time_grains,
)
from tillhouse.plans.columns import COLUMNS

Condition = Callable[[Column], Column]


class RequestError(ValueError):
    """Raised when a request references an undeclared name or has inconsistent arguments."""


@dataclass(frozen=True)
class Field:
    """A dimension or metric of a relation, with its output column alias."""

    relation: str
    name: str
    alias: str

    @property
    def metric(self) -> Metric:
        return MODELS[self.relation].metrics[self.name]

    def type_of(self, column: str) -> str:
        return COLUMNS[self.relation][column]


class MetricRequest:
    """A request for metrics of a ``relation``, grouped by ``dimensions`` and ``time`` ``grains``.

    Reference a field of a related table as ``table.field``. Its output column uses the unqualified
    name, or ``table_field`` on a name collision. ``filters`` maps dimensions to conditions; a
    filter on a related table keeps only rows that have a match in that table.
    """

    def __init__(
        self,
        relation: str,
        metrics: Sequence[str],
        dimensions: Sequence[str] = (),
        time: str | None = None,
        grains: Sequence[str] = (),
        filters: Mapping[str, Condition] | None = None,
    ):
        _require_declared("relation", relation, MODELS)
        if not metrics:
            raise RequestError("a request needs at least one metric")
        if bool(time) != bool(grains):
            raise RequestError("a time column and its grains are given together")
        self.relation = relation
        self.time = self._dimension(time) if time else None
        self.grains = self._finest_first(grains)
        self.filters = [
            (self._dimension(name), condition)
            for name, condition in (filters or {}).items()
        ]
        fields = self._named_apart(
            [*map(self._dimension, dimensions), *map(self._metric, metrics)]
        )
        self.dimensions = fields[: len(dimensions)]
        self.metrics = fields[len(dimensions) :]

    @property
    def joins(self) -> dict[str, Join]:
        """The joins this request requires, keyed by related table."""
        fields = [
            *self.dimensions,
            *self.metrics,
            *(field for field, _ in self.filters),
            self.time,
        ]
        used_relations = {field.relation for field in fields if field}
        return {
            name: join
            for name, join in MODELS[self.relation].joins.items()
            if name in used_relations
        }

    def _field(self, field_ref: str) -> Field:
        relation, _, name = field_ref.rpartition(".")
        if relation not in ("", self.relation):
            _require_declared(
                f"table related to {self.relation}",
                relation,
                MODELS[self.relation].joins,
            )
        return Field(relation or self.relation, name, name)

    def _dimension(self, field_ref: str) -> Field:
        field = self._field(field_ref)
        _require_declared(
            f"dimension of {field.relation}", field.name, get_dimensions(field.relation)
        )
        return field

    def _metric(self, field_ref: str) -> Field:
        field = self._field(field_ref)
        _require_declared(
            f"metric of {field.relation}", field.name, MODELS[field.relation].metrics
        )
        return field

    def _finest_first(self, grains: Sequence[str]) -> list[str]:
        supported_grains = (
            get_time_grains(self.time.relation, self.time.name) if self.time else ()
        )
        for grain in grains:
            _require_declared(f"grain of {self.time.name}", grain, supported_grains)
        return [grain for grain in supported_grains if grain in grains]

    def _named_apart(self, fields: list[Field]) -> list[Field]:
        if len(set(fields)) < len(fields):
            raise RequestError("a field is requested twice")
        name_counts = Counter(field.name for field in fields)
        return [
            (
                replace(field, alias=f"{field.relation}_{field.name}")
                if name_counts[field.name] > 1 and field.relation != self.relation
                else field
            )
            for field in fields
        ]


def _require_declared(kind: str, name: str, declared_names: Collection[str]) -> None:
    if name not in declared_names:
        raise RequestError(
            f"{name!r} is not a declared {kind}; there are: {', '.join(declared_names)}"
        )
