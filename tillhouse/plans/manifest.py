"""Build manifest: a snapshot of each relation's definition, used for change detection."""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from graphlib import TopologicalSorter
from numbers import Number
from types import CodeType, FunctionType

from tillhouse.functions.select import Select
from tillhouse.plans.relations import Project, Relation

_CONSTANT_TYPES = (str, Number, date, timedelta, tuple, list, dict)


def manifest_of(project: Project) -> dict[str, dict]:
    """Build a JSON-serializable manifest of each relation's metadata and definition hash."""
    return {
        name: {
            "layer": relation.layer,
            "materialization": relation.materialization,
            "inputs": list(relation.inputs),
            "columns": dict(relation.columns),
            "definition": definition_hash(relation),
        }
        for name, relation in project.items()
    }


def find_changed_relations(manifest: dict[str, dict], project: Project) -> set[str]:
    """Return the names of relations that are new or differ from a stored manifest."""
    return {
        name
        for name, entry in manifest_of(project).items()
        if manifest.get(name) != entry
    }


def with_dependents(names: Iterable[str], project: Project) -> set[str]:
    """Return the given relation names plus all of their downstream dependents."""
    selected = set(names)
    upstream = {
        name: relation.needs & project.keys() for name, relation in project.items()
    }
    for name in TopologicalSorter(upstream).static_order():
        if upstream[name] & selected:
            selected.add(name)
    return selected


def definition_hash(relation: Relation) -> str:
    """Hash a relation's declaration and source code, including the helpers it references.

    Helpers are resolved transitively within this library and the definition's own package, so
    changing a helper changes the hash of every relation that uses it.
    """
    packages = {_get_package_name(definition_hash), _get_package_name(relation.define)}
    hash_inputs = [repr(replace(relation, define=None))]
    seen = set()
    stack = [relation.define]
    while stack:
        value = stack.pop()
        if isinstance(value, Select):
            hash_inputs.append(value.over("source"))
        elif isinstance(value, _CONSTANT_TYPES):
            hash_inputs.append(repr(value))
        elif isinstance(value, partial):
            stack += [
                value.func,
                *value.args,
                *value.keywords,
                *value.keywords.values(),
            ]
        elif (
            inspect.isfunction(value)
            and _get_package_name(value) in packages
            and value not in seen
        ):
            seen.add(value)
            hash_inputs.append(inspect.getsource(value))
            stack += _get_referenced_objects(value)
    return hashlib.sha256("\n".join(hash_inputs).encode()).hexdigest()


def _get_package_name(func: Callable) -> str:
    return getattr(func, "func", func).__module__.partition(".")[0]


def _get_referenced_objects(func: FunctionType) -> list[object]:
    """Return the globals, module attributes, closure values and defaults a function references."""
    names = list(_iter_referenced_names(func.__code__))
    global_values = [func.__globals__.get(name) for name in names]
    module_attrs = [
        vars(m).get(name)
        for m in filter(inspect.ismodule, global_values)
        for name in names
    ]
    closure_values = [cell.cell_contents for cell in func.__closure__ or ()]
    return [*global_values, *module_attrs, *closure_values, *(func.__defaults__ or ())]


def _iter_referenced_names(code: CodeType) -> Iterator[str]:
    yield from code.co_names
    for nested_code in filter(inspect.iscode, code.co_consts):
        yield from _iter_referenced_names(nested_code)
