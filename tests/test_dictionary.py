"""Tests for the data dictionary's column labels and descriptions."""

from __future__ import annotations

import pytest

from tests.support.compare import connect
from tillhouse.plans.columns import COLUMNS
from tillhouse.plans.glossary import get_column_description, label_of
from tillhouse.plans.queries import column_catalog


@pytest.mark.parametrize("relation", COLUMNS)
def test_every_declared_column_has_a_unique_label_and_a_description(relation):
    assert len(set(map(label_of, COLUMNS[relation]))) == len(COLUMNS[relation])
    assert all(
        len(get_column_description(relation, column).split()) >= 5
        for column in COLUMNS[relation]
    )
