"""Tests that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import re

import pytest

from hazemill.queries import catalog
from tests.support import (
    SQL_DEFINITIONS,
    assert_same_rows,
    get_physical_plan,
    run_sql_definition,
)

QUERIES = catalog()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_DEFINITIONS])
def test_query_matches_sql_definition_without_python_udfs_or_cross_joins(
    spark, sample, name
):
    result_df = QUERIES[name](spark, sample)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
        get_physical_plan(result_df),
    )
    assert_same_rows(result_df, run_sql_definition(sample, name))
