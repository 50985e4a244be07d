"""Check that each query with reference SQL matches DuckDB and avoids slow physical operators."""

import importlib
import importlib.util

import pytest

from tallyloom.cli import discover_commands
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    run_duckdb_sql,
)

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _iter_queries_with_sql():
    for name, query in discover_commands().items():
        sql_module_name = query.__module__.rpartition(".")[0] + ".sql"
        sql_module = importlib.util.find_spec(
            sql_module_name
        ) and importlib.import_module(sql_module_name)
        if sql := getattr(sql_module, name.upper(), None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, odd_dir, stored_plans, query, sql):
    result_df = query(spark, odd_dir)
    expected = run_duckdb_sql(sql, odd_dir)
    assert expected
    assert_same_rows(collect_dicts(result_df), expected)
    plans = "".join([*stored_plans, get_executed_plan(result_df)])
    assert not [name for name in SLOW_OPERATORS if name in plans]
