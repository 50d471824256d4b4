"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from simrec import queries
from tests.support import assert_matches_sql


def collect_query_sql_pairs() -> list:
    """Pair each query function with the matching uppercase constant in its ``_sql`` module."""
    modules = {
        module_info.name: importlib.import_module(
            f"{queries.__name__}.{module_info.name}"
        )
        for module_info in pkgutil.iter_modules(queries.__path__)
    }
    return [
        pytest.param(function, statement, id=name)
        for module_name, module in modules.items()
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and "data_dir" in function.__annotations__
        and (
            statement := getattr(modules.get(f"{module_name}_sql"), name.upper(), None)
        )
    ]


pytestmark = pytest.mark.parametrize("query, statement", collect_query_sql_pairs())


def test_matches_sql_on_realistic_tables(spark, small_dir, query, statement):
    assert_matches_sql(query(spark, small_dir), small_dir, statement)


def test_matches_sql_on_edge_case_tables(
    spark, awkward_dir, many_tasks, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    assert_matches_sql(query(spark, empty_dir), empty_dir, statement)
