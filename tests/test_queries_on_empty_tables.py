"""Test that every query succeeds on empty input tables."""

import pytest

from lodgeclime.registry import discover_queries
from tests.support import assert_matches_sql, get_reference_sql, write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if get_reference_sql(name)]
)
def test_query_matches_sql(query_result, tables, name):
    assert_matches_sql(query_result(name), tables, get_reference_sql(name))


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if not get_reference_sql(name)]
)
def test_query_without_sql_returns_no_rows(query_result, name):
    assert query_result(name).num_rows == 0
