"""Compare every query that has reference SQL against DuckDB on the sample tables."""

import pytest

from lodgeclime.registry import discover_queries
from tests.support import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if get_reference_sql(name)]
)
def test_query_matches_sql(query_result, tables, name):
    assert (
        assert_matches_sql(query_result(name), tables, get_reference_sql(name)).num_rows
        > 0
    )
