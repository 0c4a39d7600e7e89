"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.support import DOCUMENTS_SCHEMA, make_edge_case_documents

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    carried c0 count counts first found group identity key leaf limits0 low n place row rows scope
    tokens values _key _shards a.b a`b
""".split()


@pytest.fixture
def with_clashing_columns():
    """Return a function that adds conflicting columns and a map, which Spark can't hash or compare."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return lambda df: df.select(
        "*", *extra_columns, create_map(lit(1), lit(2)).alias("tags")
    )


@pytest.fixture
def assert_clashing_columns_kept():
    def assert_preserved(df):
        rows = df.toArrow().select([*CONFLICTING_COLUMN_NAMES, "tags"]).to_pylist()
        assert rows and all(
            list(row.values()) == [*CONFLICTING_COLUMN_NAMES, [(1, 2)]] for row in rows
        )

    return assert_preserved


@pytest.fixture(scope="session")
def odd_docs(frame):
    return frame(make_edge_case_documents(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([], DOCUMENTS_SCHEMA)
