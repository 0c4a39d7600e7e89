"""Tests that query results stay correct when shuffle output is lost mid-read."""

import pytest

from lodgeclime.llm import queries
from tests.llm.support import make_document, generate_text, write_corpus
from tests.support import to_sorted_tuples

QUERIES = [
    queries.packed_pieces,
    queries.best_matching_vectors,
    queries.quality_rule_verdicts,
    queries.token_file_contents,
    queries.near_duplicate_groups,
    queries.archived_pages,
]


@pytest.fixture(scope="module")
def repetitive_corpus(tmp_path_factory):
    """Write tables in which a third of the rows duplicate one row and differ only by position."""
    ids = [*range(40), *[7] * 20]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[make_document(n, generate_text(n)) for n in ids],
        embeddings=[(n, [n % 5 / 4, n % 3 - 1.0]) for n in ids],
        pages=[(n, "https://example.org/", generate_text(n)) for n in ids],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", QUERIES)
def test_shuffle_output_loss_does_not_drop_or_duplicate_rows(
    spark, repetitive_corpus, query
):
    result = query(spark, repetitive_corpus)
    expected = result.select("*").collect()
    row_iterator = result.toLocalIterator()
    first_row = next(row_iterator)
    # Simulate executor loss between partition fetches. In local mode the only executor's ID is "driver".
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    assert to_sorted_tuples([first_row, *row_iterator]) == to_sorted_tuples(expected)
