"""Tests for data mixing: hand-computed hierarchical budgets and exact prefix sampling per leaf."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lodgeclime.llm import queries, recipe
from lodgeclime.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_to_weights
from tests.llm.support import DOCUMENTS_SCHEMA, make_document, split_words
from tests.support import assert_same_rows, physical_plan, to_sorted_tuples

AVAILABLE_TOKENS = {
    ("web", "a"): 1000,
    ("web", "b"): 100,
    ("web", None): 1000,
    ("books", "a"): 200,
}


@pytest.fixture
def budgets(frame):
    def allocate(budget, max_epochs=1, source_weights=None):
        leaves = [
            (json.dumps(path), tokens) for path, tokens in AVAILABLE_TOKENS.items()
        ]
        levels = [
            MixtureLevel("domain", {"web": 3}),
            MixtureLevel("source", source_weights or {}),
        ]
        allocations = allocate_leaf_budgets(
            frame(leaves, "leaf string, supply long"), levels, budget, max_epochs
        )
        budget_by_path = {
            tuple(json.loads(row.leaf)): row.budget for row in allocations.collect()
        }
        return [budget_by_path.get(path) for path in AVAILABLE_TOKENS]

    return allocate


def test_shortfall_is_redistributed_to_siblings_before_other_branches(budgets):
    assert budgets(400) == [100, 100, 100, 100]
    assert budgets(800) == [250, 100, 250, 200]
    assert budgets(1600) == [650, 100, 650, 200]


def test_leaf_budgets_are_capped_by_max_epochs_even_if_total_is_unmet(
    budgets, either_size
):
    assert budgets(10**6, max_epochs=2.5) == [2500, 250, 2500, 500]


def test_path_weight_overrides_name_weight_and_zero_excludes_node(budgets):
    assert budgets(400, source_weights={"a": 0, ("web", "a"): 2}) == [
        200,
        100,
        100,
        None,
    ]
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("source", {"a": -1})


def test_each_leaf_samples_full_epochs_then_prefix_closest_to_budget(
    spark, either_size
):
    docs = spark.range(27_000).selectExpr(
        "id", "'text'", "if(id % 3 = 0, 'b', 'a')", "id % 9 + 1"
    )
    docs = docs.toDF("doc_id", "text", "source", "n")
    mixed = mix_to_weights(
        docs, [MixtureLevel("source")], 170_000, 3, seed=5, tokens=col("n")
    )

    # Source a has 99,000 tokens and b has 36,000, so b contributes two full epochs plus 13,000 tokens.
    is_b = col("source") == "b"
    last_epoch = when(is_b, 2).otherwise(0)
    remaining_budget = when(is_b, 13_000).otherwise(85_000)
    sort_key = shiftrightunsigned(
        xxhash64(lit(5), last_epoch, xxhash64("doc_id", "text")), 8
    )
    midpoint = (
        F.sum("n").over(Window.partitionBy("source").orderBy(sort_key)) - col("n") / 2
    )
    doc_epochs = docs.withColumn("in_prefix", midpoint <= remaining_budget)
    doc_epochs = doc_epochs.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    expected = doc_epochs.where((col("epoch") < last_epoch) | col("in_prefix"))
    assert to_sorted_tuples(mixed.select("doc_id", "epoch")) == to_sorted_tuples(
        expected.select("doc_id", "epoch")
    )


def test_sample_depends_on_seed_but_not_partitioning(frame):
    docs = frame([make_document(n, "a b c") for n in range(200)], DOCUMENTS_SCHEMA)

    def collect_sample(df, seed):
        return to_sorted_tuples(
            mix_to_weights(df, [MixtureLevel("lang")], 400, seed=seed)
        )

    assert (
        collect_sample(docs.repartition(7), 1)
        == collect_sample(docs, 1)
        != collect_sample(docs, 2)
    )


def test_duplicate_rows_are_sampled_only_up_to_budget(frame, monkeypatch):
    monkeypatch.setattr("lodgeclime.llm.mixing.TWINS_PER_TASK", 50)
    duplicates = frame([make_document(None, "a b c")] * 300, DOCUMENTS_SCHEMA)
    mixed = mix_to_weights(duplicates, [MixtureLevel("lang")], 1200 + 483, max_epochs=2)
    assert to_sorted_tuples(mixed.groupBy("epoch").count()) == [(0, 300), (1, 121)]


def test_one_full_epoch_preserves_edge_case_rows(
    odd_docs, no_docs, with_clashing_columns, assert_clashing_columns_kept
):
    levels = [MixtureLevel("lang"), MixtureLevel("source")]
    mixed = mix_to_weights(with_clashing_columns(odd_docs), levels)
    assert_same_rows(mixed.select(odd_docs.columns), odd_docs)
    assert_clashing_columns_kept(mixed)
    assert mix_to_weights(odd_docs, levels, budget=0).count() == 0
    assert mix_to_weights(no_docs, levels).count() == 0


def test_sample_mixture_matches_target_weights_without_python_udfs(
    spark, large_data_dir
):
    mixed = queries.mixed_documents(spark, large_data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(mixed)
    )
    token_counts = Counter()
    for row in mixed.toArrow().to_pylist():
        num_tokens = len(split_words(row["text"])) + 1
        token_counts.update(
            {row["domain"]: num_tokens, row["lang"]: num_tokens, "all": num_tokens}
        )
    for level in recipe.MIXTURE[:2]:
        proportions = {
            name: token_counts[name] / token_counts["all"] for name in level.weights
        }
        assert proportions == pytest.approx(dict(level.weights), abs=0.02)
