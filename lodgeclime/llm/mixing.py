"""Resample a corpus to target weights over a hierarchy such as domain, language, source.

The token budget is allocated top-down. Each node splits its budget among its children by weight,
and whatever a child can't supply within `max_epochs` is redistributed to its siblings. A shortfall
propagates to the siblings of a subtree's root only when the whole subtree is exhausted.

Each leaf then iterates over its documents in epochs, each with its own seeded order, and takes the
prefix closest to its budget. Only the cutoff of that prefix is computed, so texts are never sorted,
and they are not shuffled as long as the leaves can be broadcast. Everything runs in the JVM, and
results are independent of partitioning.

A null in a level's column is a node with the level's default weight. Every document counts as at
least one token, even if its text is null. Rows with the same id and text are treated as separate
but interchangeable documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    first,
    from_json,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
)

from lodgeclime.llm.carried import carried, restore_columns
from lodgeclime.operators.joins import (
    estimate_memory_bytes,
    sized_join,
    materialized_join,
)
from lodgeclime.sources.scratch import materialize, materialize_with_metrics

SORT_KEY_BITS = 56
BUCKET_BITS = 8
TWINS_PER_TASK = 10_000


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a column and the weights of its values relative to their siblings.

    Weights are keyed by column value or by a tuple giving one node's path. Paths take precedence.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, path: Column) -> Column:
        cases = [
            (
                when(path == lit(list(key)), float(weight))
                if isinstance(key, tuple)
                else when(element_at(path, -1) == key, float(weight))
            )
            for key, weight in sorted(
                self.weights.items(), key=lambda item: isinstance(item[0], str)
            )
        ]
        return coalesce(*cases, lit(float(self.default)))


def estimate_token_count(text_col: str = "text") -> Column:
    """Estimate tokens without a tokenizer: the word count plus one end-of-document token."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)) + 1


def mix_to_weights(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    max_epochs: float = 1.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the sampled rows of `docs(doc_id, text, ...)`, once per `epoch` that includes them.

    `budget` defaults to the corpus token count and `tokens` to `estimate_token_count`. Each leaf's
    total is within half a document of its allocation.
    """
    leaf = to_json(array(*[col(level.column).cast("string") for level in levels]))
    keys = [leaf.alias("leaf"), xxhash64("doc_id", "text").alias("identity")]
    token_count = greatest(
        estimate_token_count() if tokens is None else tokens, lit(1)
    ).cast("long")
    doc_sizes = docs.select(*keys, token_count.alias("tokens"))
    doc_sizes, corpus_metrics = materialize_with_metrics(
        doc_sizes, tokens=F.sum("tokens")
    )

    leaf_totals = doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    budget = (corpus_metrics["tokens"] or 0) if budget is None else budget
    cutoffs, metrics = _find_epoch_cutoffs(
        doc_sizes, allocate_leaf_budgets(leaf_totals, levels, budget, max_epochs), seed
    )

    rows = sized_join(
        docs.select(carried(docs), *keys), cutoffs, metrics["bytes"], ["leaf"]
    )
    at_cutoff = _sampling_sort_key(seed) == col("low")
    in_prefix = (_sampling_sort_key(seed) < col("low")) | (
        at_cutoff & (col("taken") == col("rows"))
    )
    num_epochs = col("full_epochs") + in_prefix.cast("int")
    epoch = explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
    mixed = rows.select("carried", epoch.alias("epoch"))
    if metrics["split_twins"]:
        mixed = mixed.unionByName(
            _take_duplicates(rows.where(at_cutoff & _cutoff_splits_duplicates()))
        )
    return restore_columns(mixed, docs, epoch=col("epoch"))


def allocate_leaf_budgets(
    leaf_totals: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int,
    max_epochs: float,
) -> DataFrame:
    """Add a token `budget` to `leaf_totals(leaf, supply)`, where `leaf` is a path as a JSON list."""
    path = from_json("leaf", "array<string>")
    prefixes = [F.slice(path, 1, depth) for depth in range(len(levels) + 1)]
    weights = [level.weight(prefix) for level, prefix in zip(levels, prefixes[1:])]
    leaves = materialize(leaf_totals).where(
        reduce(Column.__and__, [weight > 0 for weight in weights])
    )

    budgets = leaf_totals.sparkSession.range(1).select(lit("[]"), lit(float(budget)))
    for parent, node, weight in zip(prefixes, prefixes[1:], weights):
        keys = to_json(parent).alias("parent"), to_json(node).alias("node")
        nodes = leaves.groupBy(*keys, weight.alias("weight")).agg(
            F.sum("supply").alias("supply")
        )
        nodes = nodes.withColumn("capacity", col("supply") * float(max_epochs))
        tokens_per_weight = _compute_tokens_per_weight(
            nodes, budgets.toDF("parent", "budget")
        )
        nodes = materialized_join(nodes, tokens_per_weight, ["parent"])
        nodes = nodes.withColumn(
            "budget", least("capacity", col("weight") * col("level"))
        )
        budgets = nodes.select("node", "budget")
    rounded_budget = F.round("budget").cast("long").alias("budget")
    return nodes.select(col("node").alias("leaf"), "supply", rounded_budget)


def _compute_tokens_per_weight(children: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute the tokens per unit of weight at which each parent's capped children use its budget."""
    saturation_point = (col("capacity") / col("weight")).alias("full_at")
    breakpoints = children.groupBy("parent", saturation_point)
    breakpoints = breakpoints.agg(
        F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight")
    )
    ascending_window = Window.partitionBy("parent").orderBy("full_at")
    used_capacity = F.sum("capacity").over(ascending_window) - col("capacity")
    unsaturated_weight = F.sum("weight").over(
        Window.partitionBy("parent").orderBy(desc("full_at"))
    )
    breakpoints = breakpoints.select(
        "parent", used_capacity.alias("used"), unsaturated_weight.alias("open")
    )
    # Assuming too few or too many saturated children underestimates the result, so take the max.
    tokens_per_weight = F.max((col("budget") - col("used")) / col("open"))
    return (
        materialized_join(breakpoints, budgets, ["parent"])
        .groupBy("parent")
        .agg(tokens_per_weight.alias("level"))
    )


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> tuple[DataFrame, dict]:
    """Find each leaf's `full_epochs` and the sort key `low` at which its partial epoch ends.

    Of the `rows` with that key, `taken` belong to the prefix. Each pass sums tokens per bucket of
    sort keys, then subdivides only the bucket in which the budget runs out.
    """
    ranges = budgets.select(
        "leaf",
        expr("budget div supply").cast("int").alias("full_epochs"),
        (col("budget") % col("supply")).alias("wanted"),
        lit(0).cast("long").alias("low"),
        lit(1 << SORT_KEY_BITS).alias("high"),
    )
    ranges, metrics = materialize_with_metrics(
        ranges, bytes=estimate_memory_bytes(ranges)
    )
    for pass_index, shift in enumerate(reversed(range(0, SORT_KEY_BITS, BUCKET_BITS))):
        candidates = sized_join(
            doc_sizes, ranges.drop("tokens"), metrics["bytes"], ["leaf"]
        )
        candidates = candidates.withColumn("place", _sampling_sort_key(seed))
        candidates = candidates.where(col("place").between(col("low"), col("high")))
        if pass_index == 1:
            # Few candidates remain, so materialize them to avoid full scans in later passes.
            candidates = materialize(candidates)
            doc_sizes = candidates.select(doc_sizes.columns)
        buckets = candidates.groupBy(
            "leaf", "full_epochs", "wanted", shiftright("place", shift)
        ).agg(
            F.min("place").alias("low"),
            F.max("place").alias("high"),
            F.sum("tokens").alias("tokens"),
            count("*").alias("rows"),
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("low")
        ) - col("tokens")
        remaining_budget = (col("wanted") - preceding_tokens).alias("wanted")
        ranges = buckets.select(
            "leaf", "full_epochs", remaining_budget, "low", "high", "tokens", "rows"
        )
        ranges = ranges.where(col("wanted").between(0, col("tokens") - 1))
        rows_to_take = F.round(col("wanted") / col("tokens") * col("rows")).cast("long")
        ranges = ranges.withColumn("taken", rows_to_take)
        ranges, metrics = materialize_with_metrics(
            ranges,
            bytes=estimate_memory_bytes(ranges),
            open=count_if(col("low") < col("high")),
            split_twins=count_if(_cutoff_splits_duplicates()),
        )
        if not metrics["open"]:
            break
    return ranges, metrics


def _sampling_sort_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their leaf's final, partial epoch."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "full_epochs", "identity"), 64 - SORT_KEY_BITS
    )


def _cutoff_splits_duplicates() -> Column:
    return col("taken").between(1, col("rows") - 1)


def _take_duplicates(duplicates: DataFrame) -> DataFrame:
    """Return `taken` duplicate rows per leaf by replicating one, since they are interchangeable."""
    representatives = duplicates.groupBy("leaf", "full_epochs", "taken").agg(
        first("carried").alias("carried")
    )
    chunk_starts = sequence(lit(1), col("taken"), lit(TWINS_PER_TASK))
    chunks = representatives.withColumn("first", explode(chunk_starts)).repartition(
        "leaf", "first"
    )
    chunk_end = least(col("first") + TWINS_PER_TASK - 1, col("taken"))
    copies = chunks.withColumn("twin", explode(sequence("first", chunk_end)))
    return copies.select("carried", col("full_epochs").alias("epoch"))
