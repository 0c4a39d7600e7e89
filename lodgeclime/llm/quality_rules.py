"""Quality rules with adaptive limits, fitted per language and source.

Two base rules reject texts that are too short or repetitive. The other rules' values are sketched
per (`lang`, `source`), and their limits are interquartile range (IQR) fences for that group. Long
words therefore pass where they are common, and symbols pass in a source of code. Unlike a
percentile cutoff, an IQR fence rejects nothing in an entirely clean group.

A null `lang` or `source` forms its own group. Duplicate texts count once when fitting limits and
all get the same verdict. A null or empty text has no words and fails the base rules.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from lodgeclime.llm import sketches
from lodgeclime.llm.batches import (
    count_bytes,
    distinct,
    apply_text_udf,
    split_words,
    factorize_rows,
)
from lodgeclime.llm.carried import carried, restore_columns
from lodgeclime.operators.joins import estimate_memory_bytes, sized_join
from lodgeclime.sources.scratch import materialize, materialize_with_metrics

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNT_COLUMNS = ("n_lines", "n_capitals")
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
IQR_MULTIPLIER = 3.0
MIN_GROUP_TEXTS = 50


@dataclass(frozen=True)
class Rule:
    """A quality rule on the ratio of two counts. `min_spread` is a lower bound on the IQR."""

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    Rule("capitals", "n_capitals", "word_chars", 0.1),
)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the rule inputs: the count columns, `base_failed` and `text_hash`.

    `word_chars` counts code points in words, `n_symbols` characters in `SYMBOLS`, and `n_capitals`
    characters in A-Z. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an
    earlier line. `n_repeat_words` counts words in a 5-gram that occurs more than once in the text.
    """
    names = COUNT_COLUMNS + EXTRA_COUNT_COLUMNS
    counts = apply_text_udf(_counts, ", ".join(f"{name} long" for name in names)).alias(
        "counts"
    )
    rows = docs.select(carried(docs), counts, xxhash64("text").alias("text_hash"))
    new_columns = {name: col("counts")[name] for name in names}
    is_repetitive = (
        100 * new_columns["n_repeat_words"]
        > MAX_REPEAT_PERCENT * new_columns["n_words"]
    )
    base_failed = (new_columns["n_words"] < MIN_WORDS) | is_repetitive
    return restore_columns(
        rows, docs, **new_columns, base_failed=base_failed, text_hash=col("text_hash")
    )


def sketch_rules(doc_stats: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a sketch per `lang`, `source` and `rule`. Sketches can be unioned across corpora."""
    values = [
        struct(lit(rule.name).alias("rule"), rule.value().alias("value"))
        for rule in rules
    ]
    input_columns = sorted({name for rule in rules for name in (rule.count, rule.per)})
    texts = doc_stats.where(~col("base_failed")).select(
        "lang", "source", "text_hash", *input_columns
    )
    rows = texts.distinct().select("lang", "source", inline(array(*values)))
    return sketches.build_sketches(rows, ["lang", "source", "rule"], "value")


def fit_limits(
    rule_sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_texts: int = MIN_GROUP_TEXTS,
) -> DataFrame:
    """Fit low and high `limits` per rule for each `scope` with at least `min_texts` texts.

    A scope is a JSON list: `[lang, source]`, `[lang]`, or `[]` for the whole corpus.
    """
    scoped = rule_sketches.withColumn("scope", explode(array(*_scope_keys())))
    keys = ["scope", "rule"]
    quartiles = sketches.estimate_quantiles(
        sketches.merge(scoped, keys), keys, lower=0.25, upper=0.75
    )

    def compute_bounds(rule: Rule) -> Column:
        margin = iqr_multiplier * greatest(
            col("upper") - col("lower"), lit(rule.min_spread)
        )
        low = col("lower") - margin if rule.two_sided else lit(0.0)
        matches_rule = col("rule") == rule.name
        return struct(
            F.max(when(matches_rule, low)).alias("low"),
            F.max(when(matches_rule, col("upper") + margin)).alias("high"),
        ).alias(rule.name)

    eligible = quartiles.where(
        (col("n") >= min_texts) | (col("scope") == _scope_keys()[-1])
    )
    return eligible.groupBy("scope").agg(
        struct(*map(compute_bounds, rules)).alias("limits")
    )


def with_verdicts(
    doc_stats: DataFrame, limits: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `kept` and comma-separated `failed_rules`, using the most specific scope with limits."""
    *group_scopes, corpus_scope = _scope_keys()
    global_limits = F.max(when(col("scope") == corpus_scope, to_json("limits")))
    limits, metrics = materialize_with_metrics(
        limits, bytes=estimate_memory_bytes(limits), overall=global_limits
    )
    global_limits = from_json(
        lit(metrics["overall"] or "{}"), limits.schema["limits"].dataType
    )
    values = struct(*[rule.value().alias(rule.name) for rule in rules]).alias("values")
    rows = doc_stats.select(carried(doc_stats), "lang", "source", "base_failed", values)
    scope_by_column = {f"limits{i}": scope for i, scope in enumerate(group_scopes)}
    for name, scope in scope_by_column.items():
        rows = rows.withColumn("scope", scope)
        rows = sized_join(
            rows, limits.toDF("scope", name), metrics["bytes"], ["scope"], "left"
        )

    def check_rule(rule: Rule) -> Column:
        bounds = coalesce(*scope_by_column, global_limits)[rule.name]
        return when(
            ~col("values")[rule.name].between(bounds["low"], bounds["high"]), rule.name
        )

    failed_rules = concat_ws(
        ",", when(col("base_failed"), "base"), *map(check_rule, rules)
    )
    return restore_columns(
        rows, doc_stats, kept=failed_rules == "", failed_rules=failed_rules
    )


def fit_and_apply_rules(
    doc_stats: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Fit limits and apply them to the same documents, computing the counts only once."""
    doc_stats = materialize(doc_stats)
    return with_verdicts(
        doc_stats, fit_limits(sketch_rules(doc_stats, rules), rules), rules
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows of `docs(text, lang, source, ...)` that pass all rules."""
    doc_stats = with_counts(docs.select(carried(docs), "text", "lang", "source")).drop(
        "text"
    )
    return restore_columns(fit_and_apply_rules(doc_stats, rules).where("kept"), docs)


def _scope_keys() -> list[Column]:
    return [to_json(array("lang", "source")), to_json(array("lang")), lit("[]")]


def _counts(texts: pa.StringArray) -> pa.StructArray:
    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    words = split_words(texts)
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    line_codes = factorize_rows(
        line_text_indices, distinct(lines.flatten())[1][has_word]
    )
    first_occurrences = np.unique(line_codes, return_index=True)[1]
    counts = [
        sum_per_text(words.owners),
        sum_per_text(words.owners, pc.utf8_length(words.values).to_numpy()),
        count_bytes(texts, SYMBOLS),
        sum_per_text(line_text_indices)
        - sum_per_text(line_text_indices[first_occurrences]),
        sum_per_text(
            words.owners[_in_repeated_window(distinct(words.values)[1], words.owners)]
        ),
        sum_per_text(line_text_indices),
        count_bytes(texts, string.ascii_uppercase.encode()),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS + EXTRA_COUNT_COLUMNS)


def _in_repeated_window(word_codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        text_indices[WINDOW_WORDS - 1 :] == text_indices[: 1 - WINDOW_WORDS]
    )
    ngram_codes = factorize_rows(
        text_indices[starts],
        *[word_codes[starts + offset] for offset in range(WINDOW_WORDS)],
    )
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_covered = np.zeros(len(word_codes), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered
