"""Tests for quality rule counts, quantile sketch merging and per-group thresholds."""

import math
import random
from collections import Counter

import pytest

from lodgeclime.llm import queries, sketches
from lodgeclime.llm.quality_rules import (
    COUNT_COLUMNS,
    fit_and_apply_rules,
    filter_by_quality_rules,
    with_counts,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, to_sorted_tuples


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def code(seed):
    return generate_text(seed).replace(" ", "& ")


def test_counts_match_reference_on_edge_case_documents(odd_docs):
    counts = with_counts(odd_docs).select("doc_id", *COUNT_COLUMNS, "base_failed")
    assert_same_rows(
        counts,
        [(row[0], *reference_counts(row[1])) for row in make_edge_case_documents()],
    )


def test_ngrams_do_not_cross_document_boundaries(frame):
    docs = frame(
        [("a b c",), ("d e a b c d e",), ("a b c d e",)], "text string"
    ).coalesce(1)
    assert to_sorted_tuples(with_counts(docs).select("n_repeat_words")) == [(0,)] * 3


def test_merged_sketches_estimate_quantiles_within_relative_error(frame):
    rng = random.Random(1)
    values = [0.0] * 150 + [rng.lognormvariate(0, 3) for _ in range(850)]
    rows = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    rows = frame(rows, "k string, p int, v double")
    merged = sketches.merge(sketches.build_sketches(rows, ["k", "p"], "v"), ["k"])
    assert to_sorted_tuples(merged) == to_sorted_tuples(
        sketches.build_sketches(rows, ["k"], "v")
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact = [
        sorted(values)[math.ceil(quantile * 1000) - 1]
        for quantile in quantiles.values()
    ]
    _, count, *estimates = sketches.estimate_quantiles(
        merged, ["k"], **quantiles
    ).first()
    assert count == 1000 and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_thresholds_are_fitted_per_language_and_source(frame, either_size):
    def generate_long_word_text(seed):
        return " ".join(word * 3 for word in generate_text(seed).split())

    typical = [make_document(n, generate_text(n)) for n in range(200)]
    typical += [make_document(n, code(n), source="code") for n in range(200, 260)]
    typical += [
        make_document(n, generate_long_word_text(n), "de", None)
        for n in range(260, 320)
    ]
    # Duplicates must not skew their source's thresholds, however many there are.
    outliers = [make_document(1000, code(1))] * 400 + [
        make_document(1001, generate_long_word_text(1)),
        make_document(1002, generate_text(1).upper()),
        make_document(1003, generate_text(2), "de", "rare"),
        make_document(1004, generate_long_word_text(2), "de", "rare"),
        make_document(1005, code(2), None, None),
        make_document(1006, generate_text(3), None, None),
        make_document(1007, "too short"),
        make_document(1008, "\nmenu\n".join(generate_text(n, 30) for n in range(9))),
    ]
    result = fit_and_apply_rules(
        with_counts(frame(typical + outliers, DOCUMENTS_SCHEMA))
    )
    assert "NestedLoop" not in physical_plan(result)
    assert to_sorted_tuples(
        result.where("NOT kept").groupBy("doc_id", "failed_rules").count()
    ) == [
        (1000, "symbols", 400),
        (1001, "word_length", 1),
        (1002, "capitals", 1),
        (1003, "word_length", 1),
        (1005, "symbols", 1),
        (1007, "base", 1),
        (1008, "duplicate_lines", 1),
    ]


def test_filter_preserves_input_columns(
    odd_docs, with_clashing_columns, assert_clashing_columns_kept
):
    docs = with_clashing_columns(odd_docs).withColumn("kept", odd_docs.n_chars)
    filtered = filter_by_quality_rules(docs)
    assert filtered.dtypes == docs.dtypes
    assert to_sorted_tuples(
        filtered.where("doc_id IS DISTINCT FROM 11").select("doc_id")
    ) == [
        (-7,),
        *[(50,)] * 4,
        (None,),
    ]
    assert_clashing_columns_kept(filtered)


def test_filter_handles_no_rows_to_fit_thresholds_on(frame, no_docs):
    assert filter_by_quality_rules(no_docs).count() == 0
    assert (
        filter_by_quality_rules(
            frame([make_document(1, "short")], DOCUMENTS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_reference_counts_and_quality_labels(spark, data_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_rule_verdicts(spark, data_dir).collect()
    }
    docs = read_table_rows(data_dir, "documents")
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc["doc_id"]: reference_counts(doc["text"]) for doc in docs
    }
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_table_rows(data_dir, "labels")
    ]
    label_matches = [
        bool(quality) == row.kept for quality, row in labelled if not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
