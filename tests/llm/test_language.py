"""Tests for language detection: accuracy and agreement with a reference out-of-place distance."""

from collections import Counter
from itertools import groupby

import pytest

from lodgeclime.llm import queries
from lodgeclime.llm.language import fit_profiles, filter_by_language, with_language
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_document,
    assign_fold,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, to_sorted_tuples

TRAINING_DOCUMENTS = [
    make_document(n, generate_text(n, 400, lang), lang)
    for lang in SYLLABLES
    for n in range(5)
]
SIZE = 200


@pytest.fixture(scope="module")
def profiles(frame):
    unusable_docs = [
        make_document(9, "zzz zzz", None),
        make_document(9, None, "xx"),
        make_document(9, "123", "xx"),
    ]
    return fit_profiles(
        frame(TRAINING_DOCUMENTS + unusable_docs, DOCUMENTS_SCHEMA), SIZE
    )


def reference_ngrams(text):
    counts = Counter()
    word_counts = Counter(
        "".join(letters)
        for is_letter, letters in groupby(text or "", str.isalpha)
        if is_letter
    )
    for word, frequency in word_counts.items():
        padded = f" {''.join(letter.lower()[0] for letter in word)} "
        for ngram in (
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        ):
            counts[ngram] += frequency * (ngram != " ")
    return +counts


def reference_detect_language(text):
    counts = reference_ngrams(text)
    ranks = {
        ngram: sum(other > count for other in counts.values())
        for ngram, count in counts.items()
    }
    ranks = {ngram: rank for ngram, rank in ranks.items() if rank < 300}
    if not ranks:
        return "und", 0.0
    scores = {}
    for lang in sorted(SYLLABLES):
        training_counts = reference_ngrams(
            " ".join(row[1] for row in TRAINING_DOCUMENTS if row[2] == lang)
        )
        profile = sorted(
            training_counts,
            key=lambda ngram: (-training_counts[ngram], len(ngram), ngram),
        )[:SIZE]
        distances = [
            abs(profile.index(ngram) - rank) if ngram in profile else SIZE
            for ngram, rank in ranks.items()
        ]
        scores[lang] = 1 - sum(min(distance, SIZE) for distance in distances) / (
            SIZE * len(ranks)
        )
    return max(scores.items(), key=lambda item: item[1])


def test_scores_match_reference_implementation(frame, profiles):
    rows = make_edge_case_documents() + [
        make_document(99, generate_text(99, 8, lang)) for lang in SYLLABLES
    ]
    actual = with_language(frame(rows, DOCUMENTS_SCHEMA), profiles).select(
        "doc_id", "lang_pred", "score"
    )
    assert_same_rows(
        actual, [(row[0], *reference_detect_language(row[1])) for row in rows]
    )
    assert [
        lang for doc_id, lang, _ in to_sorted_tuples(actual) if doc_id == 99
    ] == sorted(SYLLABLES)


def test_filter_drops_unrecognised_text_and_fills_missing_language(
    frame, profiles, with_clashing_columns, assert_clashing_columns_kept
):
    texts = [generate_text(7, lang="de"), generate_text(8), "日本語の文", "12 34", None]
    docs = frame(
        [make_document(n, text, None) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    filtered = filter_by_language(with_clashing_columns(docs), profiles)
    assert filtered.columns[:5] == docs.columns
    assert to_sorted_tuples(filtered.select("doc_id", "lang")) == [(0, "de"), (1, "en")]
    assert_clashing_columns_kept(filtered)
    assert to_sorted_tuples(
        filter_by_language(docs, profiles, ["en"]).select("doc_id")
    ) == [(1,)]


def test_language_is_undetermined_without_training_data(frame, no_docs, profiles):
    docs = frame([make_document(1, "a"), make_document(2, "1")], DOCUMENTS_SCHEMA)
    empty_profiles = fit_profiles(no_docs)
    assert (
        to_sorted_tuples(
            with_language(docs, empty_profiles).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert to_sorted_tuples(filter_by_language(docs, empty_profiles)) == [
        make_document(1, "a")
    ]
    assert with_language(no_docs, profiles).count() == 0


def test_fit_profiles_raises_when_max_languages_exceeded(frame):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_profiles(frame(TRAINING_DOCUMENTS, DOCUMENTS_SCHEMA), 10, max_languages=2)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    expected_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(data_dir, "documents")
    }
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(expected_langs)
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0
