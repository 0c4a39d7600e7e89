"""Tests for the toxicity and quality classifiers: components, accuracy and data leakage."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lodgeclime.llm import attention, queries
from lodgeclime.llm.boosting import fit_isotonic, fit_trees
from lodgeclime.llm.lexicon import Lexicon
from lodgeclime.llm.quality_classifier import fit_quality, with_quality
from lodgeclime.llm.samples import sample_labelled_texts
from lodgeclime.llm.toxicity import (
    extract_dense_features,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SCHEMAS,
    make_document,
    assign_fold,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_tuples

LABELS_SCHEMA = SCHEMAS["labels"]
# Per model: query, label column, number of folds, held-out fold and decision threshold.
MODELS = [
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    (queries.quality_scores, "quality", 4, 2, 0.7),
]


def generate_toxic_text(seed, num_words=120):
    """Generate text containing three synthetic insults that share a prefix."""
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(3):
        words.insert(
            rng.randrange(num_words), f"grob{rng.choice(['nik', 'le', 'ster', 'by'])}"
        )
    return " ".join(words)


def test_sample_returns_distinct_untruncated_texts_within_limits(frame):
    docs = [make_document(n, f"text {n % 50:02d}") for n in range(100)] + [
        make_document(None, "no id")
    ]
    docs = frame(
        [*docs, *[make_document(0, "text 00")] * 50, make_document(100, "x" * 999)],
        DOCUMENTS_SCHEMA,
    )
    labels = [(n, None, int(n == 57)) for n in range(101)] + [
        (None, 1, 1),
        (3, 1, 9),
        (500, 1, 1),
    ]

    def collect_sample(df, max_rows, max_bytes):
        return to_sorted_tuples(
            sample_labelled_texts(
                df, frame(labels, LABELS_SCHEMA), "toxic", max_rows, max_bytes
            )
        )

    full_sample = collect_sample(docs, 1000, 900)
    assert [example_id for example_id, _, _ in full_sample] == list(range(50))
    assert {row[1:] for row in full_sample} == {
        (f"text {n:02d}", int(n == 7)) for n in range(50)
    }
    assert collect_sample(docs.repartition(5), 1000, 75) == full_sample[:10]
    assert 5 < len(collect_sample(docs, 10, 900)) <= 10


def test_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.3)).astype(int)
    trees = fit_trees(features[:2000], labels[:2000])
    assert ((trees.log_odds(features[2000:]) > 0) == labels[2000:]).mean() > 0.95


def test_isotonic_calibration_pools_violators_and_ties():
    calibrate = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    scores = np.array([-9, 1, 1.5, 2, 3, 3.5, 4, 9])
    assert calibrate(scores) == pytest.approx([0, 0, 1 / 6, 1 / 3, 1 / 3, 2 / 3, 1, 1])


def test_features_detect_obfuscated_terms_and_respect_document_boundaries():
    texts = pa.array(
        ["YOU are a F00L, a f.o.o.l and a dooolt! Foolish?", "you there", ""]
    )
    features = extract_dense_features(
        texts, [Lexicon(["fool*", "dolt"]), Lexicon(["there"])]
    )
    counts = {
        name: round(10 * values[0])
        for name, values in features.items()
        if "rate" in name
    }
    assert counts == {
        "hit_rate": 4,
        "broad_hit_rate": 0,
        "second_person_rate": 1,
        "addressed_hit_rate": 1,
        "shouted_rate": 2,
        "shouted_hit_rate": 1,
        "exclamation_rate": 2,
        "symbol_rate": 0,
        "disguised_rate": 3,
        "disguised_hit_rate": 3,
    }
    assert features["burst"].tolist() == [4, 0, 0]
    assert features["broad_hit_rate"].tolist() == [0, 0.5, 0]


def test_toxicity_model_learns_term_prefix_from_labels(
    frame, odd_docs, with_clashing_columns, assert_clashing_columns_kept
):
    docs = [
        make_document(n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n))
        for n in range(200)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(200)]
    model = fit_toxicity(
        frame(docs, DOCUMENTS_SCHEMA), frame(labels, LABELS_SCHEMA), terms=[]
    )
    assert model.lexicons[0].terms == ["grob*"]

    unseen = [
        generate_text(900),
        generate_toxic_text(901),
        f"{generate_text(902)} GROBHEAD gr0bface grobbish",
    ]
    scored = with_toxicity(
        frame(list(enumerate(unseen)), "doc_id long, text string"), model
    )
    assert [round(score) for _, _, score in to_sorted_tuples(scored)] == [0, 1, 1]
    filtered = drop_toxic(
        with_clashing_columns(odd_docs.union(frame(docs[:1], DOCUMENTS_SCHEMA))), model
    )
    assert_same_rows(filtered.select(odd_docs.columns), odd_docs)
    assert_clashing_columns_kept(filtered)


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = attention.init_weights(3, rng)
    weights = {name: rng.normal(0, 0.5, value.shape) for name, value in weights.items()}
    instances = rng.normal(size=(8, 3))
    bag_sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(name, step):
        perturbed = weights | {name: weights[name] + step}
        log_odds = attention.forward(perturbed, instances, bag_sizes).log_odds.ravel()
        return (np.logaddexp(0, log_odds) - labels * log_odds).mean()

    for name, gradient in attention.compute_gradients(
        weights, instances, bag_sizes, labels
    ).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), 1e-4
        )


def test_attention_locates_corrupted_passage_in_long_document(
    frame, with_clashing_columns, assert_clashing_columns_kept
):
    def make_text(seed, num_passages, corrupt_index=None):
        passages = [generate_text(100 * seed + n, 64) for n in range(num_passages)]
        if corrupt_index is not None:
            passages[corrupt_index] = passages[corrupt_index].replace("e", "#")
        return " ".join(passages)

    docs = [
        make_document(n, make_text(n, 2 + n % 7, n % (2 + n % 7) if n % 2 else None))
        for n in range(120)
    ]
    labels = [(n, 1 - n % 2, None) for n in range(120)]
    model = fit_quality(frame(docs, DOCUMENTS_SCHEMA), frame(labels, LABELS_SCHEMA))
    unseen = frame(
        [
            make_document(0, make_text(500, 12)),
            make_document(1, make_text(501, 12, corrupt_index=11)),
        ],
        DOCUMENTS_SCHEMA,
    )
    scored = with_quality(with_clashing_columns(unseen), model)
    clean, corrupted = scored.orderBy("doc_id").collect()
    assert clean.score > 0.9 and corrupted.score < 0.1
    assert np.argmax(corrupted.attention) == 11 and sum(
        corrupted.attention
    ) == pytest.approx(1, 1e-5)
    assert_clashing_columns_kept(scored)


@pytest.mark.parametrize(("query", "label", "folds", "held", "threshold"), MODELS)
def test_predicts_held_out_labels(
    spark, large_data_dir, query, label, folds, held, threshold
):
    rows_by_id = {row.doc_id: row for row in query(spark, large_data_dir).collect()}
    assert sorted(rows_by_id) == sorted(
        doc["doc_id"] for doc in read_table_rows(large_data_dir, "documents")
    )
    for row in rows_by_id.values():
        assert row.held_out == (assign_fold(row.doc_id, folds) == held)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labelled = [
        (label_row[label], rows_by_id[label_row["doc_id"]])
        for label_row in read_table_rows(large_data_dir, "labels")
    ]
    for target_class, min_recall in [(0, 0.97), (1, 0.9)]:
        predictions = [
            row.predicted
            for true_label, row in labelled
            if row.held_out and true_label == target_class
        ]
        assert predictions.count(target_class) >= min_recall * len(predictions) > 0


@pytest.mark.parametrize(("query", "label", "folds", "held", "threshold"), MODELS)
def test_scores_ignore_held_out_labels_and_metadata(
    spark, tmp_path_factory, query, label, folds, held, threshold
):
    def compute_scores(flip_held_out, lang, source):
        texts = {
            n: generate_toxic_text(n) if n % 3 == 0 else generate_text(n)
            for n in range(100, 160)
        }
        docs = [make_document(n, text, lang, source) for n, text in texts.items()]
        labels_by_id = {
            n: int((n % 3 == 0) != (flip_held_out and assign_fold(n, folds) == held))
            for n in texts
        }
        labels = [(n, value, value) for n, value in labels_by_id.items()]
        corpus_dir = tmp_path_factory.mktemp(label)
        return query(
            spark,
            write_corpus(
                corpus_dir, documents=docs + make_edge_case_documents(), labels=labels
            ),
        )

    baseline = to_sorted_tuples(compute_scores(False, "en", "web"))
    assert_same_rows(compute_scores(True, "de", None), baseline, tolerance=1e-5)
    assert len(baseline) == 60 + len(make_edge_case_documents()) and all(
        0 <= row[2] <= 1 for row in baseline
    )
    assert [row[2] for row in baseline if row[0] in (0, 1, 2)] == [0.0] * 3


def test_models_without_labels_are_neutral_and_handle_empty_input(frame, no_docs):
    docs = frame([make_document(1, "some text")], DOCUMENTS_SCHEMA)
    no_labels = frame([], LABELS_SCHEMA)
    toxicity = fit_toxicity(no_docs, no_labels)
    quality = fit_quality(docs, no_labels)
    assert with_toxicity(docs, toxicity).first().score < 0.001
    assert with_quality(docs, quality).first().score == 0.5
    assert (
        to_sorted_tuples(with_toxicity(no_docs, toxicity))
        == to_sorted_tuples(with_quality(no_docs, quality))
        == []
    )
