"""Toxicity scoring with gradient-boosted trees on a few dense features and isotonic calibration.

The lexicons, trees and calibration are all fitted on one bounded sample. To prevent leakage
between stages, each example's features use lexicons mined from the other folds, and the
calibration is fitted on out-of-fold scores.

Each row is scored independently, from its text only. A text with no words scores 0, and every text
scores below 0.001 if the sample has no toxic examples.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lodgeclime.llm.batches import count_bytes, apply_text_udf
from lodgeclime.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from lodgeclime.llm.carried import carried, restore_columns
from lodgeclime.llm.lexicon import (
    INSULTS,
    Lexicon,
    find_candidate_terms,
    mine_lexicons,
    build_vocabulary,
)
from lodgeclime.llm.samples import sample_labelled_texts

SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 32 << 20
NUM_FOLDS = 5
THRESHOLD = 0.5
RAW_SHARE = 0.001
PROXIMITY_WINDOW_WORDS = 4
BURST_WINDOW_WORDS = 100

# Second-person pronouns and possessives of English, French, German and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're you’re u ur
    tu toi te ton ta tes vous votre vos
    du dich dir dein deine deinen deiner euch euer eure
    tú ti tus usted ustedes vosotros vuestro vuestra
""".split()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. `lexicons` is (seed terms plus mined core, broad mined lexicon)."""

    lexicons: tuple[Lexicon, Lexicon]
    trees: BoostedTrees
    calibration: Calibration

    def score(self, texts: pa.StringArray) -> pa.Array:
        features = extract_dense_features(texts, self.lexicons)
        log_odds = self.trees.log_odds(np.column_stack(list(features.values())))
        # Calibration has flat regions; blending in a little raw score preserves the ranking there.
        scores = (1 - RAW_SHARE) * self.calibration(log_odds) + RAW_SHARE / (
            1 + np.exp(-log_odds)
        )
        return pa.array(np.where(features["log_words"] > 0, scores, 0.0))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    terms: Iterable[str] = tuple(INSULTS),
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on texts labelled in `labels(toxic)`, up to `max_rows` and `max_bytes` total."""
    sample = sample_labelled_texts(docs, labels, "toxic", max_rows, max_bytes)
    candidates, terms = find_candidate_terms(sample, NUM_FOLDS), list(terms)

    def build_lexicons(held_out_fold: int | None) -> tuple[Lexicon, Lexicon]:
        core, broad = mine_lexicons(candidates, NUM_FOLDS, held_out_fold)
        return Lexicon(terms + core.terms), broad

    folds = [
        _featurise_fold(sample, fold, build_lexicons(fold)) for fold in range(NUM_FOLDS)
    ]
    examples = reduce(DataFrame.unionByName, folds).toArrow().sort_by("example")
    features = np.column_stack([column.to_numpy() for column in examples.columns[2:]])
    is_toxic = examples["label"].to_numpy()
    fold_ids = examples["example"].to_numpy() % NUM_FOLDS

    oof_log_odds = np.zeros(len(features))
    for held_out in (fold_ids == fold for fold in range(NUM_FOLDS)):
        oof_log_odds[held_out] = fit_trees(
            features[~held_out], is_toxic[~held_out]
        ).log_odds(features[held_out])
    return ToxicityModel(
        build_lexicons(None),
        fit_trees(features, is_toxic),
        fit_isotonic(oof_log_odds, is_toxic),
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic."""
    return docs.withColumn("score", apply_text_udf(model.score, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`."""
    scored = with_toxicity(docs.select(carried(docs), "text"), model)
    return restore_columns(scored.where(col("score") < threshold), docs)


def extract_dense_features(
    texts: pa.StringArray, lexicons: Sequence[Lexicon]
) -> dict[str, np.ndarray]:
    """Return features by name. A *hit* is a word in the first lexicon, and rates are per word."""
    vocabulary = build_vocabulary(texts)
    word_ids = vocabulary.words
    text_indices = vocabulary.owners
    n_words = np.bincount(text_indices, minlength=len(texts))

    def find_positions(vocab_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[word_ids])

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(texts)).astype(float)

    def count_in_window(
        centres: np.ndarray, targets: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        # Add a large per-text offset so that windows never cross text boundaries.
        centres, targets = (
            positions + (text_indices[positions] << 32)
            for positions in (centres, targets)
        )
        return targets.searchsorted(centres + after + 1) - targets.searchsorted(
            centres - before
        )

    hits, broad_hits = (
        find_positions(lexicon.matches(vocabulary.plain)) for lexicon in lexicons
    )
    second_person = find_positions(Lexicon(SECOND_PERSON).matches(vocabulary.plain))
    is_multichar = pc.greater(pc.utf8_length(vocabulary.plain), 1)
    is_all_caps = np.asarray(
        pc.and_(pc.utf8_is_upper(vocabulary.written), is_multichar)
    )
    distinct_hits = hits[
        np.unique(text_indices[hits] << 32 | word_ids[hits], return_index=True)[1]
    ]
    burst = np.zeros(len(texts))
    np.maximum.at(
        burst,
        text_indices[hits],
        count_in_window(hits, hits, 0, BURST_WINDOW_WORDS - 1),
    )

    rate_numerators = {
        "hit_rate": count_per_text(hits),
        "broad_hit_rate": count_per_text(broad_hits),
        "second_person_rate": count_per_text(second_person),
        "addressed_hit_rate": count_per_text(
            hits[
                count_in_window(
                    hits, second_person, PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS
                )
                > 0
            ]
        ),
        "shouted_rate": count_per_text(find_positions(is_all_caps)),
        "shouted_hit_rate": count_per_text(hits[is_all_caps[word_ids[hits]]]),
        "exclamation_rate": count_bytes(texts, b"!?"),
        "symbol_rate": count_bytes(texts, b"#$%&*@"),
        "disguised_rate": count_per_text(find_positions(vocabulary.is_disguised)),
        "disguised_hit_rate": count_per_text(
            hits[vocabulary.is_disguised[word_ids[hits]]]
        ),
    }
    rates = {
        name: counts / np.maximum(n_words, 1)
        for name, counts in rate_numerators.items()
    }
    count_features = {
        "different_hits": count_per_text(distinct_hits),
        "burst": burst,
        "log_words": np.log1p(n_words),
    }
    return rates | count_features


def _featurise_fold(
    sample: DataFrame, fold: int, lexicons: Sequence[Lexicon]
) -> DataFrame:
    """Return `example`, `label` and the feature columns, in that order, for one fold."""

    def featurise(texts: pa.StringArray) -> pa.StructArray:
        return pa.record_batch(
            extract_dense_features(texts, lexicons)
        ).to_struct_array()

    schema = ", ".join(
        f"{name} double" for name in extract_dense_features(pa.array([""]), lexicons)
    )
    examples = sample.where(col("example") % NUM_FOLDS == fold)
    featurised = examples.withColumn("features", apply_text_udf(featurise, schema))
    return featurised.select("example", "label", "features.*")
