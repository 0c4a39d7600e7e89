"""A quality classifier trained on document labels, using attention pooling over all passages.

Each text is split evenly into passages of at most `PASSAGE_WORDS` words. Passage features cover
character classes, word shapes, repetition and hashed words. The model learns which passages matter,
so a short low-quality section can determine the score of a long document.

Rows are scored independently, using only their text. A text with no words scores 0. If there are
no labels, all other texts score 0.5.
"""

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lodgeclime.llm import attention
from lodgeclime.llm.batches import (
    distinct,
    from_bytes,
    lengths_to_offsets,
    apply_text_udf,
    split_words,
    factorize_rows,
    get_utf8_buffers,
)
from lodgeclime.llm.carried import carried, restore_columns
from lodgeclime.llm.samples import sample_labelled_texts

SAMPLE_ROWS = 6_000
SAMPLE_BYTES = 16 << 20
PASSAGE_WORDS = 64
WORD_BUCKETS = 128
MAX_WORD_LENGTH = 14

# Bytes not listed here, including all bytes of non-ASCII characters, share one additional class.
CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()-",
]
CHAR_CLASSES += ["#$%&*@", "|\\/", "<>[]{}=+^_`~"]
_BYTE_TO_CHAR_CLASS = np.full(256, len(CHAR_CLASSES))
for _number, _characters in enumerate(CHAR_CLASSES):
    _BYTE_TO_CHAR_CLASS[list(_characters.encode())] = _number


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: attention.Weights

    def score(self, texts: pa.StringArray) -> pa.StructArray:
        passages, bag_sizes = encode_passages(texts)
        result = attention.forward(
            self.weights, (passages - self.centre) / self.scale, bag_sizes
        )
        scores = attention.sigmoid(result.log_odds.ravel().astype(float))
        has_word = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
        attention_weights = pa.ListArray.from_arrays(
            lengths_to_offsets(bag_sizes), result.attention.ravel()
        )
        return pa.StructArray.from_arrays(
            [scores * has_word, attention_weights], ["score", "attention"]
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train on up to `max_rows` texts labelled in `labels(quality)`, at most `max_bytes` in total."""
    sample = sample_labelled_texts(docs, labels, "quality", max_rows, max_bytes)
    bags = sample.select(
        "example", "label", apply_text_udf(_encode_bags, "binary").alias("bag")
    )
    bags = bags.toArrow().sort_by("example")
    num_features = encode_passages(pa.array([""]))[0].shape[1]
    passages = np.frombuffer(b"".join(bags["bag"].to_pylist()), "<f2").reshape(
        -1, num_features
    )
    passages = passages.astype(np.float32)
    bag_sizes = pc.binary_length(bags["bag"]).to_numpy() // (2 * num_features)

    mean = np.zeros(num_features, np.float32)
    scale = np.ones(num_features, np.float32)
    if len(passages):
        mean = passages.mean(axis=0)
        # Leave the many hashed word features at their small scale to avoid overitting few labels.
        scale[:-WORD_BUCKETS] = passages[:, :-WORD_BUCKETS].std(axis=0) + 0.05
    weights = attention.fit_weights(
        (passages - mean) / scale, bag_sizes, bags["label"].to_numpy()
    )
    return QualityModel(mean, scale, weights)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of good quality, and the per-passage `attention` weights."""
    prediction = apply_text_udf(
        model.score, "score double, attention array<float>"
    ).alias("found")
    new_columns = {name: col("found")[name] for name in ("score", "attention")}
    return restore_columns(docs.select(carried(docs), prediction), docs, **new_columns)


def encode_passages(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and each text's passage count (at least one)."""
    words = split_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    bag_sizes = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    positions = (
        np.arange(len(words.owners)) - lengths_to_offsets(word_counts)[words.owners]
    )
    passage_ids = (
        lengths_to_offsets(bag_sizes)[words.owners]
        + positions * bag_sizes[words.owners] // word_counts[words.owners]
    )
    num_passages = int(bag_sizes.sum())

    def sqrt_frequencies(
        bins: np.ndarray, num_bins: int, row_ids: np.ndarray = passage_ids
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    data, offsets = get_utf8_buffers(words.values)
    unique_words, word_codes = distinct(words.values)
    lowercased = (
        pc.utf8_lower(unique_words).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hash_buckets = np.fromiter(map(zlib.crc32, lowercased), np.int64) % WORD_BUCKETS
    length_bins = (
        np.minimum(pc.utf8_length(unique_words).to_numpy(), MAX_WORD_LENGTH) - 1
    )
    previous_codes = np.where(positions > 0, np.roll(word_codes, 1), -1)
    features = [
        sqrt_frequencies(
            _BYTE_TO_CHAR_CLASS[data],
            len(CHAR_CLASSES) + 1,
            passage_ids.repeat(np.diff(offsets)),
        ),
        sqrt_frequencies(
            _BYTE_TO_CHAR_CLASS[data[offsets[:-1]]], len(CHAR_CLASSES) + 1
        ),
        sqrt_frequencies(
            _BYTE_TO_CHAR_CLASS[data[offsets[1:] - 1]], len(CHAR_CLASSES) + 1
        ),
        sqrt_frequencies(length_bins[word_codes], MAX_WORD_LENGTH),
        sqrt_frequencies(word_codes == previous_codes, 2),
        sqrt_frequencies(
            _is_first_occurrence(factorize_rows(passage_ids, word_codes)), 2
        ),
        sqrt_frequencies(
            _is_first_occurrence(
                factorize_rows(words.owners, previous_codes, word_codes)
            ),
            2,
        ),
        np.bincount(passage_ids, minlength=num_passages).astype(np.float32)[:, None]
        / PASSAGE_WORDS,
        sqrt_frequencies(hash_buckets[word_codes], WORD_BUCKETS),
    ]
    return np.hstack(features), bag_sizes


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code. Codes must be assigned in order of appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _encode_bags(texts: pa.StringArray) -> pa.Array:
    passages, bag_sizes = encode_passages(texts)
    offsets = lengths_to_offsets(bag_sizes) * passages.shape[1]
    return from_bytes(passages.astype("<f2").ravel(), offsets, pa.binary())
