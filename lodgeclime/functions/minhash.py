"""MinHash locality-sensitive hashing (LSH) join keys for texts with similar trigram sets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

NUM_BANDS = 56
HASHES_PER_BAND = 8


def trigram_signature(text_col: str) -> Column:
    """Return a struct of a text's integer-encoded trigrams (`grams`) and LSH keys (`bands`).

    The text must have at least three code points. The trigram encoding is collision-free. Texts
    with Jaccard similarity s share a MinHash band key with probability 1 - (1 - s**8)**56: 99.7%
    at 0.75, 20% at 0.5 and 0.4% at 0.3.
    """

    @arrow_udf("grams array<long>, bands array<long>")
    def signature(texts: pa.Array) -> pa.Array:
        trigrams, offsets = _encode_trigrams(texts.to_pylist())
        band_keys = _compute_band_keys(_splitmix64_finalize(trigrams), offsets[:-1])
        field_arrays = [
            pa.ListArray.from_arrays(offsets, trigrams.view(np.int64)),
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * NUM_BANDS, band_keys.ravel()
            ),
        ]
        return pa.StructArray.from_arrays(field_arrays, ["grams", "bands"])

    return signature(text_col)


def _encode_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of trigrams, packed at 21 bits per code point, and per-text offsets."""
    lengths = np.array([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    text_ends = np.cumsum(lengths)
    starts = np.delete(
        np.arange(len(code_points)), np.concatenate([text_ends - 1, text_ends - 2])
    )
    trigrams = (
        code_points[starts] << 42
        | code_points[starts + 1] << 21
        | code_points[starts + 2]
    )
    return trigrams, np.concatenate([[0], np.cumsum(lengths - 2)])


def _compute_band_keys(
    trigram_hashes: np.ndarray, start_offsets: np.ndarray
) -> np.ndarray:
    hashes = trigram_hashes.astype(np.uint32)
    seeds = np.arange(1, NUM_BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)
    permuted = np.empty_like(hashes)
    band_keys = np.zeros((NUM_BANDS, len(start_offsets)), np.uint64)
    for i, multiplier in enumerate(_splitmix64_finalize(seeds).astype(np.uint32) | 1):
        min_hashes = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), start_offsets
        )
        band = i // HASHES_PER_BAND
        band_keys[band] = _splitmix64_finalize(band_keys[band] ^ min_hashes)
    return band_keys.view(np.int64).T


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
