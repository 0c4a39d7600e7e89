"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of one to three characters in lower-cased runs of letters,
each padded with a space at both ends. The out-of-place distance from a text to a language sums the
rank differences of the n-grams in the text's profile. Missing n-grams get the maximum penalty.

The nearest language is predicted, with ties broken alphabetically. The result is `und` with score 0
if the text has no letters or no profiles were fitted. Each row is classified independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, row_number

from lodgeclime.llm.batches import (
    iter_chunks,
    distinct,
    map_batches,
    apply_text_udf,
    sanitize_utf8,
)
from lodgeclime.llm.carried import carried, restore_columns

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 300
MAX_LANGUAGES = 500
MIN_SCORE = 0.25


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks for each language.

    `ranks[language, n]` is the rank of `ngrams[n]`, or -1 if absent. An extra last column covers
    out-of-vocabulary n-grams.
    """

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(
        self, texts: pa.StringArray, text_profile_size: int = TEXT_PROFILE_SIZE
    ) -> pa.StructArray:
        text_ids, ngrams, ranks = _build_text_profiles(texts, text_profile_size)
        ngram_idx = (
            pc.index_in(pa.array(ngrams), pa.array(self.ngrams))
            .fill_null(-1)
            .to_numpy()
        )
        max_distance = np.bincount(text_ids, minlength=len(texts)) * self.size
        # The last row represents the undetermined language, so there is always a runner-up.
        scores = np.zeros((len(self.languages) + 1, len(texts)))
        for score, language_ranks in zip(scores, self.ranks):
            ref_ranks = language_ranks[ngram_idx]
            out_of_place = np.where(
                ref_ranks < 0, self.size, np.minimum(abs(ref_ranks - ranks), self.size)
            )
            distance = np.bincount(text_ids, out_of_place, len(texts))
            score[:] = (max_distance - distance) / np.maximum(max_distance, 1)
        best_idx = np.where(
            max_distance > 0, scores.argmax(axis=0), len(self.languages)
        )
        top_two = np.sort(scores, axis=0)[-2:]
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        columns = [predictions, top_two[-1], top_two[-1] - top_two[0]]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "margin"])


def fit_profiles(
    docs: DataFrame,
    profile_size: int = LANGUAGE_PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit an n-gram profile per language on all rows of `docs(text, lang)` with non-null `lang`."""

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                languages, text_lang_ids = distinct(batch["lang"][chunk])
                lang_ids, ngrams, counts = count_ngrams(
                    batch["text"][chunk], text_lang_ids
                )
                columns = {
                    "lang": languages.take(lang_ids),
                    "ngram": ngrams,
                    "n": counts,
                }
                yield pa.record_batch(columns)

    texts = docs.where(isnotnull("lang")).select(
        "lang", sanitize_utf8("text").alias("text")
    )
    counts = map_batches(texts, count_by_language, "lang string, ngram long, n long")
    counts = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "ngram"))
    top_ngrams = counts.withColumn("rank", rank).where(col("rank") <= profile_size)
    top_ngrams = top_ngrams.limit(max_languages * profile_size + 1).toArrow()

    languages, lang_idx = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    ngrams, ngram_idx = np.unique(top_ngrams["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(languages), len(ngrams) + 1), -1, np.min_scalar_type(-profile_size)
    )
    ranks[lang_idx, ngram_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, profile_size)


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, its `score` and its `margin` over the second-best language.

    The score is 1 - distance / maximum possible distance.
    """
    prediction = apply_text_udf(
        profiles.identify, "lang_pred string, score double, margin double"
    )
    new_cols = {name: col("found")[name] for name in ("lang_pred", "score", "margin")}
    return restore_columns(
        docs.select(carried(docs), prediction.alias("found")), docs, **new_cols
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all fitted) with at least `min_score`.

    A null `lang` is filled with the prediction. If no profiles were fitted, only texts without
    letters are dropped.
    """
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored_df = with_language(docs.select(carried(docs), "text", "lang"), profiles)
    is_allowed = col("lang_pred").isin(
        list(profiles.languages if languages is None else languages)
    )
    scored_df = scored_df.where(is_allowed & (col("score") >= min_score))
    return restore_columns(scored_df, docs, lang=coalesce("lang", "lang_pred"))


def count_ngrams(
    texts: pa.StringArray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group ID, n-gram, count) arrays. N-grams are packed as 21-bit code points."""
    joined = " " + " ".join(texts.to_pylist()) + " "
    alphabet, symbols = _encode_letters(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    )
    base = len(alphabet)
    key_dtype = np.promote_types(
        np.min_scalar_type((int(group_ids.max()) + 1) * base**3), np.uint32
    )

    # Sort only the trigrams centred on each letter; unigram and bigram counts roll up from those.
    keys = np.repeat(group_ids.astype(key_dtype), pc.utf8_length(texts).to_numpy() + 1)[
        :-1
    ]
    for symbol in (symbols[1:-1], symbols[2:], symbols[:-2]):
        keys *= base
        keys += symbol
    keys, counts = np.unique(keys[symbols[1:-1] > 0], return_counts=True)
    bigram_keys, prev_char = np.divmod(keys, base)
    unigram_keys, next_char = np.divmod(bigram_keys, base)
    group_ids, letter = np.divmod(unigram_keys, base)
    word_starts = np.flatnonzero(prev_char == 0)
    prev_char = alphabet[prev_char]
    letter = alphabet[letter]
    next_char = alphabet[next_char]

    def sum_by_key(
        sorted_keys: np.ndarray, ngrams: np.ndarray, rows: np.ndarray | slice
    ) -> list:
        starts = np.flatnonzero(np.diff(sorted_keys[rows].astype(np.int64), prepend=-1))
        return [
            group_ids[rows][starts],
            ngrams[rows][starts],
            np.add.reduceat(counts[rows], starts),
        ]

    parts = [
        sum_by_key(unigram_keys, letter, slice(None)),
        sum_by_key(unigram_keys, prev_char << 21 | letter, word_starts),
        sum_by_key(bigram_keys, letter << 21 | next_char, slice(None)),
        [group_ids, prev_char << 42 | letter << 21 | next_char, counts],
    ]
    return tuple(
        np.concatenate(column).astype(np.int64, copy=False) for column in zip(*parts)
    )


def _encode_letters(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-case alphabet and each character's index in it. Non-letters map to space."""
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    chars = map(chr, np.flatnonzero(is_present))
    normalized = [ord(char.lower()[0] if char.isalpha() else " ") for char in chars]
    alphabet, indices = np.unique(normalized, return_inverse=True)
    symbol_lookup = np.zeros(len(is_present), np.min_scalar_type(len(alphabet)))
    symbol_lookup[is_present] = indices
    return alphabet, symbol_lookup[code_points]


def _build_text_profiles(
    texts: pa.StringArray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text ID, n-gram, rank) arrays for ranks below `size`. Ties share the minimum rank."""
    text_ids, ngrams, counts = count_ngrams(texts, np.arange(len(texts)))
    sort_keys = (text_ids << 32) - counts
    order = np.argsort(sort_keys)
    text_ids = text_ids[order]
    positions = np.arange(len(order))
    tie_start = np.maximum.accumulate(
        positions * (np.diff(sort_keys[order], prepend=0) != 0)
    )
    text_start = np.maximum.accumulate(positions * (np.diff(text_ids, prepend=0) != 0))
    ranks = tie_start - text_start
    return text_ids[ranks < size], ngrams[order[ranks < size]], ranks[ranks < size]
