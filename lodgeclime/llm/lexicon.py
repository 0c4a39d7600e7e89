"""Match abusive terms, including obfuscated spellings, and mine lexicons from labelled texts.

A term is either a whole word or a stem ending in `*`, which matches any word with that prefix.
"""

import re
import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sort_array,
)

from lodgeclime.llm.batches import (
    distinct,
    from_bytes,
    lengths_to_offsets,
    apply_text_udf,
    split_words,
    get_utf8_buffers,
)
from lodgeclime.operators.joins import materialized_join
from lodgeclime.sources.scratch import materialize

# Common English insults and profanities. Mining adds corpus-specific and non-English terms.
INSULTS = """
    arsehole* asshole* bastard* bitch* bullshit cretin* dickhead* dimwit* dipshit* douchebag*
    dumbass* fuck* halfwit* idiot* imbecil* jackass* loser losers lowlife* moron* motherfuck*
    nitwit* scum scumbag* shithead* shitty slut* stupid twat* wanker* whore*
""".split()

STEM_LENGTHS = range(3, 9)
# Each distinct word that a term matches in an example counts as one occurrence, up to this cap.
OCCURRENCES_PER_EXAMPLE = 8
# Minimums per term: positive examples, positive occurrences, and positive share of occurrences.
MIN_EXAMPLES = 2
MIN_OCCURRENCES = 4
MIN_PRECISION = 0.7
MAX_CANDIDATES = 20_000
# Minimum marginal gain for a core term, where an occurrence in an uncovered example counts as 1.
MIN_COVERAGE_GAIN = 1.5
NEGATIVE_COST = 2

_CLAUSE_PUNCTUATION = b',;:?()[]{}<>"/|'
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    _CLAUSE_PUNCTUATION, b" " * len(_CLAUSE_PUNCTUATION)
)
_STRIP_CHARS = string.punctuation + "¡¿«»‘’“”„…"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = "|".join(
    [r"[a-z][013457@$!*]|[013457][a-z]|(^|[._-])[a-z][._-][a-z][._-]"]
    + [letter * 3 for letter in string.ascii_lowercase]
)


class Vocabulary(NamedTuple):
    """Encoded texts: `words` indexes the distinct `written` forms and their normalized `plain` forms."""

    words: np.ndarray
    owners: np.ndarray
    written: pa.StringArray
    plain: pa.StringArray
    is_disguised: np.ndarray


class Lexicon:
    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(set(terms))
        self._words = [term for term in self.terms if not term.endswith("*")]
        self._stems = [term[:-1] for term in self.terms if term.endswith("*")]

    def matches(self, normalized: pa.StringArray) -> np.ndarray:
        is_match = pc.is_in(normalized, pa.array(self._words, pa.string()))
        for length in set(map(len, self._stems)):
            stems = pa.array([stem for stem in self._stems if len(stem) == length])
            is_match = pc.or_(
                is_match,
                pc.is_in(pc.utf8_slice_codeunits(normalized, 0, length), stems),
            )
        return is_match.to_numpy(zero_copy_only=False)


def build_vocabulary(texts: pa.StringArray) -> Vocabulary:
    """Split texts into words, then lowercase, trim and deobfuscate (`1d10t`, `i.d.i.o.t`, `idiooot`)."""
    data, offsets = get_utf8_buffers(texts)
    spaced = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    words = split_words(from_bytes(spaced, offsets, pa.string()))
    raw_words, word_codes = distinct(words.values)
    normalized = pc.utf8_trim(pc.utf8_lower(raw_words), _STRIP_CHARS)
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1\1+", r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in normalized.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        normalized, is_obfuscated, pa.array(deobfuscated, pa.string())
    )
    return Vocabulary(
        word_codes, words.owners, raw_words, normalized, np.asarray(is_obfuscated)
    )


def find_candidate_terms(
    sample: DataFrame, num_folds: int, max_terms: int = MAX_CANDIDATES
) -> pa.Table:
    """Return the terms most associated with positive examples: `term`, `positives`, `negatives`.

    `positives` lists the example id of each positive occurrence, so the sample bounds its size.
    `negatives` counts negative occurrences per fold, where the fold is `example % num_folds`.
    """
    positives = _explode_term_occurrences(sample.where("label = 1")).groupBy("term")
    positives = positives.agg(sort_array(collect_list("example")).alias("positives"))
    positives = materialize(positives.where(array_size("positives") >= MIN_OCCURRENCES))

    # Most examples are negative, so semi-join first to count only terms that can still qualify.
    negatives = _explode_term_occurrences(sample.where("label = 0"))
    negatives = materialized_join(
        negatives, positives.select("term"), ["term"], "left_semi"
    )
    fold_counts = array(
        *[count_if(col("example") % num_folds == fold) for fold in range(num_folds)]
    )
    negatives = negatives.groupBy("term").agg(
        fold_counts.alias("negatives"), count("*").alias("n")
    )

    margin = array_size("positives") - coalesce("n", lit(0))
    candidates = positives.join(negatives, "term", "left").where(margin >= 0)
    candidates = candidates.withColumn(
        "negatives", coalesce("negatives", lit([0] * num_folds))
    )
    return (
        candidates.orderBy(margin.desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )


def mine_lexicons(
    candidates: pa.Table, num_folds: int, holdout_fold: int | None = None
) -> tuple[Lexicon, Lexicon]:
    """Return a compact core lexicon covering the positive examples, and one of all precise terms.

    The core is a greedy set cover in which each selected term halves the weight of its examples.
    Words that merely co-occur with abusive ones, as in near-duplicate texts, add little coverage.
    """
    terms = np.array(candidates["term"].to_pylist(), dtype=object)
    examples = pc.list_flatten(candidates["positives"]).to_numpy()
    term_ids = np.arange(len(terms)).repeat(
        pc.list_value_length(candidates["positives"]).to_numpy()
    )
    is_train_fold = np.arange(num_folds) != holdout_fold
    examples, term_ids = (
        examples[is_train_fold[examples % num_folds]],
        term_ids[is_train_fold[examples % num_folds]],
    )
    negatives = (
        pc.list_flatten(candidates["negatives"]).to_numpy().reshape(-1, num_folds)
        @ is_train_fold
    )
    positives = np.bincount(term_ids, minlength=len(terms))
    is_new_example = (np.diff(term_ids, prepend=-1) != 0) | (
        np.diff(examples, prepend=-1) != 0
    )
    is_precise = (positives >= MIN_OCCURRENCES) & (
        positives >= MIN_PRECISION * (positives + negatives)
    )
    is_precise &= (
        np.bincount(term_ids[is_new_example], minlength=len(terms)) >= MIN_EXAMPLES
    )

    # Break coverage ties in favour of the longest term, which is least prone to false positives.
    penalty = NEGATIVE_COST * negatives + 1e-6 / np.fromiter(map(len, terms), float)
    core, is_eligible, example_weights = (
        [],
        is_precise.copy(),
        np.ones(examples.max(initial=0) + 1),
    )
    while is_eligible.any():
        gain = np.bincount(term_ids, example_weights[examples], len(terms)) - penalty
        is_eligible &= gain >= MIN_COVERAGE_GAIN
        if is_eligible.any():
            best = np.flatnonzero(is_eligible)[gain[is_eligible].argmax()]
            core.append(terms[best])
            example_weights[examples[term_ids == best]] /= 2
            is_eligible[is_eligible] = [
                not _terms_overlap(terms[best], term) for term in terms[is_eligible]
            ]
    return Lexicon(core), Lexicon(terms[is_precise])


def _terms_overlap(a: str, b: str) -> bool:
    """Return whether any word can match both terms."""
    return a == b or any(
        x.endswith("*") and y.startswith(x[:-1]) for x, y in [(a, b), (b, a)]
    )


def _explode_term_occurrences(examples: DataFrame) -> DataFrame:
    """Return one (`example`, `term`) row per occurrence."""
    with_terms = examples.withColumn(
        "terms", apply_text_udf(_extract_terms, "array<string>")
    )
    return with_terms.select("example", explode("terms").alias("term"))


def _extract_terms(texts: pa.StringArray) -> pa.ListArray:
    vocabulary = build_vocabulary(texts)
    normalized, normalized_codes = distinct(vocabulary.plain)
    text_word_pairs = pc.unique(
        vocabulary.owners << 32 | normalized_codes[vocabulary.words]
    ).to_numpy()
    text_indices, word_codes = np.divmod(text_word_pairs, 1 << 32)

    stems = [pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS]
    forms = [
        normalized,
        *[pc.binary_join_element_wise(stem, "*", "") for stem in stems],
    ]
    terms, term_codes = distinct(pa.concat_arrays(forms))
    is_long_enough = (
        pc.utf8_length(normalized).to_numpy() >= np.array([1, *STEM_LENGTHS])[:, None]
    )
    pairs = text_indices << 32 | term_codes.reshape(is_long_enough.shape)[:, word_codes]
    pairs, counts = np.unique(pairs[is_long_enough[:, word_codes]], return_counts=True)
    text_indices, matched_codes = np.divmod(
        pairs.repeat(counts.clip(max=OCCURRENCES_PER_EXAMPLE)), 1 << 32
    )
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, terms.take(matched_codes))
