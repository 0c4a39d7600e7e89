"""Trigram-based text similarity join that avoids an all-pairs comparison.

Candidate pairs are generated by MinHash banding. A band becomes oversized when many texts share a
long substring, such as the address of a large building; in those bands, candidates must also share
one of their rarest trigrams. This is the prefix filter of Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (WWW 2008), and it introduces no false negatives.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lodgeclime.functions.minhash import trigram_signature
from lodgeclime.operators.joins import (
    estimate_memory_bytes,
    salted_join,
    sized_join,
    repartition_by_keys,
    materialized_join,
    add_column_suffix,
)
from lodgeclime.operators.projections import with_columns_no_pushdown
from lodgeclime.sources.scratch import materialize, materialize_with_metrics

# The MinHash bands are tuned to this threshold.
MIN_SIMILARITY = Fraction(3, 4)
CROWDED_BAND = 32
# Each row in a shard joins to every row with the same key on the other side, so keep shards small.
PAIRING_SHARD_ROWS = 1000

_TEXT_KEYS = ["key", "is_right"]


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return similar (left `key_a`, right `key_b`) pairs with their exact Jaccard `similarity`.

    `texts` must have distinct (key, is_right, text) rows, where each key identifies one text of at
    least three code points. The false negative rate is 0.3% at the threshold and negligible above.
    """
    signatures = repartition_by_keys(texts, "key").withColumn(
        "signature", trigram_signature("text")
    )
    grams = array_distinct("signature.grams").alias("grams")
    texts = materialize(signatures.select(*_TEXT_KEYS, grams, "signature.bands"))

    left, right = _split_sides(_assign_bands(texts), but=["band"])
    candidates = salted_join(right, left, ["band"], shard_rows=PAIRING_SHARD_ROWS)
    left, right = _split_sides(texts.drop("bands"))
    pairs = (
        candidates.select("key_a", "key_b")
        .distinct()
        .join(left, "key_a")
        .join(right, "key_b")
    )
    overlap = array_size(array_intersect("grams_a", "grams_b"))
    similarity = overlap / (array_size("grams_a") + array_size("grams_b") - overlap)
    scored = with_columns_no_pushdown(pairs, similarity=similarity).drop(
        "grams_a", "grams_b"
    )
    return scored.where(col("similarity") >= float(MIN_SIMILARITY))


def _split_sides(df: DataFrame, but: Sequence[str] = ()) -> list[DataFrame]:
    return [
        add_column_suffix(
            df.where(col("is_right") == is_right).drop("is_right"), suffix, but
        )
        for suffix, is_right in (("a", False), ("b", True))
    ]


def _assign_bands(texts: DataFrame) -> DataFrame:
    """Return one row per text and `band`, splitting oversized bands by rare trigrams."""
    banded = texts.select(*_TEXT_KEYS, explode("bands").alias("band"))
    band_sizes = banded.where(~col("is_right")).groupBy("band").count()
    hot_bands = band_sizes.where(col("count") > CROWDED_BAND)
    hot_bands, metrics = materialize_with_metrics(
        hot_bands, bytes=estimate_memory_bytes(hot_bands)
    )
    if not metrics["bytes"]:
        return banded
    normal_rows, hot_rows = (
        sized_join(banded, hot_bands, metrics["bytes"], ["band"], how)
        for how in ("left_anti", "left_semi")
    )
    prefixes = _build_prefix_signatures(
        materialize(texts.join(hot_rows, _TEXT_KEYS, "left_semi").drop("bands"))
    )
    exploded = hot_rows.join(materialize(prefixes), _TEXT_KEYS).withColumn(
        "mark", explode("marks")
    )
    return normal_rows.unionByName(
        exploded.select(*_TEXT_KEYS, xxhash64("band", "mark").alias("band"))
    )


def _build_prefix_signatures(texts: DataFrame) -> DataFrame:
    """Compute each text's prefix signatures (`marks`). Any similar left/right pair shares one.

    With trigrams sorted by ascending frequency, a short prefix of the smaller set overlaps a longer
    prefix of the larger. Each signature hashes a trigram with the side assumed to be smaller.
    """
    trigrams = texts.select(*_TEXT_KEYS, explode("grams").alias("gram"))
    with_counts = materialized_join(
        trigrams, trigrams.groupBy("gram").count(), ["gram"]
    )
    rarest_first = sort_array(collect_list(struct("count", "gram")))["gram"]
    ordered = with_counts.groupBy(_TEXT_KEYS).agg(rarest_first.alias("grams"))

    def hash_prefix(min_overlap: Fraction, right_is_smaller: Column) -> Column:
        size = array_size("grams")
        length = (
            size
            - ceil(size * min_overlap.numerator / min_overlap.denominator).cast("int")
            + 1
        )
        return transform(
            F.slice("grams", 1, length), lambda gram: xxhash64(gram, right_is_smaller)
        )

    as_smaller = hash_prefix(2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY), col("is_right"))
    as_larger = hash_prefix(MIN_SIMILARITY, ~col("is_right"))
    return ordered.select(*_TEXT_KEYS, concat(as_smaller, as_larger).alias("marks"))
