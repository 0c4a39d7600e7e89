"""Match hotels with missing coordinates to hotels with valid coordinates by text similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, md5, unhex

from lodgeclime.functions.sphere import is_valid_position
from lodgeclime.functions.text import normalize_text
from lodgeclime.hotels.coordinates import is_missing_coordinate
from lodgeclime.operators.joins import salted_join, add_column_suffix
from lodgeclime.operators.trigram_join import PAIRING_SHARD_ROWS, find_similar_texts
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize


def text_matches(hotels: DataFrame) -> DataFrame:
    """Return pairs of an `id` with a missing coordinate and a similar `match_id` with a valid position.

    `similarity` is the Jaccard index of the trigrams of name, address and city; see
    `find_similar_texts`. Texts are deduplicated first, so each distinct text is compared once.
    """
    hotel_texts = hotels.dropna(subset=["id", "name", "address", "city"])
    hotel_texts = hotel_texts.where(
        is_missing_coordinate() | is_valid_position(*COORDINATE_COLUMNS)
    ).select(
        "id",
        normalize_text(concat_ws(" ", "name", "address", "city")).alias("text"),
        is_valid_position(*COORDINATE_COLUMNS).alias("located"),
    )
    # Use the text's MD5 digest as a compact join key; the collision risk is negligible.
    hotel_texts = hotel_texts.where(length("text") >= 3).withColumn(
        "key", unhex(md5("text"))
    )
    keyed_hotels = materialize(hotel_texts.distinct())

    pairs = find_similar_texts(
        keyed_hotels.drop("id").withColumnRenamed("located", "is_right").distinct()
    )
    for suffix, is_located in (("a", False), ("b", True)):
        ids = add_column_suffix(
            keyed_hotels.where(col("located") == is_located).select("key", "id"), suffix
        )
        pairs = salted_join(
            ids, pairs, [f"key_{suffix}"], shard_rows=PAIRING_SHARD_ROWS
        )
    return (
        pairs.where(col("id_a") != col("id_b"))
        .groupBy(col("id_a").alias("id"), col("id_b").alias("match_id"))
        .agg(F.max("similarity").alias("similarity"))
    )
