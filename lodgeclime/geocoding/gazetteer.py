"""A persistent cache of geocoded addresses, for reproducible reruns without API costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by

from lodgeclime.functions.replies import is_successful_reply
from lodgeclime.geocoding.answers import with_first_result
from lodgeclime.geocoding.geocoders import TableGeocoder
from lodgeclime.sources.layered_table import LayeredTable

_SCHEMA = """
    query_text string, reply_id long, fetched_at timestamp, lat double, lng double,
    first_fetched_at timestamp
"""


class Gazetteer:
    """Stores the latest reply with coordinates for each query.

    Upserts are idempotent, and batches may arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = LayeredTable(spark, path, _SCHEMA, ["query_text"], _combine)

    def upsert(self, replies: DataFrame) -> None:
        """Upsert new replies. Failed, empty or malformed replies never overwrite an entry."""
        results = with_first_result(replies.where(is_successful_reply()))
        entries = results.select("query_text", "reply_id", "fetched_at", "lat", "lng")
        geocoded = entries.where(isnotnull("lat") & isnotnull("lng"))
        self._table.merge(geocoded.withColumn("first_fetched_at", col("fetched_at")))

    def read(self) -> DataFrame:
        return self._table.read()

    def geocoder(self) -> TableGeocoder:
        return TableGeocoder(self.read())


def _combine(entries: DataFrame) -> DataFrame:
    return entries.groupBy("query_text").agg(
        F.max("reply_id").alias("reply_id"),
        *[
            max_by(name, "reply_id").alias(name)
            for name in ("fetched_at", "lat", "lng")
        ],
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
