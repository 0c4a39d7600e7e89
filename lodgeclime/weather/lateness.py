"""Feed latency metrics, used to decide how long to wait before finalising a day's output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lodgeclime.functions.dates import hours_since_midnight, parse_iso_date
from lodgeclime.operators.ranks import MEDIAN, percentile, get_values_at_ranks
from lodgeclime.sources.scratch import materialize

ALLOWED_LATENESS_HOURS = 72


def delay_hours() -> Column:
    return hours_since_midnight("reading_date", "received_at")


def summarise_feed_lateness(
    feed: DataFrame, allowed_lateness_hours: float = ALLOWED_LATENESS_HOURS
) -> DataFrame:
    """Return message, redelivery and late message counts and delay percentiles per reading date."""
    deliveries = feed.groupBy(
        "feed_id", parse_iso_date("wthr_date").alias("reading_date"), "received_at"
    )
    messages = deliveries.count().dropna()
    messages = materialize(
        messages.select("reading_date", "count", delay_hours().alias("hours"))
    )
    counts = messages.groupBy("reading_date").agg(
        count("*").alias("messages"),
        F.sum(col("count") - 1).alias("redeliveries"),
        count_if(col("hours") >= allowed_lateness_hours).alias("late_messages"),
        F.max("hours").alias("max_hours"),
    )
    ranks = {"median_hours": MEDIAN, "p95_hours": percentile(95)}
    delay_percentiles = get_values_at_ranks(messages, ["reading_date"], "hours", ranks)
    return counts.join(delay_percentiles, "reading_date").select(
        "reading_date", "messages", "redeliveries", "late_messages", *ranks, "max_hours"
    )
