"""Extract geocoding results from the reply log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, isnull, when

from lodgeclime.functions.replies import (
    parse_first_result,
    is_successful_reply,
    extract_coordinates,
    parse_results,
)
from lodgeclime.operators.picks import get_latest_records
from lodgeclime.operators.projections import with_columns_no_pushdown


def classify_replies(replies: DataFrame) -> DataFrame:
    """Return each reply's `outcome`, number of `results`, and first result's coordinates."""
    parsed = with_columns_no_pushdown(
        replies, list=when(is_successful_reply(), parse_results("body"))
    )
    parsed = parsed.withColumns(
        {"results": array_size("list")} | extract_coordinates(get("list", 0))
    )
    outcome = (
        when(~is_successful_reply(), "failed")
        .when(isnull("results"), "malformed")
        .when(col("results") == 0, "empty")
        .when(isnull("lat") | isnull("lng"), "incomplete")
        .otherwise("ok")
    )
    return parsed.select("reply_id", outcome.alias("outcome"), "results", "lat", "lng")


def with_first_result(successful_replies: DataFrame) -> DataFrame:
    """Add the `first` result of each body and its lat and lng, null if missing or malformed."""
    parsed = with_columns_no_pushdown(
        successful_replies, first=parse_first_result("body")
    )
    return with_columns_no_pushdown(parsed, **extract_coordinates("first"))


def get_latest_bodies(replies: DataFrame) -> DataFrame:
    """Return the `reply_id` and `body` of the latest successful reply per `query_text`.

    The body may be empty or malformed.
    """
    successful_replies = replies.where(is_successful_reply()).select(
        "query_text", "reply_id", "body"
    )
    return get_latest_records(successful_replies, ["query_text"], "reply_id")


def get_latest_answers(
    replies: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Return the reply_id, lat and lng of the latest successful reply per `query_text`.

    If given, `requests` holds the distinct queries to return. Parsing a body costs several times
    more than shuffling it, so bodies are parsed only after deduplication and filtering.
    """
    bodies = get_latest_bodies(replies)
    if requests is not None:
        bodies = bodies.join(requests, "query_text")
    return with_first_result(bodies).select("query_text", "reply_id", "lat", "lng")
