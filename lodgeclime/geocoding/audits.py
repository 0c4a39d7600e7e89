"""Quality and cost audits of the geocoding service, based on its reply log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    lit,
    octet_length,
    replace,
    struct,
    transform,
    unix_micros,
)

from lodgeclime.functions.dates import MICROS_PER_SECOND, to_utc_date
from lodgeclime.functions.geohash import DEFAULT_GRID, geohash
from lodgeclime.functions.replies import (
    is_successful_reply,
    extract_number,
    extract_coordinates,
    query_text,
    parse_results,
    extract_string,
)
from lodgeclime.functions.sphere import distance_km, is_valid_position
from lodgeclime.geocoding.answers import (
    get_latest_answers,
    get_latest_bodies,
    with_first_result,
)
from lodgeclime.operators.joins import salted_join
from lodgeclime.operators.projections import with_columns_no_pushdown
from lodgeclime.operators.ranks import MAXIMUM, MEDIAN, percentile, get_values_at_ranks
from lodgeclime.operators.sequences import KeyedSequences
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize


def find_ambiguous_replies(replies: DataFrame) -> DataFrame:
    """Find replies whose valid results span multiple geohash cells, so the first may be wrong.

    `best_rank` is the 1-based rank of the valid result with the highest confidence. Requires no
    shuffle.
    """

    def parse_candidate(result: Column, index: Column) -> Column:
        coordinates = [
            value.alias(name) for name, value in extract_coordinates(result).items()
        ]
        negated_confidence = coalesce(
            -extract_number(result, "$.confidence"), lit(float("inf"))
        )
        return struct(
            negated_confidence.alias("doubt"), (index + 1).alias("rank"), *coordinates
        )

    candidates = transform(parse_results("body"), parse_candidate)
    valid_candidates = F.filter(
        candidates, lambda result: is_valid_position(result.lat, result.lng)
    )
    # Two results with geometries need four opening braces, so this skips parsing most replies.
    brace_count = octet_length("body") - octet_length(replace("body", lit("{")))
    parsed = with_columns_no_pushdown(
        replies.where(is_successful_reply() & (brace_count >= 4)),
        usable=valid_candidates,
    )
    first = get("usable", 0)
    cells = transform(
        "usable", lambda result: DEFAULT_GRID.cell(result.lat, result.lng)
    )
    distances = transform(
        "usable",
        lambda result: distance_km(first.lat, first.lng, result.lat, result.lng),
    )
    return parsed.select(
        "reply_id",
        "query_text",
        array_size("usable").alias("candidates"),
        array_size(array_distinct(cells)).alias("cells"),
        array_max(distances).alias("farthest_km"),
        array_min("usable")["rank"].alias("best_rank"),
    ).where(col("cells") > 1)


def compute_accuracy_by_country(hotels: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute geohash matches and distance errors per country for hotels with valid coordinates."""
    ground_truth = hotels.where(is_valid_position(*COORDINATE_COLUMNS))
    ground_truth = ground_truth.select(
        "country", *COORDINATE_COLUMNS, query_text().alias("query_text")
    )
    results = get_latest_answers(replies).where(is_valid_position("lat", "lng"))
    compared = salted_join(ground_truth, results, ["query_text"]).select(
        "country",
        distance_km(*COORDINATE_COLUMNS, "lat", "lng").alias("km"),
        (
            DEFAULT_GRID.cell(*COORDINATE_COLUMNS) == DEFAULT_GRID.cell("lat", "lng")
        ).alias("same_cell"),
    )
    compared = materialize(compared)
    ranks = {"median_km": MEDIAN, "p90_km": percentile(90), "max_km": MAXIMUM}
    match_counts = compared.groupBy("country").agg(
        count("*").alias("compared"), count_if("same_cell").alias("same_cell")
    )
    return match_counts.join(
        get_values_at_ranks(compared, ["country"], "km", ranks).drop("n"), "country"
    )


def find_shared_points(replies: DataFrame, min_addresses: int = 3) -> DataFrame:
    """Find coordinates returned for many addresses, which suggests a city-level match."""
    results = with_first_result(get_latest_bodies(replies))
    by_point = results.where(isnotnull("lat") & isnotnull("lng")).groupBy("lat", "lng")
    return by_point.agg(
        count("*").alias("addresses"),
        F.min("query_text").alias("first_query_text"),
        count_if(extract_string("first", "$.components.kind") == "city").alias(
            "town_level"
        ),
    ).where(col("addresses") >= min_addresses)


def detect_answer_drift(replies: DataFrame) -> DataFrame:
    """Find valid results whose geohash cell differs from the previous one for the same query.

    These explain why a hotel's position can change between runs.
    """
    results = with_first_result(replies.where(is_successful_reply())).where(
        is_valid_position("lat", "lng")
    )
    result_columns = ["reply_id", "lat", "lng"]
    sequences = KeyedSequences.of(
        materialize(results.select("query_text", *result_columns)),
        ["query_text"],
        ["reply_id"],
    )
    with_previous = sequences.look_back(
        nearest={"previous": struct(*result_columns)}
    ).rows
    previous = ("previous.lat", "previous.lng")
    current = ("lat", "lng")
    return with_previous.where(
        DEFAULT_GRID.cell(*previous) != DEFAULT_GRID.cell(*current)
    ).select(
        "reply_id",
        "query_text",
        col("previous.reply_id").alias("previous_reply_id"),
        geohash(*previous).alias("previous_geohash"),
        geohash(*current).alias("geohash"),
        distance_km(*previous, *current).alias("moved_km"),
    )


def compute_daily_usage(replies: DataFrame, retry_seconds: int = 60) -> DataFrame:
    """Count total and failed calls per UTC day.

    `retries` counts calls after a recent failure; `wasted` counts calls for a query that had
    already succeeded.
    """
    calls = replies.select(
        "query_text", "fetched_at", "reply_id", is_successful_reply().alias("answered")
    )
    calls = KeyedSequences.of(
        calls, ["query_text"], ["fetched_at", "reply_id"]
    ).look_back(
        nearest={"previous": struct("fetched_at", "answered")},
        count={"earlier_answers": col("answered")},
    )
    elapsed_micros = unix_micros("fetched_at") - unix_micros("previous.fetched_at")
    is_retry = ~col("previous.answered") & (
        elapsed_micros <= retry_seconds * MICROS_PER_SECOND
    )
    return calls.rows.groupBy(to_utc_date("fetched_at").alias("call_date")).agg(
        count("*").alias("calls"),
        count_distinct("query_text").alias("addresses"),
        count_if(~col("answered")).alias("failed"),
        count_if(is_retry).alias("retries"),
        count_if(col("earlier_answers") > 0).alias("wasted"),
    )
