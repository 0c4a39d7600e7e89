"""Trust scores for geocoder answers, from a model trained on hotels with known coordinates."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    get,
    isnotnull,
    lit,
    rint,
    when,
)

from lodgeclime.functions.replies import (
    extract_number,
    extract_coordinates,
    query_text,
    parse_results,
    extract_string,
)
from lodgeclime.functions.sphere import distance_km, is_valid_position
from lodgeclime.functions.text import normalize_text
from lodgeclime.geocoding.answers import get_latest_bodies
from lodgeclime.models.linear import weighted_sum
from lodgeclime.operators.joins import salted_join
from lodgeclime.operators.projections import with_columns_no_pushdown
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize_with_metrics

CORRECT_WITHIN_KM = 1
# Hold out one in this many hotels for model evaluation.
HOLDOUT_MODULUS = 3
REGULARISATION = 0.01


def score_answers(hotels: DataFrame, replies: DataFrame) -> DataFrame:
    """Return `correct` (null if unknown), `held_out` and `trust` for each hotel and answer.

    `trust` is the probability that the answer is correct, from a logistic regression on the reply
    and the hotel's text fields. The hotel's coordinates are used only to derive the labels.
    """
    hotel_queries = hotels.where(isnotnull("id")).withColumn("query_text", query_text())
    hotel_answers = salted_join(
        hotel_queries, _extract_answer_details(replies), ["query_text"]
    )
    is_correct = when(
        is_valid_position(*COORDINATE_COLUMNS),
        distance_km(*COORDINATE_COLUMNS, "lat", "lng") <= CORRECT_WITHIN_KM,
    )
    features = _build_feature_columns()
    examples = hotel_answers.select(
        "id", "reply_id", is_correct.alias("correct"), *features.values()
    )
    examples = examples.toDF("id", "reply_id", "correct", *features).groupBy(
        "id", "reply_id"
    )
    examples = examples.agg(
        bool_or("correct").alias("correct"),
        (col("id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        *[
            coalesce(F.max(name).cast("double"), lit(0.0)).alias(name)
            for name in features
        ],
    )
    is_training = isnotnull("correct") & ~col("held_out")
    examples, metrics = materialize_with_metrics(
        examples, training=count_if(is_training)
    )
    trust = (
        _fit_logistic_regression(examples.where(is_training), list(features))
        if metrics["training"]
        else lit(0.5)
    )
    return examples.select(
        "id", "reply_id", "correct", "held_out", trust.alias("trust")
    )


def _extract_answer_details(replies: DataFrame) -> DataFrame:
    answers = with_columns_no_pushdown(
        get_latest_bodies(replies), results=parse_results("body")
    )
    first_result = get("results", 0)
    details = {
        "kind": extract_string(first_result, "$.components.kind"),
        "found_city": extract_string(first_result, "$.components.city"),
        "found_country": extract_string(first_result, "$.components.country_code"),
        "formatted": extract_string(first_result, "$.formatted"),
        "confidence": extract_number(first_result, "$.confidence"),
        "alternatives": array_size("results") - 1,
    }
    valid_answers = with_columns_no_pushdown(
        answers, **extract_coordinates(first_result)
    ).where(is_valid_position("lat", "lng"))
    return valid_answers.withColumns(details).drop("body", "results")


def _build_feature_columns() -> dict[str, Column]:
    return {
        "is_building": col("kind") == "building",
        "is_road": col("kind") == "road",
        "is_town": col("kind") == "city",
        "stated_confidence": when(col("confidence").between(0, 10), rint("confidence")),
        "states_confidence": isnotnull("confidence"),
        "same_city": normalize_text("found_city") == normalize_text("city"),
        "same_country": normalize_text("found_country") == normalize_text("country"),
        "echoes_query": normalize_text("formatted") == normalize_text("query_text"),
        "has_alternatives": col("alternatives") > 0,
        "has_house_number": col("address").rlike(r"\d"),
    }


def _fit_logistic_regression(training: DataFrame, features: list[str]) -> Column:
    # The features have low cardinality, so identical examples aggregate into a small weighted set.
    vector = array_to_vector(array(*features)).alias("features")
    example_counts = training.groupBy("correct", *features).count()
    weighted_examples = example_counts.select(
        vector, col("correct").cast("double").alias("label"), "count"
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, tol=1e-4
    ).fit(weighted_examples)
    return 1 / (
        1 + exp(-(weighted_sum(features, model.coefficients) + model.intercept))
    )
