"""Column expressions for building geocoder queries and parsing replies.

A reply body is a JSON array of results such as
`{"components": {"kind": "road"}, "confidence": 7, "geometry": {"lat": 1.5, "lng": 2.5}}`.
Bodies are parsed as variants, so a result with an unexpected schema doesn't affect the others.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lodgeclime.functions.columns import ColumnOrName

HTTP_OK = 200
# HTTP statuses that the service returns when the quota or rate limit is exceeded.
THROTTLED_STATUSES = (402, 429)

# The result fields used by this library.
_RESULT_SCHEMA = """
    geometry struct<lat variant, lng variant>, confidence variant, formatted variant,
    components struct<kind variant, city variant, country_code variant>
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def query_text() -> Column:
    """Build a hotel's `address, city, country` query, or null if any of the three is null."""
    return concat("address", lit(", "), "city", lit(", "), "country")


def is_successful_reply() -> Column:
    """Return whether a logged request succeeded. False for errors and timeouts (null status)."""
    return col("status").eqNullSafe(HTTP_OK)


def parse_results(body: ColumnOrName) -> Column:
    """Parse a body into an array of variants, or null unless it is exactly one JSON array."""
    return _parse_strict_json(body, "", "array<variant>")


def parse_first_result(body: ColumnOrName) -> Column:
    """Return the first element of `parse_results` without the cost of extracting the others."""
    return _parse_strict_json(body, "[0]", "variant")


def extract_number(result: ColumnOrName, path: str) -> Column:
    """Extract the JSON number at `path`, or null if it is missing or has any other JSON type."""
    # Strings keep their quotes when serialized back to JSON, so numeric strings fail the cast.
    return to_json(try_variant_get(result, path, "variant")).try_cast("double")


def extract_string(result: ColumnOrName, path: str) -> Column:
    return try_variant_get(result, path, "string")


def extract_coordinates(result: ColumnOrName) -> dict[str, Column]:
    """Extract `lat` and `lng` columns from a result, each null if missing."""
    return {
        "lat": extract_number(result, "$.geometry.lat"),
        "lng": extract_number(result, "$.geometry.lng"),
    }


def _parse_strict_json(text: ColumnOrName, path: str, target_type: str) -> Column:
    """Extract the value at `path`, or null unless the text is exactly one JSON value.

    Spark's JSON parsers ignore trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel parses as the second
    element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))

    def validate_and_extract(parsed: Column) -> Column:
        sentinel_matches = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(
            sentinel_matches, try_variant_get(parsed, f"$[0]{path}", target_type)
        )

    parsed = coalesce(
        try_parse_json(wrapped_json), _parse_with_duplicate_keys(wrapped_json)
    )
    # Bind the value to a lambda argument so the JSON is parsed once rather than at each reference.
    return transform(array(parsed), validate_and_extract)[0]


def _parse_with_duplicate_keys(wrapped_json: Column) -> Column:
    """Parse sentinel-wrapped JSON into a variant when duplicate keys make the variant parser fail.

    A result with duplicate keys keeps only the known fields, using the last value of each.
    """

    def parse_result(text: Column) -> Column:
        known_fields = to_variant_object(from_json(text, _RESULT_SCHEMA))
        return coalesce(try_parse_json(text), known_fields)

    def build_variant(elements: Column) -> Column:
        results = from_json(get(elements, 0), "array<string>")
        sentinel = try_parse_json(get(elements, 1))
        results = to_variant_object(transform(results, parse_result))
        return to_variant_object(array(results, sentinel))

    return transform(
        array(from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS)),
        build_variant,
    )[0]
