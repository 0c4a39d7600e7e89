"""Parse free-form addresses into components and clean them to improve the geocoding match rate.

An address is split into clauses on commas, semicolons or line breaks. The street clause has its
house number first (`12 Mill Lane`) or last (`Mill Lane 12`). If there is exactly one such clause,
it becomes the cleaned address; otherwise the full text is kept, minus obvious noise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from lodgeclime.functions.text import normalize_nfc, normalize_whitespace
from lodgeclime.operators.projections import with_columns_no_pushdown

# Placeholder values that catalogues use for an unknown address.
PLACEHOLDERS = ["n/a", "na", "none", "null", "unknown", "tbd", "-", "?"]
# Unit designators, which identify part of a building.
UNIT_WORDS = [
    "unit",
    "apartment",
    "apt",
    "suite",
    "ste",
    "flat",
    "room",
    "floor",
    "building",
]
# Words that introduce directions for visitors, which a geocoder cannot use.
DIRECTION_WORDS = [
    "near",
    "opposite",
    "behind",
    "next to",
    "close to",
    "c/o",
    "rear entrance",
]

_HOUSE_NUMBER = r"\d+\p{L}?(?:[-/]\d+\p{L}?)?"
# British, Canadian and Dutch postal codes, followed by numeric-only formats.
_ALPHANUMERIC_POSTAL_CODE = r"[A-Z]{1,2}\d[A-Z\d]? \d[A-Z]{2}|[A-Z]\d[A-Z] ?\d[A-Z]\d"
_POSTAL_CODE = rf"(?:{_ALPHANUMERIC_POSTAL_CODE}|\d{{4}} ?[A-Z]{{2}}|\d{{4,6}}(?:-\d{{3,4}})?)(?=[ ,]|$)"
_UNIT = rf"(?i)(?:^| )(?:(?:{'|'.join(UNIT_WORDS)})\.? #?|# ?)(\p{{L}}?\d[\w-]*|\p{{L}})(?= |$)"
_DIRECTION = f"(?:{'|'.join(DIRECTION_WORDS)})"
# Within a clause, a capitalised direction word is treated as part of a name: `5 Old Near East Road`.
_TRAILING_DIRECTIONS = (
    rf"^(\d\S* .+?|\D+ \d\S*) (?:{_DIRECTION}|(?i:{_DIRECTION} the))(?: .*)?$"
)
_NUMBER_FIRST = rf"^({_HOUSE_NUMBER}) ([\d ]*+\p{{L}}.*)$"
# If punctuation was stripped, `10 12` is a range and `8 A` is a single house number. A numbered
# district such as `08 Oldtown` may follow.
_NUMBER_LAST = (
    rf"^(\p{{L}}\D*) ({_HOUSE_NUMBER}(?: \d{{1,3}}| \p{{L}})*?)(?: \d\d \p{{L}}\D+)?$"
)


def parse_addresses(hotels: DataFrame) -> DataFrame:
    """Add `house_number`, `street`, `unit`, `postal_code` and `clean_address`, null where absent.

    `clean_address` is the geocoder input: the number and street in their original order, or the
    full text if the parse is ambiguous. `had_noise` flags rows where directions or placeholders
    were dropped. An optional `city` column helps distinguish postal codes from other numbers.
    """
    city = (
        normalize_whitespace(normalize_nfc("city"))
        if "city" in hotels.columns
        else lit("")
    )
    clauses = transform(
        split(normalize_nfc("address"), r"[,;\r\n]"), normalize_whitespace
    )
    df = with_columns_no_pushdown(
        hotels, _all=array_remove(clauses, ""), _city=_to_literal_pattern(city)
    )
    df = with_columns_no_pushdown(df, _clauses=_drop_noise_clauses(col("_all")))
    df = with_columns_no_pushdown(
        df, _places=_regroup_clauses(col("_clauses"), col("_city"))
    )
    street_candidates = F.filter(
        "_places", lambda text, i: _has_house_number(text) & ~_may_be_town_line(text, i)
    )
    df = with_columns_no_pushdown(df, _streets=street_candidates)
    matched_clause = when(array_size("_streets") == 1, get("_streets", 0))

    def extract_component(number_first_group: int, number_last_group: int) -> Column:
        number_first_match = _regexp_extract_or_null(
            matched_clause, _NUMBER_FIRST, number_first_group
        )
        return coalesce(
            number_first_match,
            _regexp_extract_or_null(matched_clause, _NUMBER_LAST, number_last_group),
        )

    street_clause = coalesce(matched_clause, get("_places", 0))
    remaining_text = array_join(array_remove("_places", street_clause), ", ")
    parsed_columns = {
        "house_number": extract_component(1, 2),
        "street": coalesce(extract_component(2, 1), street_clause),
        "unit": _regexp_extract_or_null(array_join("_clauses", " "), _UNIT, 1),
        "postal_code": _regexp_extract_or_null(
            remaining_text, f"(?:^| )({_POSTAL_CODE})", 1
        ),
        "clean_address": coalesce(
            matched_clause, nullif(array_join("_clauses", ", "), lit(""))
        ),
        "had_noise": ~col("_clauses").eqNullSafe(col("_all")),
    }
    return df.withColumns(parsed_columns).drop(
        "_all", "_city", "_clauses", "_places", "_streets"
    )


def with_clean_addresses(hotels: DataFrame) -> DataFrame:
    """Replace `address` with `clean_address` to prepare hotels for geocoding.

    Listings in the same building then share one request, and placeholders trigger no request.
    """
    cleaned = parse_addresses(hotels).withColumn("address", col("clean_address"))
    return cleaned.select(hotels.columns)


def _drop_noise_clauses(clauses: Column) -> Column:
    """Drop placeholders, and directions unless they may be the street, as in `Near East Road 5`."""

    def is_direction(clause: Column) -> Column:
        return clause.rlike(f"(?i)^{_DIRECTION}(?: |$)")

    has_street_clause = exists(
        clauses, lambda text: _has_house_number(text) & ~is_direction(text)
    )

    def should_keep(clause: Column, index: Column) -> Column:
        may_be_street = ((index == 0) | clause.rlike(r"\d")) & ~has_street_clause
        return ~lower(clause).isin(PLACEHOLDERS) & (
            ~is_direction(clause) | may_be_street
        )

    filtered = F.filter(clauses, should_keep)
    return transform(
        filtered, lambda clause: regexp_replace(clause, _TRAILING_DIRECTIONS, "$1")
    )


def _regroup_clauses(clauses: Column, city_pattern: Column) -> Column:
    """Remove units, attach standalone house numbers to their street and split off postal codes."""
    without_units = transform(
        clauses, lambda text: trim(regexp_replace(text, _UNIT, ""))
    )
    text = array_join(array_remove(without_units, ""), ", ")
    postal_city_template = f"(?<=[^ ,]) ({_POSTAL_CODE} %1$s|%1$s (?:[A-Z]{{2}} )?{_POSTAL_CODE})(?=[ ,]|$)"
    rewrites = [
        (rf"^({_HOUSE_NUMBER}), (?=\p{{L}}[^\d,]*(?:,|$))", "$1 "),
        (r"^([^\d,]+), (\d{1,3}\p{L}?(?:[-/]\d+\p{L}?)?)(?=,|$)", "$1 $2"),
        (format_string(rf"(\d[^,]*?){postal_city_template}", city_pattern), "$1, $2"),
        (rf"(\p{{L}}\.? {_HOUSE_NUMBER}) ({_POSTAL_CODE})", "$1, $2"),
        (
            rf"(\d[^,]*?)(?<=[^ ,]) ({_ALPHANUMERIC_POSTAL_CODE}|\d{{5}}(?= \p{{L}}{{3}}))",
            "$1, $2",
        ),
    ]
    for pattern, replacement in rewrites:
        text = regexp_replace(text, pattern, replacement)
    return array_remove(split(text, ", "), "")


def _has_house_number(clause: Column) -> Column:
    return clause.rlike(r"\d") & clause.rlike(f"{_NUMBER_FIRST}|{_NUMBER_LAST}")


def _may_be_town_line(clause: Column, index: Column) -> Column:
    """Check whether a clause after the first may contain a postal code, as in `Quay, 4021 Town`."""
    return (index > 0) & clause.rlike(r"\d{4}")


def _to_literal_pattern(text: Column) -> Column:
    """Build a case-insensitive regex for the literal text. Null or empty text never matches."""
    escaped = regexp_replace(nullif(text, lit("")), r"\p{Punct}", r"\\$0")
    return coalesce(concat(lit("(?iu:"), escaped, lit(")")), lit("(?!)"))


def _regexp_extract_or_null(text: Column, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))
