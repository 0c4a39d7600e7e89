"""Declared schemas of the input tables and of the enriched output. Every field is nullable."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


HOTELS = StructType(
    _build_fields(
        id=LongType(),
        name=StringType(),
        country=StringType(),
        city=StringType(),
        address=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
    )
)

WEATHER = StructType(
    _build_fields(
        lng=DoubleType(),
        lat=DoubleType(),
        avg_tmpr_f=DoubleType(),
        avg_tmpr_c=DoubleType(),
        wthr_date=StringType(),
        year=IntegerType(),
        month=IntegerType(),
        day=IntegerType(),
    )
)

WEATHER_FEED = StructType(
    _build_fields(feed_id=LongType(), received_at=TimestampType()) + WEATHER.fields
)

HOTEL_CSV = StructType(
    _build_fields(file_name=StringType(), line_no=LongType(), line_text=StringType())
)

HOTEL_CHANGES = StructType(
    _build_fields(change_id=LongType(), changed_at=TimestampType(), op=StringType())
    + HOTELS.fields
)

COORDINATE_FIXES = StructType(
    _build_fields(
        fix_id=LongType(),
        hotel_id=LongType(),
        latitude=StringType(),
        longitude=StringType(),
    )
)

GEOCODER_REPLIES = StructType(
    _build_fields(
        reply_id=LongType(),
        query_text=StringType(),
        fetched_at=TimestampType(),
        status=IntegerType(),
        body=StringType(),
    )
)

GEOHASHED_WEATHER = StructType(WEATHER.fields + _build_fields(geohash=StringType()))

ENRICHED = StructType(GEOHASHED_WEATHER.fields + HOTELS.fields)

# Tables updated from the feed record each reading's source message in `feed_id`.
WEATHER_WITH_FEED_ID = StructType(WEATHER.fields + _build_fields(feed_id=LongType()))
GEOHASHED_WEATHER_WITH_FEED_ID = StructType(
    GEOHASHED_WEATHER.fields + _build_fields(feed_id=LongType())
)
ENRICHED_WITH_FEED_ID = StructType(ENRICHED.fields + _build_fields(feed_id=LongType()))

DAY_COLUMNS = ["year", "month", "day"]
# Coordinate columns of the hotels table.
COORDINATE_COLUMNS = ["latitude", "longitude"]

TABLES = {
    "hotels": HOTELS,
    "weather": WEATHER,
    "weather_feed": WEATHER_FEED,
    "hotel_csv": HOTEL_CSV,
    "hotel_changes": HOTEL_CHANGES,
    "coordinate_fixes": COORDINATE_FIXES,
    "geocoder_replies": GEOCODER_REPLIES,
}
