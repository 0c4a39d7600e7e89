"""The enrichment job: join daily weather readings to hotels.

Hotels with missing coordinates are geocoded, both tables are geohashed, weather is deduplicated to
one reading per cell and date, and each reading is joined to the hotels in its cell.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from lodgeclime import schemas
from lodgeclime.functions.geohash import DEFAULT_LENGTH, GeohashGrid
from lodgeclime.geocoding.geocoders import Geocoder
from lodgeclime.geocoding.lookup import geocode_and_fill
from lodgeclime.hotels.coordinates import with_numeric_coordinates
from lodgeclime.operators import joins
from lodgeclime.operators.picks import deduplicate_by_key
from lodgeclime.operators.projections import with_columns_no_pushdown
from lodgeclime.sources import day_folders, folders, hotel_csv
from lodgeclime.sources.scratch import materialize, materialize_with_metrics
from lodgeclime.weather.readings import STATION_KEY

CELL_DAY_KEYS = ["wthr_date", "geohash"]
# Output files are range-partitioned and sorted by these columns.
FILE_SORT_COLUMNS = [*schemas.DAY_COLUMNS, "geohash"]
# A large hotel list is replicated to at most this many tasks, each handling some of its dates.
MAX_LIST_COPIES = 64


def run(
    spark: SparkSession,
    hotel_pattern: str,
    weather_path: str,
    geocoder: Geocoder,
    output: str,
    *,
    length: int = DEFAULT_LENGTH,
    check_header: bool = False,
    keep_other_days: bool = False,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Run the full job on hotel CSV files and Parquet weather, and return the saved output."""
    # Geocoding scans the hotels several times, and CSV is slow to parse.
    hotels = materialize(hotel_csv.read_hotels(spark, hotel_pattern, check_header))
    weather = day_folders.read_weather(spark, weather_path)
    geocoded = geocode_and_fill(hotels, geocoder)
    return save_enriched(
        weather,
        geocoded,
        output,
        length=length,
        keep_other_days=keep_other_days,
        broadcast_bytes=broadcast_bytes,
    )


def enrich(
    weather: DataFrame, hotels: DataFrame, length: int = DEFAULT_LENGTH
) -> DataFrame:
    """Left-join one reading per cell and date to the hotels, using their existing coordinates."""
    return join_hotels(
        deduplicate_cell_days(weather, length), geohash_hotels(hotels, length)
    )


def save_enriched(
    weather: DataFrame,
    hotels: DataFrame,
    output: str,
    *,
    length: int = DEFAULT_LENGTH,
    keep_other_days: bool = False,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Write the result of `enrich` partitioned by day, and read it back.

    Existing data at `output` is overwritten, so a run can be repeated or restarted at any time.
    With `keep_other_days`, partitions that receive no rows are preserved. Hotels are broadcast if
    their measured size is within `broadcast_bytes`; the output files are equivalent either way.
    """
    if keep_other_days:
        validate_geohash_length(weather.sparkSession, output, length)
    readings = deduplicate_cell_days(weather, length)
    geohashed_hotels = geohash_hotels(hotels, length)
    write_joined(readings, geohashed_hotels, output, keep_other_days, broadcast_bytes)
    return day_folders.read_enriched(weather.sparkSession, output)


def geohash_weather(weather: DataFrame, length: int = DEFAULT_LENGTH) -> DataFrame:
    grid = GeohashGrid(length)
    return _with_geohash(
        with_numeric_coordinates(weather, STATION_KEY), grid, grid.cell(*STATION_KEY)
    )


def geohash_hotels(hotels: DataFrame, length: int = DEFAULT_LENGTH) -> DataFrame:
    grid = GeohashGrid(length)
    return _with_geohash(
        with_numeric_coordinates(hotels), grid, grid.cell(*schemas.COORDINATE_COLUMNS)
    )


def deduplicate_cell_days(
    weather: DataFrame, length: int = DEFAULT_LENGTH
) -> DataFrame:
    """Deterministically keep one entire reading per date string and `geohash`.

    This prevents a many-to-many join between hotels and readings. Readings are not validated.
    """
    grid = GeohashGrid(length)
    readings = with_numeric_coordinates(weather, STATION_KEY).select(
        schemas.WEATHER.names
    )
    deduplicated = deduplicate_by_key(
        readings.withColumn("cell", grid.cell(*STATION_KEY)), ["wthr_date", "cell"]
    )
    return _with_geohash(deduplicated, grid, col("cell")).drop("cell")


def join_hotels(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Left-join readings to hotels on `geohash`. Unmatched readings get null hotel columns."""
    joined = joins.salted_join(hotels, readings, ["geohash"], "right")
    return joined.select(*readings.columns, *hotels.drop("geohash").columns)


def join_hotels_by_day(
    readings: DataFrame, hotels: DataFrame, broadcast_bytes: int | None = None
) -> DataFrame:
    """Return the result of `join_hotels` sorted by `FILE_SORT_COLUMNS`.

    This yields few files per day and keeps each cell's rows contiguous within a day.
    """
    return make_day_joiner(hotels, broadcast_bytes)(readings)


def make_day_joiner(
    hotels: DataFrame, broadcast_bytes: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies `join_hotels_by_day` to readings, preparing the hotels once.

    The join output is much larger than either input, so the readings are sorted before the join
    to avoid shuffling or sorting the result. If the hotels are too large to broadcast, the join is
    range-partitioned by geohash.
    """
    hotels, metrics = materialize_with_metrics(
        hotels, bytes=joins.estimate_memory_bytes(hotels)
    )
    hotel_columns = hotels.drop("geohash").columns
    num_partitions = joins.get_shuffle_partitions(hotels)
    can_broadcast = joins.fits_broadcast(metrics["bytes"], broadcast_bytes)

    def join(readings: DataFrame) -> DataFrame:
        if can_broadcast:
            partitioned = readings.repartitionByRange(
                num_partitions, *FILE_SORT_COLUMNS
            )
            sorted_readings = joins.sort_for_join(partitioned, FILE_SORT_COLUMNS)
            joined = sorted_readings.join(broadcast(hotels), "geohash", "left")
        else:
            joined = joins.range_partitioned_join(
                materialize(readings), hotels, "geohash", FILE_SORT_COLUMNS
            )
        return joined.select(*readings.columns, *hotel_columns)

    return join


def write_joined(
    readings: DataFrame,
    hotels: DataFrame,
    output: str,
    keep_other_days: bool = False,
    broadcast_bytes: int | None = None,
) -> None:
    """Write the `join_hotels` result by day, overwriting all partitions or only affected ones."""
    joined = join_hotels_by_day(readings, hotels, broadcast_bytes)
    day_folders.write_gathered(joined, output, keep_other_days)


def with_hotel_lists(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add the cell's sorted `hotel_ids` and `hotel_count` to each geohashed reading.

    Lists are never truncated, so each must fit in one row; `join_hotels` has no such limit. Skewed
    cells are salted by date across several tasks, with the list replicated to each.
    """
    ids = hotels.select("geohash", "id").dropna().distinct()
    num_salts = least(ceil(count("*") / joins.SHARD_ROWS), lit(MAX_LIST_COPIES))
    sorted_ids = sort_array(collect_list("id"))
    lists = ids.groupBy("geohash").agg(
        sorted_ids.alias("hotel_ids"), num_salts.alias("copies")
    )
    lists, metrics = materialize_with_metrics(
        lists, bytes=joins.estimate_memory_bytes(lists)
    )
    if joins.fits_broadcast(metrics["bytes"]):
        joined = joins.repartition_by_keys(readings, *CELL_DAY_KEYS).join(
            broadcast(lists), "geohash", "left"
        )
    else:
        skewed_cells = lists.where(col("copies") > 1).select("geohash", "copies")
        salt = pmod(xxhash64("wthr_date"), coalesce("copies", lit(1)))
        salted = joins.materialized_join(
            readings, skewed_cells, ["geohash"], "left"
        ).withColumn("copy", salt)
        replicated = lists.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        join_keys = ["geohash", "copy"]
        joined = joins.repartition_by_keys(salted, *join_keys).join(
            replicated, join_keys, "left"
        )
    hotel_ids = coalesce("hotel_ids", array().cast("array<long>"))
    return joined.select(
        *readings.columns,
        hotel_ids.alias("hotel_ids"),
        array_size(hotel_ids).alias("hotel_count"),
    )


def geohash_length(df: DataFrame) -> int | None:
    """Return the length of the first non-null geohash, or None if there is none."""
    first_row = df.where(isnotnull("geohash")).select(F.length("geohash")).first()
    return first_row[0] if first_row else None


def get_saved_geohash_length(spark: SparkSession, output: str) -> int | None:
    """The geohash length that an output was saved with; None if there is no geohash to tell."""
    output_exists = folders.exists(spark, output)
    return (
        geohash_length(day_folders.read_enriched(spark, output))
        if output_exists
        else None
    )


def validate_geohash_length(spark: SparkSession, output: str, length: int) -> None:
    """Refuse to add rows of one geohash length to an output of another."""
    if (saved_length := get_saved_geohash_length(spark, output)) not in (None, length):
        raise ValueError(
            f"{output} has geohashes of length {saved_length}, not {length}"
        )


def extract_cell(spark: SparkSession, output: str, cell: str) -> DataFrame:
    """Read one cell's rows from a saved output. The filter is pushed down to the Parquet scan."""
    return day_folders.read_enriched(spark, output).where(col("geohash") == cell)


def _with_geohash(df: DataFrame, grid: GeohashGrid, cell: Column) -> DataFrame:
    # Block pushdown: a later geohash filter would recompute the cell for each half of each digit.
    with_cell_id = with_columns_no_pushdown(df, _cell=cell)
    return with_cell_id.withColumn("geohash", grid.name("_cell")).drop("_cell")
