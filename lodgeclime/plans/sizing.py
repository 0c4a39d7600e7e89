"""Compute the join's output size and skew from row counts, without running the join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    left,
    lit,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
)

from lodgeclime.functions.dates import parse_iso_date
from lodgeclime.functions.geohash import DEFAULT_GRID, GeohashGrid, geohash
from lodgeclime.functions.sphere import is_valid_position
from lodgeclime.schemas import COORDINATE_COLUMNS


def count_rows_per_geohash(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Count the readings, dates, hotel rows and output rows for each weather geohash."""
    return _compute_cell_sizes(weather, hotels).select(
        DEFAULT_GRID.name("cell").alias("geohash"),
        "readings",
        "dates",
        "hotel_rows",
        "result_rows",
    )


def compute_output_size(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return one row with the counts of input readings, deduplicated readings and output rows.

    Counts are exact, since a cell has fewer dates than a cardinality sketch would have registers.
    """
    return _compute_cell_sizes(weather, hotels).agg(
        _sum_or_zero("readings").alias("weather_rows"),
        _sum_or_zero("dates").alias("kept_readings"),
        _sum_or_zero("result_rows").alias("result_rows"),
    )


def compare_geohash_lengths(
    weather: DataFrame, hotels: DataFrame, max_length: int = 7
) -> DataFrame:
    """Per geohash length, how many hotel rows find weather and how large the output gets."""
    lengths = range(1, max_length + 1)
    lengths_df = weather.sparkSession.range(1, max_length + 1, numPartitions=1)
    sizes = _compute_cell_sizes_by_length(weather, hotels, lengths).unionByName(
        lengths_df.select(col("id").cast("int").alias("length")),
        allowMissingColumns=True,
    )
    return sizes.groupBy(col("length").alias("geohash_length")).agg(
        count("cell").alias("weather_cells"),
        _sum_or_zero("dates").alias("kept_readings"),
        _sum_or_zero("hotel_rows").alias("matched_hotels"),
        _sum_or_zero("result_rows").alias("result_rows"),
    )


def find_heavy_cells(weather: DataFrame, min_fraction: float = 0.0075) -> DataFrame:
    """Return the cells containing at least `min_fraction` of all readings with coordinates.

    The grid bounds the number of counters per task, so exact counts are used instead of a sketch.
    """
    counts = (
        weather.groupBy(DEFAULT_GRID.cell("lat", "lng").alias("cell")).count().dropna()
    )
    total = counts.select(F.sum("count")).scalar()
    heavy_cells = counts.where(col("count") >= total * min_fraction)
    return heavy_cells.select(
        DEFAULT_GRID.name("cell").alias("geohash"), col("count").alias("estimated_rows")
    )


def build_adaptive_cells(
    hotels: DataFrame, max_rows: int = 25, max_length: int = 9
) -> DataFrame:
    """Subdivide geohash cells until each has at most `max_rows` hotel rows or reaches `max_length`.

    Counts never increase with geohash length, so a cell is reached if and only if its parent
    exceeds `max_rows`. This allows all lengths to be evaluated at once.
    """
    finest_counts = (
        hotels.where(is_valid_position(*COORDINATE_COLUMNS))
        .groupBy(geohash(*COORDINATE_COLUMNS, max_length).alias("finest"))
        .count()
    )
    length = col("length")
    cells = (
        finest_counts.withColumn(
            "length", explode(sequence(lit(DEFAULT_GRID.length), lit(max_length)))
        )
        .groupBy("length", left("finest", length).alias("geohash"))
        .agg(F.sum("count").alias("hotel_rows"))
    )
    parent_window = Window.partitionBy(left("geohash", length - 1))
    cells = cells.withColumns(
        {
            "reached": (length == DEFAULT_GRID.length)
            | (F.sum("hotel_rows").over(parent_window) > max_rows),
            "overfull": col("hotel_rows") > max_rows,
        }
    )
    leaf_cells = cells.where(
        col("reached") & (~col("overfull") | (length == max_length))
    )
    return leaf_cells.select("geohash", "hotel_rows", "overfull")


def _compute_cell_sizes(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute `readings`, `dates`, `hotel_rows` and `result_rows` for each weather `cell`."""
    daily_counts = weather.groupBy(
        DEFAULT_GRID.cell("lat", "lng").alias("cell"), "wthr_date"
    ).count()
    weather_counts = daily_counts.groupBy("cell").agg(
        F.sum("count").alias("readings"), count("*").alias("dates")
    )
    return _with_hotel_rows(
        weather_counts,
        hotels.select(DEFAULT_GRID.cell(*COORDINATE_COLUMNS).alias("cell")),
    )


def _compute_cell_sizes_by_length(
    weather: DataFrame, hotels: DataFrame, lengths: range
) -> DataFrame:
    """Compute the same counts as `_compute_cell_sizes` for each geohash `length` in one scan."""
    finest_grid = GeohashGrid(max(lengths))
    cells = [
        struct(
            lit(length).alias("length"),
            finest_grid.parent("finest", GeohashGrid(length)).alias("cell"),
        )
        for length in lengths
    ]
    exploded_cells = inline(array(*cells))
    weather_counts = (
        _build_date_bitmaps(
            weather.withColumn("finest", finest_grid.cell("lat", "lng")), "finest"
        )
        .select("*", exploded_cells)
        .groupBy("length", "cell", "other_text", "word")
        .agg(bit_or("days").alias("days"), F.sum("readings").alias("readings"))
        .groupBy("length", "cell")
        .agg(
            F.sum("readings").alias("readings"), F.sum(bit_count("days")).alias("dates")
        )
    )
    hotel_cells = hotels.select(
        finest_grid.cell(*COORDINATE_COLUMNS).alias("finest")
    ).select(exploded_cells)
    return _with_hotel_rows(weather_counts, hotel_cells)


def _with_hotel_rows(weather_counts: DataFrame, hotel_cells: DataFrame) -> DataFrame:
    join_keys = hotel_cells.columns
    hotel_counts = hotel_cells.groupBy(join_keys).agg(count("*").alias("hotel_rows"))
    sizes = weather_counts.join(hotel_counts, join_keys, "left").fillna(
        0, ["hotel_rows"]
    )
    return sizes.withColumn(
        "result_rows", col("dates") * greatest("hotel_rows", lit(1))
    )


def _build_date_bitmaps(weather: DataFrame, cell_column: str) -> DataFrame:
    """Encode each cell's distinct dates as 64-day bitmaps, with one row per unparseable value."""
    day = col("day_number")
    with_day_number = weather.withColumn(
        "day_number", unix_date(parse_iso_date("wthr_date"))
    )
    return with_day_number.groupBy(
        cell_column,
        when(day.isNull(), col("wthr_date")).alias("other_text"),
        shiftright(day, 6).alias("word"),
    ).agg(
        bit_or(expr("shiftleft(1L, coalesce(day_number & 63, 0))")).alias("days"),
        count("*").alias("readings"),
    )


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
