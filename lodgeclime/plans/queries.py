"""Entry points that run the enrichment jobs on the input tables in `sf_dir`.

Outputs are written to scratch space. Call the underlying functions to write to persistent paths.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from lodgeclime.geocoding.geocoders import LoggedGeocoder
from lodgeclime.geocoding.queries import read_geocoded_hotels
from lodgeclime.plans import acceptance, enrichment, refresh, sizing
from lodgeclime.plans.current import IncrementalOutput
from lodgeclime.plans.publishing import audit_and_publish
from lodgeclime.plans.stages import StagedEnrichment
from lodgeclime.sources.hotel_csv import restore_files, with_archived_names
from lodgeclime.sources.replay import split_into_batches
from lodgeclime.sources.scratch import new_scratch_path
from lodgeclime.sources.tables import read_table, read_tables, table_path


def enrich_weather_with_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job, from hotel CSV files and weather to output partitioned by day.

    Analysts can then look up any hotel's weather by date without a spatial join.
    """
    lines, replies = read_tables(spark, sf_dir, "hotel_csv", "geocoder_replies")
    return enrichment.run(
        spark,
        hotel_pattern=restore_files(lines, new_scratch_path(spark, "hotel-files")),
        weather_path=table_path(sf_dir, "weather"),
        geocoder=LoggedGeocoder(replies),
        output=new_scratch_path(spark, "enriched"),
    )


def enrich_in_saved_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job in checkpointed stages, stopping after the fill stage and then resuming.

    Geocoding is slow and costs money, so a failure in a later stage shouldn't repeat it.
    """
    hotels, weather, replies = read_tables(
        spark, sf_dir, "hotels", "weather", "geocoder_replies"
    )
    job = StagedEnrichment(spark, new_scratch_path(spark, "stages"))
    job.run(hotels, weather, LoggedGeocoder(replies), until="fill")
    job.run(hotels, weather, LoggedGeocoder(replies))
    return job.output()


def enrich_acceptance_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job and return one row of counts for end-to-end validation.

    A scheduler can hold back an output whose counts look wrong.
    """
    hotels, weather, replies = read_tables(
        spark, sf_dir, "hotels", "weather", "geocoder_replies"
    )
    output = new_scratch_path(spark, "enriched")
    return acceptance.run_with_checks(hotels, weather, LoggedGeocoder(replies), output)


def enrich_audit_and_publish(
    spark: SparkSession, sf_dir: str, limit: float = 0.1
) -> DataFrame:
    """Report audit counts for each hotel file and whether the output was published.

    Bad input leaves the last good output in place, and the report identifies the offending file.
    """
    lines, replies = read_tables(spark, sf_dir, "hotel_csv", "geocoder_replies")
    return audit_and_publish(
        spark,
        hotel_pattern=restore_files(lines, new_scratch_path(spark, "hotel-files")),
        weather_path=table_path(sf_dir, "weather"),
        geocoder=LoggedGeocoder(replies),
        output=new_scratch_path(spark, "enriched"),
        limit=limit,
        name_files=lambda files: with_archived_names(files, lines),
    )


def input_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and per-column missing values in the hotel and weather tables.

    This exposes truncated or corrupt input before any time is spent processing it.
    """
    tables = {name: read_table(spark, sf_dir, name) for name in ("hotels", "weather")}
    return acceptance.profile_columns(tables)


def kept_reading_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure, per date, how far each cell's retained reading deviates from the cell's median.

    This quantifies the deduplication error and shows why the weather should be validated first.
    """
    return acceptance.measure_deduplication_error(read_table(spark, sf_dir, "weather"))


def enriched_cell_extract(
    spark: SparkSession, sf_dir: str, cell: str = "g0pz"
) -> DataFrame:
    """Save the enriched output and read back one cell's rows.

    Useful for spot checks. The read skips row groups that can't contain the cell.
    """
    output = new_scratch_path(spark, "enriched")
    weather = read_table(spark, sf_dir, "weather")
    enrichment.save_enriched(weather, read_geocoded_hotels(spark, sf_dir), output)
    return enrichment.extract_cell(spark, output, cell)


def enrich_refresh_touched_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the weather feed to the saved output, rewriting only the affected day partitions.

    This avoids rewriting the full history for a few corrections.
    """
    weather, feed, hotels = read_tables(
        spark, sf_dir, "weather", "weather_feed", "hotels"
    )
    output = new_scratch_path(spark, "enriched")
    refresh.save_refreshable(weather, hotels, output)
    return refresh.apply_feed(feed, hotels, output)


def enrich_after_hotel_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply hotel changes to the saved output and return the hotel-days added and removed.

    This tells downstream consumers exactly which rows to insert and delete in their copies.
    """
    hotels, changes, weather = read_tables(
        spark, sf_dir, "hotels", "hotel_changes", "weather"
    )
    output = new_scratch_path(spark, "enriched")
    enrichment.save_enriched(weather, hotels, output)
    return refresh.apply_hotel_changes(hotels, changes, output)


def enrich_keep_current(
    spark: SparkSession, sf_dir: str, num_batches: int = 2
) -> DataFrame:
    """Apply alternating batches of weather messages and hotel changes, and return the output.

    The result always equals a full rebuild, so no periodic rebuild is needed.
    """
    weather, hotels, replies = read_tables(
        spark, sf_dir, "weather", "hotels", "geocoder_replies"
    )
    feed = split_into_batches(
        read_table(spark, sf_dir, "weather_feed"), "feed_id", num_batches
    )
    changes = split_into_batches(
        read_table(spark, sf_dir, "hotel_changes"), "change_id", num_batches
    )
    output = IncrementalOutput(
        spark, new_scratch_path(spark, "current"), LoggedGeocoder(replies)
    )
    output.load(weather, hotels)
    for feed_batch, change_batch in zip_longest(feed, changes):
        if feed_batch is not None:
            output.apply_feed(feed_batch)
        if change_batch is not None:
            output.apply_changes(change_batch)
    return output.read()


def enrich_with_hotel_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per cell and date, with the cell's hotel ids as an array.

    Unlike with the joined output, sums over these rows count each reading once.
    """
    hotels = enrichment.geohash_hotels(read_geocoded_hotels(spark, sf_dir))
    return enrichment.with_hotel_lists(weather_one_per_cell_day(spark, sf_dir), hotels)


def weather_geohash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a geohash to every reading.

    The geohash is the join key between readings and hotels.
    """
    return enrichment.geohash_weather(read_table(spark, sf_dir, "weather"))


def weather_one_per_cell_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deterministically deduplicate the weather to one reading per date and cell.

    Without this step, the join would duplicate a hotel for every station in its cell.
    """
    return enrichment.deduplicate_cell_days(read_table(spark, sf_dir, "weather"))


def weather_hotels_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join one reading per date and cell to the hotels that already have coordinates.

    This is the core of the job, without geocoding or writing the output.
    """
    return enrichment.enrich(*read_tables(spark, sf_dir, "weather", "hotels"))


def enriched_rows_per_geohash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the job's output rows per cell to show where the join fans out.

    The result is derived from input counts alone, so it can also validate a saved output.
    """
    weather = read_table(spark, sf_dir, "weather")
    return sizing.count_rows_per_geohash(weather, read_geocoded_hotels(spark, sf_dir))


def geohash_length_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matched hotels and output size for geohash lengths 1 to 7.

    Finer cells give more local weather but leave more hotels without any.
    """
    return sizing.compare_geohash_lengths(
        *read_tables(spark, sf_dir, "weather", "hotels")
    )


def approx_enriched_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the size of the job's output without running the job.

    Use this to plan the storage and cluster capacity a run will need.
    """
    return sizing.compute_output_size(*read_tables(spark, sf_dir, "weather", "hotels"))


def approx_heavy_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the cells that hold a large share of all readings.

    These hot keys cause skew in any job that groups readings by cell.
    """
    return sizing.find_heavy_cells(read_table(spark, sf_dir, "weather"))


def adaptive_geohash_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split dense cells into finer geohashes until each contains few hotels.

    The resulting grid limits the join fan-out to a few hotels per reading.
    """
    return sizing.build_adaptive_cells(read_table(spark, sf_dir, "hotels"))
