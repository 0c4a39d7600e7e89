"""Hotel catalogue jobs that read their input tables from the `sf_dir` directory."""

from pyspark.sql import DataFrame, SparkSession

from lodgeclime.functions.geohash import geohash
from lodgeclime.hotels import coordinates, duplicates, quality
from lodgeclime.hotels.addresses import parse_addresses
from lodgeclime.hotels.catalogue import Catalogue
from lodgeclime.hotels.csv_quarantine import load_with_quarantine
from lodgeclime.hotels.history import save_cell_history
from lodgeclime.hotels.text_matches import text_matches
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources import hotel_csv
from lodgeclime.sources.replay import split_into_batches
from lodgeclime.sources.scratch import new_scratch_path
from lodgeclime.sources.tables import read_table, read_tables


def hotels_csv_typed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the hotel CSV files with the declared schema.

    A malformed field becomes null without dropping the row or failing the job.
    """
    return hotel_csv.read_hotels(spark, _restore_csv_files(spark, sf_dir))


def hotels_csv_text_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the hotel CSV files as strings, with parsed coordinates alongside the raw values.

    This preserves the original value of any coordinate that fails to parse.
    """
    return hotel_csv.read_hotels_as_text(spark, _restore_csv_files(spark, sf_dir))


def hotels_csv_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantined CSV lines, each with its rejection reason.

    The file name and line number are included for reporting back to the supplier.
    """
    lines = read_table(spark, sf_dir, "hotel_csv")
    output_dir = new_scratch_path(spark, "screened-hotels")
    return load_with_quarantine(
        lines, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )


def hotels_missing_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hotels that need geocoding.

    Without both coordinates, a hotel has no cell and cannot be joined to weather data.
    """
    return coordinates.find_missing_coordinates(read_table(spark, sf_dir, "hotels"))


def hotels_merge_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing hotel coordinates by id from manually entered fixes.

    A fix never overwrites an existing coordinate.
    """
    return coordinates.merge_fixes(
        *read_tables(spark, sf_dir, "hotels", "coordinate_fixes")
    )


def hotels_geohash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each hotel's geohash at precisions 4, 7 and 12.

    Precision 4 is the weather join key, 7 is about a street block and 12 is an exact location.
    """
    hotels = read_table(spark, sf_dir, "hotels").select("id", *COORDINATE_COLUMNS)
    full_geohash = geohash(*COORDINATE_COLUMNS, 12)
    return hotels.withColumns(
        {
            "geohash": full_geohash.substr(1, 4),
            "geohash_7": full_geohash.substr(1, 7),
            "geohash_12": full_geohash,
        }
    )


def hotel_id_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate ids that would cause fan-out in a join on id.

    The differing columns distinguish exact duplicates from conflicting records.
    """
    return quality.find_id_conflicts(read_table(spark, sf_dir, "hotels"))


def hotels_misplaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hotels whose coordinates are present but incorrect, with a suggested repair.

    These hotels would otherwise be joined to weather data for the wrong location.
    """
    return quality.find_misplaced_hotels(read_table(spark, sf_dir, "hotels"))


def hotel_address_parsing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each hotel's address into house number, street, unit and postal code.

    Geocoders match a plain number and street more reliably than text with units and directions.
    """
    hotels = read_table(spark, sf_dir, "hotels")
    return parse_addresses(hotels.select("id", "address", "city")).drop("city")


def hotel_duplicate_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of ids that likely refer to the same hotel.

    Each pair includes the geographic distance and name edit distance for manual review.
    """
    return duplicates.find_duplicate_listings(read_table(spark, sf_dir, "hotels"))


def hotel_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each id to the master id of its group of duplicate listings.

    Reports can count by master id to avoid double-counting hotels.
    """
    return duplicates.find_duplicate_groups(read_table(spark, sf_dir, "hotels"))


def approx_hotel_text_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match hotels with missing coordinates to hotels with valid coordinates.

    Reusing the coordinates of a match saves a geocoder call.
    """
    return text_matches(read_table(spark, sf_dir, "hotels"))


def hotels_apply_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the change log in batches and return the resulting catalogue.

    Late or duplicate changes never overwrite newer ones.
    """
    hotels, changes = read_tables(spark, sf_dir, "hotels", "hotel_changes")
    catalogue = Catalogue(spark, new_scratch_path(spark, "catalogue"))
    catalogue.load(hotels)
    for batch in split_into_batches(changes, "change_id"):
        catalogue.apply(batch)
    return catalogue.read()


def hotel_cell_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hotel's cell history with validity intervals.

    Historical weather needs a point-in-time join to the hotel's listed location.
    """
    hotels, changes = read_tables(spark, sf_dir, "hotels", "hotel_changes")
    return save_cell_history(hotels, changes, new_scratch_path(spark, "cell-history"))


def _restore_csv_files(spark: SparkSession, sf_dir: str) -> str:
    lines = read_table(spark, sf_dir, "hotel_csv")
    return hotel_csv.restore_files(lines, new_scratch_path(spark, "hotel-files"))
