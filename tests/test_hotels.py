"""Tests for hotel address parsing, CSV validation, deduplication and catalogue updates."""

from pyspark.sql.functions import col, isnotnull, lit

from lodgeclime import schemas
from lodgeclime.geocoding.geocoders import LoggedGeocoder
from lodgeclime.geocoding.lookup import geocode_and_fill
from lodgeclime.hotels import queries, sql
from lodgeclime.hotels.addresses import parse_addresses, with_clean_addresses
from lodgeclime.hotels.catalogue import Catalogue
from lodgeclime.hotels.csv_quarantine import load_with_quarantine
from lodgeclime.hotels.duplicates import find_duplicate_groups, find_duplicate_listings
from lodgeclime.hotels.history import save_cell_history
from lodgeclime.sources.hotel_csv import HEADER
from tests.support import (
    assert_same_rows,
    change,
    list_data_files,
    hotel,
    utc_timestamp,
    reply,
    results,
    run_sql,
    to_sorted_tuples,
)


def test_addresses_are_parsed_and_cleaned(frame):
    null_fields = (None, None, None, None, None)
    cases = {
        "12 Mill Lane": ("12", "Mill Lane", None, None, "12 Mill Lane", False),
        " 7a  Mill Lane, Apt. 4B ": (
            "7a",
            "Mill Lane",
            "4B",
            None,
            "7a Mill Lane",
            False,
        ),
        "Mühlweg 30 8324 Ton-Ost": ("30", "Mühlweg", None, "8324", "Mühlweg 30", False),
        "Quay 1394 1394 Ton\nrear entrance": (
            "1394",
            "Quay",
            None,
            "1394",
            "Quay 1394",
            True,
        ),
        "Old Mill, 3-5 Quay #2, 90210 Ton": (
            "3-5",
            "Quay",
            "2",
            "90210",
            "3-5 Quay",
            False,
        ),
        "9 Quay"
        + ", near 1 Mill Lane" * 500: ("9", "Quay", None, None, "9 Quay", True),
        "Market Square": (None, "Market Square", None, None, "Market Square", False),
        "N/A": (*null_fields, True),
        "": (*null_fields, False),
        None: (*null_fields, False),
    }
    parsed_df = parse_addresses(
        frame([(address,) for address in cases], "address string")
    )
    assert_same_rows(parsed_df, [(address, *parts) for address, parts in cases.items()])


def test_parses_house_number_street_and_postal_code_across_formats(frame):
    # Synthetic addresses mapped to the expected (house number, street, postal code).
    cases = {
        "12, Rue de la Paix": ("12", "Rue de la Paix", None),
        "Calle Mayor, 5, 28013 Madrid": ("5", "Calle Mayor", "28013"),
        "Via Roma, 15": ("15", "Via Roma", None),
        "450 County Road 1200": ("450", "County Road 1200", None),
        "106 E 14th St": ("106", "E 14th St", None),
        "12 Mill Lane, London, SW1A 1AA": ("12", "Mill Lane", "SW1A 1AA"),
        "12 Mill Lane Ton SW1A 1AA Wessex": ("12", "Mill Lane", "SW1A 1AA"),
        "12 Mill Lane 4021 TON": ("12", "Mill Lane", "4021"),
        "12 Mill Lane, Ton, CA 90210": ("12", "Mill Lane", "90210"),
        "Kanaal 7 1012 AB Ton": ("7", "Kanaal", "1012 AB"),
        "12 Mill Lane near the station": ("12", "Mill Lane", None),
        "5 Old Near East Road": ("5", "Old Near East Road", None),
        "Near East Road 5": ("5", "Near East Road", None),
        "near the station, 12 Mill Lane": ("12", "Mill Lane", None),
        "Lindenh fer G rtel 5 03 Lindenhof 1030 Ton Wessex": (
            "5",
            "Lindenh fer G rtel",
            "1030",
        ),
        "Birkenstra e 10 12 08 Altstadt 1080 Ton Wessex": (
            "10 12",
            "Birkenstra e",
            "1080",
        ),
        "Birkenstra e 22 08 Altstadt 1080 Ton Wessex": ("22", "Birkenstra e", "1080"),
        "Uferstra e 8 A 02 Neue Stadt 1020 Ton Wessex": ("8 A", "Uferstra e", "1020"),
    }
    addresses = frame(
        [(address, "Ton") for address in cases], "address string, city string"
    )
    parsed_df = parse_addresses(addresses).select(
        "address", "house_number", "street", "postal_code"
    )
    assert {
        address: tuple(parts) for address, *parts in to_sorted_tuples(parsed_df)
    } == cases


def test_address_with_missing_or_ambiguous_house_number_is_unchanged(frame):
    # Synthetic addresses.
    cases = [
        "Calle Mayor, 28013 Madrid",
        "Grand Hotel, Market Square",
        "Near the lake",
        "12",
    ]
    cases += [
        "Terminal 2, 15 Airport Road",
        "Rua Nova, 150 - Centro",
        "Quay, 4021 Elsewhere",
    ]
    addresses = frame(
        [(address, "T(o\\n*") for address in cases], "address string, city string"
    )
    parsed_df = parse_addresses(addresses).select(
        "address", "clean_address", "house_number"
    )
    assert_same_rows(parsed_df, [(address, address, None) for address in cases])


def test_noisy_addresses_geocode_only_after_cleaning(frame):
    noisy_addresses = [
        " 1  Mill Lane",
        "1 Mill Lane, Unit 4",
        "1 Mill Lane\nrear entrance",
    ]
    hotels = frame(
        [hotel(1, address=address) for address in noisy_addresses], schemas.HOTELS
    )
    geocoder = LoggedGeocoder(
        frame([reply(1, results((1.5, 2.5)))], schemas.GEOCODER_REPLIES)
    )
    assert_same_rows(geocode_and_fill(hotels, geocoder), hotels)
    geocoded_df = geocode_and_fill(with_clean_addresses(hotels), geocoder)
    assert to_sorted_tuples(geocoded_df) == [hotel(1, 1.5, 2.5)] * 3


def test_parses_nearly_all_sample_addresses_containing_digits(spark, data_dir):
    with_digits_df = queries.hotel_address_parsing(spark, data_dir).where(
        col("address").rlike(r"\d")
    )
    parsed_df = with_digits_df.where(
        isnotnull("house_number") & ~col("street").rlike(r"[\d,]")
    )
    assert parsed_df.count() >= 0.99 * with_digits_df.count() > 0


def test_csv_lines_are_accepted_skipped_or_quarantined_with_first_error(
    spark, frame, tmp_path
):
    # Synthetic lines, most of them intentionally malformed.
    cases = [
        (HEADER, None),
        ('1,"A, \\"B\\"",NA,Ton,,NA,-1.5e1', None),
        (" ", None),
        (HEADER, "repeated_header"),
        ("x,A,XA,Ton,Quay,1", "field_count"),
        ('2,"A,XA,Ton,Quay,1,2', "field_count"),
        ("9223372036854775808,A,XA,Ton,Quay,x,2", "bad_id"),
        ("3,A,XA,Ton,Quay, 1,200", "bad_number"),
        ("4,A,XA,Ton,Quay,1,180.5", "out_of_range"),
    ]
    labelled_rows = [
        ("a.csv", line_number, *case) for line_number, case in enumerate(cases, start=1)
    ]
    labelled_rows.append(("headless.csv", 2, "5,A,XA,Ton,Quay,1,2", "bad_header"))
    lines = frame([row[:3] for row in labelled_rows], schemas.HOTEL_CSV)
    rejected_df = load_with_quarantine(
        lines, f"{tmp_path}/hotels", f"{tmp_path}/quarantine"
    )
    assert_same_rows(rejected_df, [row for row in labelled_rows if row[3]])
    accepted_df = spark.read.parquet(f"{tmp_path}/hotels")
    assert to_sorted_tuples(accepted_df) == [
        (1, 'A, "B"', "NA", "Ton", None, None, -15.0)
    ]


def test_duplicates_are_grouped_transitively_across_antimeridian(frame):
    rows = [
        hotel(1, 0.0, 179.9985, "Grand Hotel"),
        hotel(2, 0.0, -179.9999, "GRAND  Hôtel"),
        hotel(3, 0.0, -179.9985, "Gran Hôtels"),
        hotel(4, 0.0, 179.9985, "Grand Hostelry"),
        hotel(5),
    ]
    hotels = frame(rows, schemas.HOTELS)
    assert to_sorted_tuples(find_duplicate_listings(hotels).drop("distance_km")) == [
        (1, 2, 1),
        (2, 3, 2),
    ]
    expected_groups = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert to_sorted_tuples(find_duplicate_groups(hotels)) == expected_groups


def test_large_duplicate_group_avoids_pairwise_comparison(spark):
    jitter = col("id") % 1000 * 1e-6
    duplicates = spark.range(100_000).withColumns(
        {"name": lit("Inn"), "latitude": 46 + jitter, "longitude": 7 - jitter}
    )
    groups = (
        find_duplicate_groups(duplicates).select("master_id", "group_size").distinct()
    )
    assert to_sorted_tuples(groups) == [(0, 100_000)]


def test_approx_text_matches_have_full_precision_and_high_recall(
    spark, either_dir, either_size
):
    actual = set(to_sorted_tuples(queries.approx_hotel_text_matches(spark, either_dir)))
    expected = set(to_sorted_tuples(run_sql(either_dir, sql.ALL_HOTEL_TEXT_MATCHES)))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_catalogue_updates_are_idempotent_and_order_independent(spark, frame, tmp_path):
    unchanged_rows = [hotel(None), hotel(3), hotel(3)]
    catalogue = Catalogue(spark, str(tmp_path))
    catalogue.load(
        frame(
            [hotel(1), hotel(1, name="Twin"), hotel(2), *unchanged_rows], schemas.HOTELS
        )
    )
    newer_batch = [
        change(1, "2024-02-01", "update", 1, name=None),
        change(2, "2024-02-01", "delete", 2),
    ]
    older_batch = [
        change(3, "2024-01-01", "update", 2),
        change(4, "2024-01-01", "insert", 4),
    ]
    for batch in (newer_batch, older_batch, older_batch):
        catalogue.apply(frame(batch, schemas.HOTEL_CHANGES))
    expected = [
        (*hotel(1, name=None), 1),
        (*hotel(4), 4),
        *[(*row, None) for row in unchanged_rows],
    ]
    assert_same_rows(catalogue.read(), expected)


def test_small_batch_does_not_rewrite_large_catalogue_files(spark, frame, tmp_path):
    catalogue = Catalogue(spark, str(tmp_path))
    catalogue.load(frame([hotel(n) for n in range(10_000)], schemas.HOTELS))
    base_files = list_data_files(tmp_path)
    changes = [change(n, "2024-01-01", "update", 7 * n, name="New") for n in range(30)]
    catalogue.apply(frame(changes, schemas.HOTEL_CHANGES))
    added_files = list_data_files(tmp_path) - base_files
    assert base_files < list_data_files(tmp_path)
    assert (
        spark.read.parquet(*[f"{tmp_path}/{name}" for name in added_files]).count()
        == 30
    )
    assert to_sorted_tuples(catalogue.read().groupBy("name").count()) == [
        ("Inn", 9970),
        ("New", 30),
    ]


def test_history_has_one_row_per_contiguous_period_in_cell(frame, tmp_path):
    old_location = (57.649, 10.407)
    new_location = (-33.857, 151.215)
    changes = [
        change(9, "2024-01-01", "update", 1, *old_location, name="Renamed"),
        change(1, "2024-01-02", "delete", 1),
        change(2, "2024-01-02", "update", 1, *new_location),
        change(3, "2024-01-03", "update", 1, 0.0, 0.0),
        change(4, "2024-01-04", "insert", 1, *new_location),
    ]
    history = save_cell_history(
        frame([hotel(1, *old_location)], schemas.HOTELS),
        frame(changes * 2, schemas.HOTEL_CHANGES),
        str(tmp_path),
    )
    assert to_sorted_tuples(history) == [
        (1, 1, "u4pr", None, utc_timestamp("2024-01-02")),
        (1, 2, "r3gx", utc_timestamp("2024-01-02"), utc_timestamp("2024-01-03")),
        (1, 3, "r3gx", utc_timestamp("2024-01-04"), None),
    ]
