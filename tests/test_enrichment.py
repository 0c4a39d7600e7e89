"""Tests for the enrichment job: full runs, restarts, staged runs and incremental updates."""

import json
import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lodgeclime import cli, schemas
from lodgeclime.geocoding.geocoders import LoggedGeocoder
from lodgeclime.geocoding.lookup import geocode_and_fill
from lodgeclime.plans import acceptance, enrichment, refresh
from lodgeclime.plans.current import IncrementalOutput
from lodgeclime.plans.publishing import audit_and_publish
from lodgeclime.plans.stages import StagedEnrichment
from lodgeclime.registry import discover_queries
from lodgeclime.sources import folders
from lodgeclime.sources.day_folders import read_enriched, write_day_partitions
from lodgeclime.sources.hotel_csv import HEADER
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    change,
    list_data_files,
    hotel,
    make_feed_message,
    partition_sizes,
    physical_plan,
    make_reading,
    reply,
    results,
    stop,
    to_sorted_tuples,
    write_tables,
)

HERE = (57.649, 10.407)
NEARBY = (57.651, 10.409)
AWAY = (-33.857, 151.215)

WEATHER = [
    make_reading(*HERE, 1.0),
    make_reading(*NEARBY, 2.0),
    make_reading(*HERE, 3.0, "2024-01-02"),
    make_reading(*AWAY, 20.0, "2024-01-03"),
    make_reading(None, 1.0, 4.0, None, folder=(None, None, None)),
]
HOTELS = [hotel(1, *HERE), hotel(2), hotel(3, address="Unknown")]
NULL_HOTEL = (None,) * 7


@pytest.fixture
def weather(frame):
    return frame(WEATHER, schemas.WEATHER)


@pytest.fixture
def hotels(frame):
    return frame(HOTELS, schemas.HOTELS)


@pytest.fixture
def geocoder(frame):
    return LoggedGeocoder(frame([reply(1, results(NEARBY))], schemas.GEOCODER_REPLIES))


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def assert_enriched(rows):
    rows = to_sorted_tuples(rows)
    (selected_reading,) = {row[:8] for row in rows if row[4] == "2024-01-01"}
    assert selected_reading in WEATHER[:2]
    matched_pairs = product(
        [selected_reading, WEATHER[2]], [hotel(1, *HERE), hotel(2, *NEARBY)]
    )
    expected = [(*reading, "u4pr", *hotel_row) for reading, hotel_row in matched_pairs]
    expected += [(*WEATHER[3], "r3gx", *NULL_HOTEL), (*WEATHER[4], None, *NULL_HOTEL)]
    assert_same_rows(rows, expected)


@pytest.fixture
def command(spark, weather, geocoder, tmp_path, monkeypatch):
    """Return a CLI runner preset with hotel and reply files. Weather is written to `weather/`."""
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in HOTELS
    ]
    (tmp_path / "hotels.csv").write_text("\n".join([HEADER, *lines]))
    write_day_partitions(weather, f"{tmp_path}/weather")
    geocoder.replies.write.parquet(f"{tmp_path}/replies")
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_cli(*args, **paths):
        paths |= {"hotels": "*.csv", "replies": "replies"}
        cli.main(
            [*args, *[f"--{name}={tmp_path}/{path}" for name, path in paths.items()]]
        )

    return run_cli


def test_enrich_command_reads_files_and_overwrites_stale_output(
    spark, command, output, either_size
):
    stale_file = Path(output, "year=1999/month=1/day=1/part-0.parquet")
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("cut off")
    runs = []
    for _ in range(2):
        command("enrich", "--check-header", weather="weather", output="output")
        runs.append(to_sorted_tuples(read_enriched(spark, output)))
    assert_enriched(runs[0])
    assert runs[1] == runs[0]
    assert not stale_file.parent.exists()
    with pytest.raises(LookupError):
        command("enrich", "--fail-on-miss", weather="weather", output="output")
    assert to_sorted_tuples(read_enriched(spark, output)) == runs[0]


def test_refresh_command_updates_staged_output(spark, frame, command, tmp_path, output):
    command("stages", weather="weather", folder="")
    assert_enriched(read_enriched(spark, output))
    message = make_feed_message(1, "2024-02-02", *HERE, 7.0, "2024-02-01")
    frame([message], schemas.WEATHER_FEED).write.parquet(f"{tmp_path}/feed")
    command("refresh", feed="feed", output="output")
    output_df = read_enriched(spark, output)
    assert_enriched(output_df.where("month IS DISTINCT FROM 2"))
    assert to_sorted_tuples(
        output_df.where("month = 2").select("id", "avg_tmpr_c")
    ) == [(1, 7.0), (2, 7.0)]


def test_stream_command_enriches_available_files(spark, weather, command, tmp_path):
    weather.write.parquet(f"{tmp_path}/inbox")
    command("stream", inbox="inbox", folder="live")
    assert_enriched(read_enriched(spark, f"{tmp_path}/live/output"))


def test_enrich_command_reports_row_counts(command, capsys):
    command("enrich", "--broadcast-bytes=0", weather="weather", output="output")
    assert json.loads(capsys.readouterr().out) == {
        "hotel_rows": 3,
        "weather_rows": 5,
        "missing_before": 2,
        "missing_after": 1,
        "kept_readings": 4,
        "saved_rows": 6,
        "all_located": False,
    }


def test_no_shuffle_or_sort_after_join_with_or_without_broadcast(weather, hotels):
    def get_post_join_plan(broadcast_bytes):
        readings_df = enrichment.deduplicate_cell_days(weather)
        geohashed_hotels_df = enrichment.geohash_hotels(hotels)
        joined_df = enrichment.join_hotels_by_day(
            readings_df, geohashed_hotels_df, broadcast_bytes
        )
        return physical_plan(joined_df.sortWithinPartitions(schemas.DAY_COLUMNS)).split(
            "Join"
        )[0]

    assert not re.search("Exchange|Sort", get_post_join_plan(1 << 20))
    assert not re.search("Exchange|Sort", get_post_join_plan(0))


def test_output_files_have_sorted_non_overlapping_geohash_ranges(
    frame, output, either_size
):
    positions = [(lat * 7 % 80 + 0.5, lat * 11 % 170 + 0.5) for lat in range(60)]
    weather = frame(
        [make_reading(*position, 1.0) for position in positions], schemas.WEATHER
    )
    hotels = frame(
        [hotel(n, *position) for n, position in enumerate(positions * 3)],
        schemas.HOTELS,
    )
    enrichment.save_enriched(weather, hotels, output)
    files = [pq.read_table(f"{output}/{name}") for name in list_data_files(output)]
    files = [table["geohash"].to_pylist() for table in files]
    concatenated_cells = [cell for cells in sorted(files) for cell in cells]
    assert (
        len(files) > 1
        and len(concatenated_cells) == 180
        and concatenated_cells == sorted(concatenated_cells)
    )


def test_hotel_list_join_spreads_skewed_cell_across_partitions(frame, either_size):
    daily_readings = [
        make_reading(*HERE, 1.0, f"2024-01-{day:02d}") for day in range(1, 31)
    ]
    readings_df = enrichment.deduplicate_cell_days(
        frame(daily_readings, schemas.WEATHER)
    )
    hotels = frame([hotel(n, *HERE) for n in range(100)], schemas.HOTELS)
    hotel_lists_df = enrichment.with_hotel_lists(
        readings_df, enrichment.geohash_hotels(hotels)
    )
    assert to_sorted_tuples(hotel_lists_df.select("hotel_ids").distinct()) == [
        (list(range(100)),)
    ]
    assert max(partition_sizes(hotel_lists_df.where("hotel_count = 100"))) <= 18


def test_enrich_avoids_python_udfs_and_preaggregates_before_shuffle(
    weather, hotels, geocoder
):
    enriched_df = enrichment.enrich(weather, geocode_and_fill(hotels, geocoder))
    assert "Python" not in physical_plan(enriched_df)
    _, pre_shuffle_plan = physical_plan(
        enrichment.deduplicate_cell_days(weather)
    ).split("Exchange")
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_longer_geohash_separates_nearby_positions(weather, hotels):
    enriched_df = enrichment.enrich(weather.where("day = 1"), hotels, length=8)
    assert to_sorted_tuples(enriched_df.select("id", "avg_tmpr_c")) == [
        (1, 1.0),
        (None, 2.0),
    ]


def test_extract_cell_pushes_down_geohash_filter(spark, weather, hotels, output):
    enrichment.save_enriched(weather, hotels, output)
    cell_df = enrichment.extract_cell(spark, output, "r3gx")
    assert to_sorted_tuples(cell_df) == [(*WEATHER[3], "r3gx", *NULL_HOTEL)]
    assert "EqualTo(geohash,r3gx)" in physical_plan(cell_df)


def test_stages_resume_without_geocoding_again(
    spark, weather, hotels, geocoder, output
):
    first_job = StagedEnrichment(spark, output)
    assert first_job.run(hotels, weather, geocoder, until="fill") == ["geocode", "fill"]
    resumed_job = StagedEnrichment(spark, output)
    assert resumed_job.run(hotels, weather, geocoder=stop) == ["geohash", "join"]
    expected_df = enrichment.enrich(weather, geocode_and_fill(hotels, geocoder))
    assert_same_rows(resumed_job.output(), expected_df)


def test_failed_acceptance_check_is_reported(weather, hotels, geocoder, output, caplog):
    report = acceptance.run_with_checks(hotels, weather, geocoder, output)
    assert to_sorted_tuples(report) == [(3, 5, 2, 1, 4, 6, False)]
    assert "1 hotel rows still lack a coordinate" in caplog.text


def test_compare_outputs_detects_missing_and_duplicate_rows(frame):
    row = (*WEATHER[0], "u4pr", *HOTELS[0])
    missing_row = (*WEATHER[3], "r3gx", *NULL_HOTEL)
    outputs = [
        frame(rows, schemas.ENRICHED) for rows in ([row, missing_row], [row, row])
    ]
    expected = [("2024-01-01", 1, 2, 0, 1), ("2024-01-03", 0, 0, 0, 1)]
    assert to_sorted_tuples(acceptance.compare_outputs(*outputs)) == expected


def test_refresh_rewrites_only_affected_partitions_even_after_crash(
    frame, weather, hotels, output, monkeypatch
):
    refresh.save_refreshable(weather.where("day > 1"), hotels, output)
    unaffected_files = list_data_files(f"{output}/year=2024/month=1/day=3")
    correction = make_feed_message(
        7, "2024-01-09", *NEARBY, 9.0, "2024-01-02", folder=(2024, 1, 9)
    )
    feed_df = frame([correction], schemas.WEATHER_FEED)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("lodgeclime.sources.folders.read_note", stop)
        refresh.apply_feed(feed_df, hotels, output)

    expected = [
        (*correction[2:], "u4pr", *HOTELS[0], 7),
        (*WEATHER[3], "r3gx", *NULL_HOTEL, None),
    ]
    for _ in range(2):
        assert_same_rows(refresh.apply_feed(feed_df, hotels, output), expected)
    assert list_data_files(f"{output}/year=2024/month=1/day=3") == unaffected_files


def test_applying_hotel_changes_matches_full_rebuild(
    spark, frame, weather, output, either_size
):
    hotels = frame([hotel(1, *HERE), hotel(2, *HERE), hotel(3, *AWAY)], schemas.HOTELS)
    changes = [
        change(1, "2024-01-02", "update", 1, *NEARBY, name="New Inn"),
        change(2, "2024-01-01", "delete", 1),
        change(3, "2024-01-01", "delete", 2),
        change(4, "2024-01-01", "update", 3, *HERE),
    ]
    enrichment.save_enriched(weather, hotels, output)
    report = refresh.apply_hotel_changes(
        hotels, frame(changes, schemas.HOTEL_CHANGES), output
    )

    days = ["2024-01-01", "2024-01-02"]
    expected = [(2, "u4pr", day, "removed") for day in days]
    expected += [(3, "u4pr", day, "added") for day in days] + [
        (3, "r3gx", "2024-01-03", "removed")
    ]
    assert_same_rows(report, expected)
    updated_hotels_df = frame(
        [hotel(1, *NEARBY, name="New Inn"), hotel(3, *HERE)], schemas.HOTELS
    )
    assert_same_rows(
        read_enriched(spark, output), enrichment.enrich(weather, updated_hotels_df)
    )


@pytest.mark.parametrize("length", [4, 5])
def test_feed_then_patch_then_stale_feed_matches_full_rebuild(
    frame, weather, output, length
):
    hotels = frame([hotel(1, *HERE), hotel(2, *AWAY)], schemas.HOTELS)
    renamed_hotels_df = frame(
        [hotel(1, *HERE, name="New Inn"), hotel(2, *AWAY)], schemas.HOTELS
    )
    changes = [change(1, "2024-01-05", "update", 1, *HERE, name="New Inn")]

    def make_feed(feed_id):
        message = make_feed_message(
            feed_id, "2024-01-09", *HERE, float(feed_id), "2024-01-02"
        )
        return frame([message], schemas.WEATHER_FEED)

    enrichment.save_enriched(weather, hotels, output, length=length)
    refresh.apply_feed(make_feed(9), hotels, output)
    refresh.apply_hotel_changes(hotels, frame(changes, schemas.HOTEL_CHANGES), output)
    output_df = refresh.apply_feed(make_feed(5), renamed_hotels_df, output)
    corrected_rows = [
        *WEATHER[:2],
        make_reading(*HERE, 9.0, "2024-01-02"),
        *WEATHER[3:],
    ]
    rebuilt_df = enrichment.enrich(
        frame(corrected_rows, schemas.WEATHER), renamed_hotels_df, length
    )
    assert_same_rows(output_df.drop("feed_id"), rebuilt_df)


def test_rejects_adding_partitions_with_different_geohash_length(
    weather, hotels, output
):
    enrichment.save_enriched(weather, hotels, output, length=5)
    with pytest.raises(ValueError, match="length 5, not 4"):
        enrichment.save_enriched(weather, hotels, output, keep_other_days=True)


def test_patch_copies_rows_of_unaffected_cells(spark, frame, output):
    weather = frame(
        [make_reading(*HERE, 1.0), make_reading(*AWAY, 2.0)], schemas.WEATHER
    )
    hotels = frame([hotel(1, *HERE), hotel(2, *AWAY)], schemas.HOTELS)
    enrichment.save_enriched(weather, hotels, output)
    deletes_df = frame([change(1, "2024-01-05", "delete", 1)], schemas.HOTEL_CHANGES)
    # Hotel 2 is omitted from the input, so rejoining its unaffected cell would drop it.
    refresh.apply_hotel_changes(hotels.where("id = 1"), deletes_df, output)
    output_df = spark.read.parquet(output)
    assert to_sorted_tuples(output_df.select("geohash", "id")) == [
        ("r3gx", 2),
        ("u4pr", None),
    ]
    assert set(output_df.columns) == set(schemas.ENRICHED.names)


def test_apply_feed_recovers_patch_interrupted_between_partition_moves(
    frame, output, monkeypatch
):
    daily_readings = [
        make_reading(*position, 1.0, f"2024-01-0{day}")
        for position in (HERE, AWAY)
        for day in (1, 2)
    ]
    weather = frame(daily_readings, schemas.WEATHER)
    hotels = frame([hotel(1, *HERE), hotel(2, *AWAY)], schemas.HOTELS)
    deletes_df = frame([change(1, "2024-01-05", "delete", 1)], schemas.HOTEL_CHANGES)
    enrichment.save_enriched(weather, hotels, output)

    def crash_on_second_day(spark, source, target, move=folders.move):
        return stop() if "day=2" in target else move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "move", crash_on_second_day)
        refresh.apply_hotel_changes(hotels, deletes_df, output)
    remaining_hotels_df = hotels.where("id = 2")
    output_df = refresh.apply_feed(
        frame([], schemas.WEATHER_FEED), remaining_hotels_df, output
    )
    assert_same_rows(
        output_df.drop("feed_id"), enrichment.enrich(weather, remaining_hotels_df)
    )


def test_incremental_output_handles_crash_and_out_of_order_batches(
    spark, frame, weather, hotels, geocoder, output, monkeypatch
):
    newer_changes = [
        change(5, "2024-02-01", "delete", 1),
        change(6, "2024-02-01", "update", 2, *AWAY),
    ]
    older_changes = [
        change(1, "2024-01-01", "update", 1, *HERE),
        change(2, "2024-01-01", "insert", 4),
    ]
    message = make_feed_message(9, "2024-01-09", *HERE, 9.0, "2024-01-02")
    IncrementalOutput(spark, output, geocoder).load(weather.where("day > 1"), hotels)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "rejoin_cells", stop)
        IncrementalOutput(spark, output, geocoder).apply_changes(
            frame(newer_changes, schemas.HOTEL_CHANGES)
        )

    incremental_output = IncrementalOutput(spark, output, geocoder)
    incremental_output.apply_feed(frame([message], schemas.WEATHER_FEED))
    incremental_output.apply_changes(frame(older_changes, schemas.HOTEL_CHANGES))
    expected = [
        (*message[2:], "u4pr", *hotel(4, *NEARBY), 9, 2),
        (*WEATHER[3], "r3gx", *hotel(2, *AWAY), None, 6),
    ]
    assert_same_rows(incremental_output.read(), expected)


def test_output_is_published_only_within_audit_threshold(
    spark, command, geocoder, tmp_path, output
):
    def run_audit(threshold):
        paths = f"{tmp_path}/*.csv", f"{tmp_path}/weather"
        return to_sorted_tuples(
            audit_and_publish(spark, *paths, geocoder, output, threshold)
        )

    (tmp_path / "no hotels.csv").write_text(HEADER)
    previous_file = Path(output, "year=1999/month=1/day=1/part-0.parquet")
    previous_file.parent.mkdir(parents=True)
    previous_file.write_text("stands for an earlier output")
    expected_report = [
        ("hotels.csv", 3, 2, 1, 0, 4, 6),
        ("no hotels.csv", 0, 0, 0, 0, 0, 6),
    ]
    assert (
        run_audit(0.33) == [(*row, False) for row in expected_report]
        and previous_file.exists()
    )
    excluded_df = spark.read.parquet(f"{output}-left-out")
    assert to_sorted_tuples(excluded_df) == [
        ("hotels.csv", *HOTELS[2], "address_not_found")
    ]
    assert (
        run_audit(0.34) == [(*row, True) for row in expected_report]
        and not previous_file.exists()
    )
    assert_enriched(read_enriched(spark, output))


def test_queries_can_be_listed_and_run_by_name(
    spark, tmp_path, output, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    tables_dir = write_tables(tmp_path, hotels=HOTELS)
    cli.main(
        [
            "run",
            "hotels_missing_coordinates",
            "--tables",
            tables_dir,
            "--output",
            output,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(output).select("id")) == [(2,), (3,)]


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == set(
        discover_queries()
    )
