"""Tests that jobs avoid unnecessary shuffles and writes of their largest tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import struct

from lodgeclime import schemas
from lodgeclime.operators import joins
from lodgeclime.operators.upserts import upsert_newer
from lodgeclime.plans import acceptance, enrichment, refresh
from lodgeclime.registry import discover_queries
from lodgeclime.sources import day_folders, day_table
from tests.support import (
    NAN,
    SimulatedCrash,
    assert_same_rows,
    change,
    list_data_files,
    hotel,
    make_feed_message,
    physical_plan,
    make_reading,
    session_settings,
    stop,
    to_sorted_tuples,
    write_tables,
)

HERE = (57.649, 10.407)
DAILY_READINGS = [make_reading(*HERE, 1.0, f"2024-01-0{day}") for day in range(1, 6)]
HOTELS = [hotel(n, *HERE) for n in range(10)]
DELETE_CHANGES = [change(1, "2024-01-05", "delete", 0)]


@pytest.mark.parametrize(
    "name",
    [
        "enrich_keep_current",
        "enrich_after_hotel_changes",
        "enrich_refresh_touched_days",
        "enrich_in_saved_stages",
        "enriched_cell_extract",
        "enrich_acceptance_checks",
        "enrich_weather_with_hotels",
        "enrich_audit_and_publish",
    ],
)
def test_jobs_write_joined_rows_without_shuffle(spark, name, tmp_path, monkeypatch):
    assert_no_shuffle_after_joins(
        spark, discover_queries()[name], tmp_path, monkeypatch
    )


def assert_no_shuffle_after_joins(spark, query, tmp_path, monkeypatch):
    plans = []

    def explain_and_write(df, *args, write=day_folders.write_gathered, **options):
        plans.append(physical_plan(df.sortWithinPartitions(schemas.DAY_COLUMNS)))
        write(df, *args, **options)

    for module in (day_folders, day_table):
        monkeypatch.setattr(module, "write_gathered", explain_and_write)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)
    tables_dir = write_tables(
        tmp_path,
        weather=DAILY_READINGS,
        weather_feed=[make_feed_message(1, "2024-01-09", *HERE, 9.0, "2024-01-02")],
        hotels=HOTELS,
        hotel_csv=[
            ("a.csv", n, f"{n},Inn,DK,Town,Road,57.649,10.407") for n in range(1, 12)
        ],
        hotel_changes=DELETE_CHANGES,
        geocoder_replies=[],
    )
    query(spark, tables_dir)
    post_join_plans = [plan.split("Join")[0] for plan in plans if "LeftOuter" in plan]
    assert post_join_plans and not re.search(
        "Exchange|Sort|Broadcast", "".join(post_join_plans)
    )


def test_range_partitioned_join_preserves_order_and_splits_skewed_key(
    frame, either_size, monkeypatch
):
    monkeypatch.setattr(joins, "RANGE_LOAD", 250)
    left_rows = [(key, day) for key in [None, *range(30)] for day in range(4)] + [
        (21, 0)
    ] * 150
    left_df = frame(left_rows, "key int, day int")
    keys = [None, 99, *range(0, 30, 2), *[7] * 200, 21, 21]
    skewed_df = frame(
        [(key, n if key == 7 else 0) for n, key in enumerate(keys)], "key int, n int"
    )
    joined_df = joins.range_partitioned_join(left_df, skewed_df, "key", ["day", "key"])
    partitions = [
        partition
        for partition in joined_df.fillna(-1).rdd.glom().collect()
        if partition
    ]
    expected_df = left_df.join(skewed_df, "key", "left").fillna(-1)
    assert_same_rows(
        [tuple(row) for partition in partitions for row in partition], expected_df
    )
    assert all(
        partition == sorted(partition, key=lambda row: (row.day, row.key))
        for partition in partitions
    )
    concatenated_keys = [
        key for partition in partitions for key in sorted(row.key for row in partition)
    ]
    assert concatenated_keys == sorted(concatenated_keys)
    assert (
        max(sum(row.key == 7 for row in partition) for partition in partitions) <= 250
    )


def test_patch_recovers_from_journal_of_unjoined_rows(
    spark, frame, tmp_path, monkeypatch, either_size
):
    weather = frame(DAILY_READINGS, schemas.WEATHER)
    hotels = frame(HOTELS, schemas.HOTELS)
    output = str(tmp_path)
    journal = tmp_path / "_patch_journal"
    enrichment.save_enriched(weather, hotels, output)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(day_table.DayPartitionedTable, "_publish", stop)
        refresh.apply_hotel_changes(
            hotels, frame(DELETE_CHANGES, schemas.HOTEL_CHANGES), output
        )
    assert (
        sum(
            pq.read_metadata(journal / name).num_rows
            for name in list_data_files(journal)
        )
        == 5 + 9
    )
    refresh.recover(hotels, output)
    rebuilt_df = enrichment.enrich(weather, hotels.where("id > 0"))
    assert_same_rows(day_folders.read_enriched(spark, output), rebuilt_df)


def test_comparing_equal_outputs_does_not_shuffle_rows(frame):
    rows = [(*DAILY_READINGS[0], "u4pr", *hotel_row) for hotel_row in HOTELS]
    previous_df = frame(rows, schemas.ENRICHED)
    current_df = frame(rows[::-1], schemas.ENRICHED)
    report = acceptance.compare_outputs(previous_df, current_df)
    assert physical_plan(report).count("Exchange") == 1
    assert to_sorted_tuples(report) == [("2024-01-01", 1, 10, 0, 0)]


def test_row_digests_detect_replaced_rows(frame):
    undated_reading = make_reading(None, 1.0, 4.0, None, folder=(None, None, None))

    def make_output(hotels):
        rows = [
            (*reading, *hotel_row)
            for reading in [(*DAILY_READINGS[0], "u4pr"), (*undated_reading, None)]
            for hotel_row in hotels
        ]
        return frame(
            [*rows, (*DAILY_READINGS[1], "u4pr", *HOTELS[0])], schemas.ENRICHED
        )

    previous_digests = acceptance.compute_row_digests(make_output(HOTELS[:3]))
    current_df = make_output(HOTELS[1:4])
    expected = [
        ("2024-01-01", 1, 3, 0, 2),
        ("2024-01-02", 1, 1, 0, 0),
        (None, 1, 3, 0, 2),
    ]
    assert_same_rows(acceptance.compare_outputs(previous_digests, current_df), expected)


def test_large_upsert_of_new_keys_joins_few_existing_rows(
    spark, frame, tmp_path, monkeypatch
):
    existing_rows = [(*make_reading(n / 10, 1.0, 5.0), None) for n in range(400)]
    batch = [(*make_reading(n / 10, 1.0, 6.0), n) for n in range(395, 800)]
    day_folders.write_day_partitions(
        frame(existing_rows, schemas.WEATHER_WITH_FEED_ID), str(tmp_path)
    )
    shuffled_row_counts = []

    def count_and_join(skewed_df, *args, join=joins.salted_join):
        shuffled_row_counts.append(skewed_df.count())
        return join(skewed_df, *args)

    monkeypatch.setattr(joins, "salted_join", count_and_join)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    table = day_table.DayPartitionedTable(
        spark, str(tmp_path), schemas.WEATHER_WITH_FEED_ID
    )
    upsert_newer(
        table,
        frame(batch, schemas.WEATHER_WITH_FEED_ID),
        ["wthr_date", "lat", "lng"],
        "feed_id",
    )
    assert_same_rows(table.read(), existing_rows[:395] + batch)
    assert 5 <= sum(shuffled_row_counts) < 40


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 4000])
def test_bloom_filtered_join_matches_regular_join(
    spark, frame, how, limit, monkeypatch
):
    def make_struct_keys(values, number_type):
        df = frame(
            [(value, 1) for value in values], f"value double, number {number_type}"
        )
        return df.select(struct("value", "number").alias("key"))

    left_df = make_struct_keys([None, NAN, -0.0, *map(float, range(100)), 3.0], "long")
    right_df = make_struct_keys([None, NAN, *map(float, range(0, 300, 3))], "int")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.bloom_filtered_join(left_df, right_df, 5000, "key", how)
        assert_same_rows(
            joined_df.select("key.*"),
            left_df.join(right_df, "key", how).select("key.*"),
        )
