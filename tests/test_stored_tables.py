"""In-place table updates preserve unaffected files and recover from a crash at any point."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lodgeclime import schemas
from lodgeclime.operators.upserts import prefilter_by_batch_values, upsert_newer
from lodgeclime.sources.day_folders import write_day_partitions
from lodgeclime.sources.day_table import DayPartitionedTable
from lodgeclime.sources.layered_table import LayeredTable
from lodgeclime.sources.merged_table import PartitionLayout, MergedTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    physical_plan,
    make_reading,
    stop,
    to_sorted_tuples,
)

COUNTS_SCHEMA = "key int, total long"


def sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def open_counts(spark, tmp_path):
    return lambda: MergedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, PartitionLayout("parity", col("key") % 2)
    )


def test_merge_rewrites_only_affected_partitions(open_counts, frame, tmp_path):
    table = open_counts()
    assert table.read().count() == 0
    table.merge(frame([(1, 1), (2, 1)], COUNTS_SCHEMA), sum_by_key)
    even_files = list_data_files(tmp_path / "part=0")
    for _ in range(3):
        table.merge(frame([(1, 10), (3, 1)], COUNTS_SCHEMA), sum_by_key)
    assert to_sorted_tuples(open_counts().read()) == [(1, 31), (2, 1), (3, 3)]
    assert list_data_files(tmp_path / "part=0") == even_files
    assert len(list_data_files(tmp_path / "part=1")) == 2
    assert len(list((tmp_path / "_commits").iterdir())) == 1


def test_merged_table_applies_batch_exactly_once_after_crash(
    open_counts, frame, monkeypatch
):
    batch_df = frame([(1, 1), (2, 1)], COUNTS_SCHEMA)
    open_counts().merge(batch_df, sum_by_key, batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("lodgeclime.sources.folders.move", stop)
        open_counts().merge(batch_df, sum_by_key, batch_id=1)
    assert to_sorted_tuples(open_counts().read()) == [(1, 1), (2, 1)]
    for _ in range(2):
        open_counts().merge(batch_df, sum_by_key, batch_id=1)
        assert to_sorted_tuples(open_counts().read()) == [(1, 2), (2, 2)]


def test_rewrite_can_empty_a_partition(open_counts, frame):
    table = open_counts()
    table.merge(frame([(1, 1), (2, 1)], COUNTS_SCHEMA), sum_by_key)
    table.rewrite({1}, table.read().where("key = 2"))
    assert to_sorted_tuples(table.read()) == [(2, 1)]


def test_merge_rejects_mismatched_partition_layout(spark, open_counts, frame, tmp_path):
    batch_df = frame([(1, 1)], COUNTS_SCHEMA)
    open_counts().merge(batch_df, sum_by_key)
    with pytest.raises(ValueError, match="split into parity, not keys"):
        MergedTable(
            spark, str(tmp_path), COUNTS_SCHEMA, PartitionLayout("keys", col("key"))
        ).merge(batch_df, sum_by_key)


@pytest.fixture
def open_layers(spark, tmp_path):
    return lambda: LayeredTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], sum_by_key
    )


def test_compacts_small_layers_without_rewriting_base_layer(
    open_layers, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("lodgeclime.sources.layered_table.MAX_LAYERS", 3)
    assert open_layers().read().count() == 0
    open_layers().replace(frame([(key, 0) for key in range(100)], COUNTS_SCHEMA))
    base_files = list_data_files(tmp_path)
    for key in range(6):
        open_layers().merge(frame([(0, 1), (key, 1)], COUNTS_SCHEMA))
    assert (
        base_files < list_data_files(tmp_path)
        and len(list(tmp_path.glob("layer-*"))) <= 5
    )
    assert to_sorted_tuples(open_layers().read().where("total > 0")) == [
        (0, 7),
        *zip(range(1, 6), [1] * 5),
    ]
    open_layers().merge(frame([(key, 1) for key in range(200)], COUNTS_SCHEMA))
    assert (
        len({path.rsplit("/", 1)[0] for path in open_layers().read().inputFiles()}) == 1
    )
    assert to_sorted_tuples(open_layers().read().agg(count("*"), F.sum("total"))) == [
        (200, 212)
    ]


def test_layered_table_applies_batch_exactly_once_after_crash(
    open_layers, frame, monkeypatch, either_size
):
    batch_df = frame([(1, 1), (2, 1)], COUNTS_SCHEMA)
    open_layers().merge(batch_df, batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("lodgeclime.sources.folders.move", stop)
        open_layers().merge(batch_df, batch_id=1)
    assert to_sorted_tuples(open_layers().read()) == [(1, 1), (2, 1)]
    for _ in range(2):
        open_layers().merge(batch_df, batch_id=1)
        assert to_sorted_tuples(open_layers().read()) == [(1, 2), (2, 2)]


def test_prefilter_pushes_down_range_when_in_list_is_too_large(spark, tmp_path):
    spark.range(5000).write.parquet(f"{tmp_path}/stored")
    filtered_df = prefilter_by_batch_values(
        spark.read.parquet(f"{tmp_path}/stored"), spark.range(10, 2000), "id"
    )
    assert "GreaterThanOrEqual(id,10), LessThanOrEqual(id,1999)" in physical_plan(
        filtered_df
    )


def make_versioned_reading(feed_id, *args, **kwargs):
    return (*make_reading(*args, **kwargs), feed_id)


STORED_ROWS = [
    make_versioned_reading(None, 1.0, 1.0, 5.0, "2024-01-01"),
    *[make_versioned_reading(None, 1.0, 1.0, 6.0, "2024-01-02", folder=(2024, 1, 9))]
    * 3,
    make_versioned_reading(8, 1.0, 1.0, 7.0, "2024-01-03"),
    make_versioned_reading(None, None, 1.0, 8.0, None, folder=(None, None, None)),
    make_versioned_reading(None, None, 2.0, 8.0, None, folder=(None, None, None)),
]
CORRECTION = make_versioned_reading(5, 1.0, 1.0, None, "2024-01-02")
NULL_KEY_ROW = make_versioned_reading(
    6, None, 1.0, 9.0, None, folder=(None, None, None)
)
STALE_UPDATES = [
    make_versioned_reading(4, 1.0, 1.0, 0.0, "2024-01-02"),
    make_versioned_reading(7, 1.0, 1.0, 0.0, "2024-01-03"),
]
EXPECTED_AFTER_UPSERT = [
    STORED_ROWS[0],
    CORRECTION,
    STORED_ROWS[4],
    NULL_KEY_ROW,
    STORED_ROWS[6],
]


@pytest.fixture
def upsert(spark, frame, tmp_path):
    write_day_partitions(
        frame(STORED_ROWS, schemas.WEATHER_WITH_FEED_ID), str(tmp_path)
    )
    batch_df = frame(
        [CORRECTION, NULL_KEY_ROW, *STALE_UPDATES], schemas.WEATHER_WITH_FEED_ID
    )

    def run_upsert():
        table = DayPartitionedTable(spark, str(tmp_path), schemas.WEATHER_WITH_FEED_ID)
        upsert_newer(table, batch_df, ["wthr_date", "lat", "lng"], "feed_id")
        return spark.read.parquet(str(tmp_path)).select(
            schemas.WEATHER_WITH_FEED_ID.names
        )

    return run_upsert


def test_upsert_rewrites_only_changed_partitions(upsert, either_size, tmp_path):
    unaffected_files = {
        path
        for path in list_data_files(tmp_path)
        if "day=1/" in path or "day=3/" in path
    }
    assert_same_rows(upsert(), EXPECTED_AFTER_UPSERT)
    files = list_data_files(tmp_path)
    assert len(unaffected_files) == 2 and unaffected_files < files
    assert_same_rows(upsert(), EXPECTED_AFTER_UPSERT)
    assert list_data_files(tmp_path) == files


def test_interrupted_upsert_is_recovered_on_next_run(upsert, tmp_path, monkeypatch):
    def delete_partition_and_crash(*_, **__):
        shutil.rmtree(tmp_path / "year=__HIVE_DEFAULT_PARTITION__")
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            "lodgeclime.sources.day_table.write_gathered", delete_partition_and_crash
        )
        upsert()
    assert_same_rows(upsert(), EXPECTED_AFTER_UPSERT)
