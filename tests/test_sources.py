"""Tests for reading and writing CSV files, day partitions and scratch storage."""

import math
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, substring

from lodgeclime import schemas
from lodgeclime.sources import day_folders, folders, hotel_csv
from lodgeclime.sources.handover_csv import read_handover, write_handover
from lodgeclime.sources.hotel_csv import HEADER
from lodgeclime.sources.replay import split_into_batches
from lodgeclime.sources.scratch import (
    IterationCheckpoints,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tests.support import (
    NAN,
    assert_same_rows,
    hotel,
    make_reading,
    session_settings,
    to_sorted_tuples,
)

# Synthetic lines, some intentionally malformed.
CSV_LINES = [
    HEADER,
    '5000000001,"Inn, \\"Old\\"",NA,Ton, 1 Mill Lane ,46.5,-3e1',
    "",
    'x2,Inn,XA,Ton,,NA,"1,5"',
    "3,Inn",
    "4,Inn,XA,Ton,Quay, 1.5 ,2°,extra",
]
SWAPPED_COLUMN_LINES = [
    "Id,Name,Country,City,Address,Longitude,Latitude",
    "6,Inn,XA,Ton,Quay,10,20",
]


@pytest.fixture
def hotel_files(tmp_path):
    for name, lines in {
        "a.csv": CSV_LINES,
        "b.csv": SWAPPED_COLUMN_LINES,
        "notes.txt": ["x", "y"],
    }.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    return f"{tmp_path}/*.csv"


def test_fields_map_by_position_and_invalid_values_become_null(spark, hotel_files):
    expected = [
        (5000000001, 'Inn, "Old"', "NA", "Ton", " 1 Mill Lane ", 46.5, -30.0),
        (None, "Inn", "XA", "Ton", None, None, None),
        (3, "Inn", None, None, None, None, None),
        (4, "Inn", "XA", "Ton", "Quay", 1.5, None),
        (6, "Inn", "XA", "Ton", "Quay", 10.0, 20.0),
    ]
    assert_same_rows(hotel_csv.read_hotels(spark, hotel_files), expected)


def test_only_typed_read_accepts_java_numeric_literals(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,Inn,XA,Ton,Quay,12d,0x1p3")
    typed_df = hotel_csv.read_hotels(spark, str(tmp_path))
    assert to_sorted_tuples(typed_df.select("latitude", "longitude")) == [(12.0, 8.0)]
    text_df = hotel_csv.read_hotels_as_text(spark, str(tmp_path))
    assert to_sorted_tuples(text_df.select("latitude_value", "longitude_value")) == [
        (None, None)
    ]


def test_text_read_returns_raw_and_parsed_coordinates(spark, hotel_files):
    hotels = hotel_csv.read_hotels_as_text(spark, hotel_files).where(
        "id IN ('x2', '4')"
    )
    assert_same_rows(
        hotels.select(
            "id", "latitude", "longitude", "latitude_value", "longitude_value"
        ),
        [("x2", "NA", "1,5", None, None), ("4", " 1.5 ", "2°", 1.5, None)],
    )


def test_header_check_fails_only_on_column_mismatch(spark, hotel_files, tmp_path):
    assert (
        len(
            hotel_csv.read_hotels(
                spark, f"{tmp_path}/a.csv", check_header=True
            ).collect()
        )
        == 4
    )
    with pytest.raises(Exception, match="b.csv"):
        hotel_csv.read_hotels(spark, hotel_files, check_header=True).collect()


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {name: [f"{name}{n}" * (n % 4) for n in range(1, 300)] for name in "ab"}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, small_split_conf):
        numbered_df = hotel_csv.read_lines(spark, str(tmp_path))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_same_rows(
        numbered_df.withColumn("file_name", substring("file_name", -1, 1)), expected
    )


def test_archived_lines_round_trip_when_restored_in_chunks(
    spark, hotel_files, tmp_path
):
    archive = hotel_csv.read_lines(spark, hotel_files)
    restored_glob = hotel_csv.restore_files(
        archive, f"{tmp_path}/restored", lines_per_piece=2
    )
    assert_same_rows(
        *(
            hotel_csv.read_hotels(spark, path_glob)
            for path_glob in (restored_glob, hotel_files)
        )
    )


def test_handover_csv_round_trip_is_lossless(spark, frame, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "%null",
        "%0A",
        "\0",
        "#",
        ",",
    ]
    texts += ["\ufeffname", "\t", "\x01", "é" * 20_000, "null", "NaN"]
    numbers = [None, NAN, math.inf, -0.0, 0.1 + 0.2, 5e-324]
    hotels = [
        hotel(-(2**63), x, 1.0, *[text] * 4) for text, x in product(texts, numbers)
    ]
    hotels.append((None,) * 7)
    write_handover(frame(hotels, schemas.HOTELS), f"{tmp_path}/hotels")
    actual = read_handover(spark, f"{tmp_path}/hotels", schemas.HOTELS)
    assert sorted(map(repr, to_sorted_tuples(actual))) == sorted(map(repr, hotels))


@pytest.mark.parametrize("keep_other_days", [False, True])
def test_write_overwrites_all_partitions_unless_keeping_other_days(
    spark, frame, tmp_path, keep_other_days
):
    null_partition_row = make_reading(1, 1, 5, None, folder=(None, None, None))
    old_row = make_reading(1, 1, 5)
    new_row = make_reading(2, 2, 6)
    path = f"{tmp_path}/weather"
    day_folders.write_day_partitions(
        frame([null_partition_row, old_row], schemas.WEATHER), path
    )
    day_folders.write_day_partitions(
        frame([new_row], schemas.WEATHER), path, keep_other_days
    )
    expected = frame(
        [null_partition_row, new_row] if keep_other_days else [new_row], schemas.WEATHER
    )
    assert_same_rows(day_folders.read_weather(spark, path), expected)


def test_replay_emits_each_row_exactly_once_in_order(spark):
    batches = [
        to_sorted_tuples(batch)
        for batch in split_into_batches(spark.range(300), "id", batches=3)
    ]
    assert sum(batches, []) == [(row_id,) for row_id in range(300)]
    assert min(map(len, batches)) > 80


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert folders.exists(spark, scoped_file)
    assert not folders.exists(spark, scoped_file)
    assert outer_df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "rows").startswith(checkpoint_dir)


def test_saving_iteration_deletes_previous_checkpoint(spark):
    checkpoints = IterationCheckpoints()
    first_df, _ = checkpoints.save(spark.range(3), rows=count("*"))
    first_file = first_df.inputFiles()[0]
    second_df, metrics = checkpoints.save(first_df.where("id > 0"), rows=count("*"))
    assert second_df.count() == metrics["rows"] == 2 and not folders.exists(
        spark, first_file
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "rows")
