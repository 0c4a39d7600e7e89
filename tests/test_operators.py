"""Test that skew-safe operators match their standard equivalents and distribute hot keys."""

import math
import random
from collections import Counter
from functools import reduce
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_overlap,
    col,
    concat,
    count_if,
    expr,
    first,
    last,
    lit,
    md5,
    rand,
    spark_partition_id,
    when,
)

from lodgeclime.functions.minhash import trigram_signature
from lodgeclime.operators.components import connected_components
from lodgeclime.operators.edit_join import find_edit_candidates
from lodgeclime.operators.joins import salted_join, sized_join, materialized_join
from lodgeclime.operators.nearest import nearest
from lodgeclime.operators.picks import get_latest_records, deduplicate_by_key
from lodgeclime.operators.ranks import percentile, get_values_at_ranks
from lodgeclime.operators.sequences import KeyedSequences
from lodgeclime.operators.trigram_join import find_similar_texts
from tests.support import (
    NAN,
    assert_same_rows,
    haversine_km,
    force_large_input_code_paths,
    partition_sizes,
    physical_plan,
    session_settings,
    to_sorted_tuples,
)


@pytest.fixture
def crowded(frame):
    rows = (
        [("hot", n % 7) for n in range(40)]
        + [("lone", 1), ("cold", 2)]
        + [(None, 3)] * 9
    )
    return frame(rows + [("same", 0)] * 20, "key string, a int")


@pytest.fixture
def other(frame):
    rows = [("hot", 1), ("hot", 1), ("cold", 2), ("same", 3), ("spare", 4), (None, 5)]
    return frame(rows, "key string, b int")


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, crowded, other, how):
    assert_same_rows(
        salted_join(crowded, other, ["key"], how), crowded.join(other, "key", how)
    )


def test_salted_join_balances_partitions_for_hot_key(spark):
    skewed_df = spark.range(90_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    keys_df = spark.range(-1, 90_000).toDF("key")
    with force_large_input_code_paths(spark), session_settings(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = salted_join(skewed_df, keys_df, ["key"], shard_rows=500)
        sizes = partition_sizes(joined_df)
    assert sum(sizes) == 90_000
    assert max(sizes) < 2 * 90_000 / 16


def test_all_hot_keys_are_salted_when_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("lodgeclime.operators.joins.HEAVY_SHARE", 0.1)
    skewed_df = spark.range(60_000).withColumn(
        "key", expr("if(id % 3 = 0, -1, id % 100)")
    )
    with force_large_input_code_paths(spark):
        joined_df = salted_join(
            skewed_df, spark.range(-1, 100).toDF("key"), ["key"], shard_rows=10
        )
        key_partitions = joined_df.select("key", spark_partition_id()).toArrow()
    assert key_partitions.num_rows == 60_000
    assert (
        min(Counter(key for key, _ in set(to_sorted_tuples(key_partitions))).values())
        > 1
    )


def test_salted_join_preserves_rows_after_shuffle_output_loss(spark, as_if_large):
    df = spark.range(3000).repartition("id").withColumn("key", col("id") % 2)
    joined_df = salted_join(df, spark.range(2).toDF("key"), ["key"], shard_rows=100)
    row_iterator = joined_df.toLocalIterator()
    first_row = next(row_iterator)
    # Simulate executor loss; in local mode the only executor has the id "driver".
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    assert sorted(row.id for row in [first_row, *row_iterator]) == list(range(3000))


def test_materialized_join_broadcasts_only_below_size_threshold(
    as_if_large, monkeypatch, crowded, other
):
    assert "SortMergeJoin" in physical_plan(materialized_join(crowded, other, ["key"]))
    monkeypatch.setattr("lodgeclime.operators.joins.BROADCAST_BYTES", 1000)
    assert "SortMergeJoin" not in physical_plan(
        materialized_join(crowded, other, ["key"])
    )


def test_deduplication_keeps_whole_rows_and_is_order_independent(frame):
    values = [None, NAN, 1.0, 2.0]
    rows = [
        (key, a, b) for key in ("k", None) for a, b in product(values, values) if a != b
    ]
    schema = "key string, a double, b double"
    deduplicated_rows = to_sorted_tuples(
        deduplicate_by_key(frame(rows, schema), ["key"])
    )
    assert len(deduplicated_rows) == 2
    assert set(map(repr, deduplicated_rows)) <= set(map(repr, rows))
    assert_same_rows(
        deduplicate_by_key(frame(rows[::-1] * 2, schema).repartition(5), ["key"]),
        deduplicated_rows,
    )


def test_latest_record_preserves_nulls(frame):
    df = frame(
        [(1, 1, "old"), (1, 2, None), (None, 1, "x")],
        "id int, version int, text string",
    )
    assert_same_rows(
        get_latest_records(df, ["id"], "version"), [(1, 2, None), (None, 1, "x")]
    )


@pytest.mark.parametrize("step", [None, 0.1])
def test_values_at_ranks_match_full_sort(frame, either_size, step):
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "two": [2.0, -1.0],
        "equal": [7.5] * 50,
        "stepped": [round(rng.gauss(0, 3), 1) for _ in range(400)],
        "bunched": [1 + rng.random() * 1e-4 for _ in range(300)] + [-50.0, 50.0],
    }
    df = frame(
        [(key, v) for key, values in groups.items() for v in values],
        "k string, v double",
    )
    percentiles = [1, 50, 90, 100]
    actual = get_values_at_ranks(
        df, ["k"], "v", {f"p{p}": percentile(p) for p in percentiles}, step
    )
    expected = [
        (
            key,
            len(group),
            *[sorted(group)[math.ceil(p * len(group) / 100) - 1] for p in percentiles],
        )
        for key, group in groups.items()
    ]
    assert_same_rows(actual, expected, tolerance=0)


def test_keyed_sequences_match_window_functions_across_slices(frame, as_if_large):
    rows = [("hot", n, n if n in (3, 110) else None) for n in range(120)]
    rows += [(key, n, n or None) for key in ("a", "z") for n in range(4)]
    events = frame(rows, "key string, at int, mark int")
    mark = col("mark")
    sequences = KeyedSequences.of(events, ["key"], ["at"])
    assert (
        sequences.sliced.where("key = 'hot'").select("_slice").distinct().count() == 3
    )
    actual = sequences.look_back({"last": mark}, {"before": mark > 0}).look_ahead(
        {"next": mark}
    )

    key_window = Window.partitionBy("key").orderBy("at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    expected = events.select(
        "*",
        last(mark, True).over(preceding_window),
        count_if(mark > 0).over(preceding_window),
        first(mark, True).over(following_window),
    )
    assert_same_rows(actual.rows, expected)


def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, frame, as_if_large
):
    chain_nodes = random.Random(5).sample(range(-500, 500), 600)
    star_edges = [(9000, leaf) for leaf in range(2000, 2400)]
    edges = frame(
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, (7000, 7000)],
        "a long, b long",
    )
    expected = [(node, min(chain_nodes)) for node in chain_nodes] + [
        (7000, 7000),
        (9000, 2000),
    ]
    expected += [(leaf, 2000) for _, leaf in star_edges]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        assert_same_rows(connected_components(edges, chunk_edges=200), expected)


@pytest.mark.parametrize(("k", "within_km"), [(1, math.inf), (3, 40)])
def test_nearest_matches_brute_force(frame, as_if_large, k, within_km):
    rng = random.Random(k)

    def generate_points(points_per_cluster):
        clusters = [
            (89.5, 0, 0.5),
            (-20, 180, 0.4),
            (46, -34, 0.001),
            (46, -34, 1),
            (0, 0, 80),
        ]
        for lat, lng, spread_deg in clusters * points_per_cluster:
            lat_offset, lng_offset = (
                rng.uniform(-spread_deg, spread_deg) for _ in "ne"
            )
            yield lat + lat_offset, (lng + lng_offset + 180) % 360 - 180

    query_points = list(generate_points(30))
    targets = list(generate_points(80))
    actual = nearest(
        frame(query_points * 2, "latitude double, longitude double"),
        frame(targets, "lat double, lng double"),
        k,
        within_km,
    )
    expected = []
    for point in query_points:
        neighbours = sorted(
            (haversine_km(point, target), target) for target in targets
        )[:k]
        expected += [
            (*point, *neighbour, km, rank)
            for rank, (km, neighbour) in enumerate(neighbours, 1)
            if km <= within_km
        ]
    assert_same_rows(actual, expected)


def test_nearest_balances_partitions_under_spatial_skew(spark, monkeypatch):
    def make_skewed_points(count, *column_names):
        spread_deg = when(col("id") % 3 == 0, 0.01).otherwise(60)
        coordinates = [10 + spread_deg * (rand(seed + count) - 0.5) for seed in (1, 2)]
        return spark.range(count).select(coordinates).toDF(*column_names)

    def sized_join_spy(*args):
        joined_df = sized_join(*args)
        sizes_per_join.append(partition_sizes(joined_df))
        return joined_df

    sizes_per_join = []
    monkeypatch.setattr("lodgeclime.operators.nearest.sized_join", sized_join_spy)
    with force_large_input_code_paths(spark), session_settings(
        spark, {"spark.sql.shuffle.partitions": "12"}
    ):
        with monkeypatch.context() as patch:
            patch.setattr("lodgeclime.operators.joins.SHARD_ROWS", 50)
            stations = make_skewed_points(30, "lat", "lng").where("abs(lat - 10) > 1")
            assert (
                nearest(
                    make_skewed_points(6000, "latitude", "longitude"), stations, 1
                ).count()
                == 6000
            )
    assert len(sizes_per_join) >= 3 and all(
        max(sizes) < 2 * sum(sizes) / 12 for sizes in sizes_per_join
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_edit_candidates_include_all_matches_with_maximum_splitting(
    frame, monkeypatch, edits
):
    monkeypatch.setattr("lodgeclime.operators.edit_join.CROWDED_GROUP", 0)
    rng = random.Random(9)
    alphabet = "abcé\U0001f3e8 "

    def apply_random_edit(text, _):
        position = rng.randint(0, len(text))
        return (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )

    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 24))) for _ in range(600)]
    text_pairs = [
        sorted([text, reduce(apply_random_edit, range(edits), text)], key=len)
        for text in texts
    ]
    pairs_df = frame(
        [(n, *pair) for n, pair in enumerate(text_pairs)],
        "group long, a string, b string",
    )
    shorter_df = pairs_df.selectExpr("group", "a AS text", "group AS pair")
    candidates = find_edit_candidates(
        shorter_df, pairs_df.selectExpr("group", "b AS text"), edits
    )
    assert candidates.distinct().count() == len(texts)


def test_long_common_prefix_does_not_cause_candidate_explosion(spark):
    name = concat(lit("grand hotel plaza "), md5(col("id").cast("string")).substr(1, 7))
    names_df = spark.range(3000).withColumns(
        {"group": lit(0).cast("long"), "text": name}
    )
    candidates = find_edit_candidates(
        names_df, names_df.withColumnRenamed("id", "other"), edits=2
    )
    assert candidates.where("id != other").distinct().count() < 3000 * 3000 / 100


def test_trigram_encoding_is_one_to_one(frame):
    texts = ["abc", "aaaaa", "abcabc \U0001f3e8é", "cba" * 2000 + "end"]
    trigram_counts = frame([(text,) for text in texts], "text string").select(
        "text", array_size(array_distinct(trigram_signature("text")["grams"]))
    )
    expected = [(text, len(set(zip(text, text[1:], text[2:])))) for text in texts]
    assert_same_rows(trigram_counts, expected)


def test_lsh_bands_have_high_recall_at_similarity_threshold(frame):
    rng = random.Random(4)

    def make_random_text(length):
        return "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(length))

    # Each text has 35 trigrams, of which a pair shares 30: a Jaccard index of 0.75.
    prefixes = [make_random_text(32) for _ in range(2000)]
    pairs_df = frame(
        [
            (prefix + make_random_text(5), prefix + make_random_text(5))
            for prefix in prefixes
        ],
        "a string, b string",
    )
    shares_band = arrays_overlap(
        trigram_signature("a")["bands"], trigram_signature("b")["bands"]
    )
    assert pairs_df.where(shares_band).count() >= 0.99 * len(prefixes)


def test_splitting_oversized_lsh_buckets_preserves_all_pairs(frame, monkeypatch):
    rng = random.Random(8)
    names = {"".join(rng.choices("abcdefgh", k=rng.randint(0, 14))) for _ in range(300)}
    listings = sorted(f"{name} 12 long harbour quay ton" for name in names)
    rows = [(key, key % 2 == 0, text) for key, text in enumerate(listings)]
    texts_df = frame(rows, "key long, is_right boolean, text string")

    def find_pairs(split_threshold):
        monkeypatch.setattr(
            "lodgeclime.operators.trigram_join.CROWDED_BAND", split_threshold
        )
        return to_sorted_tuples(find_similar_texts(texts_df))

    unsplit_pairs = find_pairs(len(rows))
    assert len(unsplit_pairs) > 100
    assert find_pairs(0) == unsplit_pairs
