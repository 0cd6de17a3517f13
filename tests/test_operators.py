"""Compare the generic operators to reference versions, with a hot key on a third of the rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourledger.entities import CLIENTS
from hourledger.operators import joins
from hourledger.operators.bloom import build_filter, probe_filter
from hourledger.operators.components import connected_components
from hourledger.operators.frequent import find_heavy_hitters
from hourledger.operators.joins import is_broadcastable, lookup
from hourledger.operators.latest import earliest, latest
from hourledger.operators.matching import client_rows, match_records
from hourledger.operators.ordering import (
    first_after,
    sort_into_slices,
    last_before,
    with_list_positions,
    apply_split_window,
    sum_before,
    with_position,
)
from hourledger.workspace import save
from tests.support import (
    make_df,
    collect_sorted_rows,
    count_input_rows,
    session_with_settings,
)

NUM_ROWS = 9000


def skewed(spark, hot_key=7):
    uniform_key = F.pmod(F.xxhash64("id"), F.lit(500))
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(uniform_key)
    return spark.range(NUM_ROWS).withColumns(
        {"key": key, "n": F.pmod(F.hash("id"), F.lit(9))}
    )


def max_partition_fraction(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(large_spark, how):
    df = skewed(large_spark)
    lookup_df = large_spark.range(400).select(
        F.col("id").cast("int").alias("key"), -F.col("id")
    )
    salted = lookup(df, lookup_df, "key", how, row_id="id")
    assert salted.columns == df.join(lookup_df, "key", how).columns
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_hot_key_across_partitions(large_spark, hot_key):
    df = skewed(large_spark, hot_key)
    lookup_df = large_spark.range(400).toDF("key")
    lookup_df = lookup_df.withColumn("found", F.lit(True))
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup(df, lookup_df, "key", row_id="id")) < 1 / 5


def test_is_broadcastable_uses_session_broadcast_threshold(spark):
    session = session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    )
    assert is_broadcastable(session.range(1000))
    assert not is_broadcastable(session.range(1_000_000))


def test_lookup_skips_hot_key_scan_with_precomputed_counts(large_spark, tmp_path):
    df, results = skewed(large_spark), []
    lookup_df = save(df.groupBy("key").count(), str(tmp_path / "counts"))

    def build_plan():
        results.append(lookup(df, lookup_df, "key", row_id="id", counted_in="count"))

    assert count_input_rows(large_spark, build_plan) < NUM_ROWS / 4
    assert max_partition_fraction(results[0]) < 1 / 5


def test_salt_count_scales_with_key_frequency(spark):
    salt_count = joins._salt_count(
        F.col("id"), {0: 1 / 3, 1: 1 / 5000}, partitions=10_000
    )
    assert collect_sorted_rows(spark.range(3).select("id", salt_count)) == [
        (0, 16_384),
        (1, 8),
        (2, 1),
    ]


def test_positions_are_contiguous_across_partitions(large_spark):
    df = skewed(large_spark, hot_key=None)
    order_by = [F.desc_nulls_first("key"), "id"]
    expected = df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    assert collect_sorted_rows(with_position(df, *order_by)) == collect_sorted_rows(
        expected
    )


def test_each_list_is_numbered_from_one(large_spark):
    df = skewed(large_spark).withColumn(
        "list", F.when(F.col("n") < 2, "few").otherwise("many")
    )
    numbered, lengths = with_list_positions(df, "list", ["key", "id"])
    position = F.row_number().over(Window.partitionBy("list").orderBy("key", "id"))
    assert collect_sorted_rows(numbered) == collect_sorted_rows(
        df.withColumn("position", position)
    )
    assert lengths == dict(df.groupBy("list").count().collect())


def test_split_window_matches_native_window_and_distributes_hot_key(large_spark):
    df = skewed(large_spark)
    sparse_id = F.when(F.col("id") % 4001 == 0, F.col("id"))
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "id",
        F.zeroifnull(F.sum("n").over(preceding_window)),
        F.last(sparse_id, ignorenulls=True).over(preceding_window),
        F.lead("id").over(window),
    )
    actual = apply_split_window(
        sort_into_slices(df, "key", "id"),
        "key",
        total=sum_before(F.col("n")),
        last=last_before(sparse_id),
        following=first_after(F.col("id")),
    )
    assert collect_sorted_rows(
        actual, "id", "total", "last", "following"
    ) == collect_sorted_rows(expected)
    assert max_partition_fraction(actual.filter("key = 7")) < 0.8


def test_recomputation_is_deterministic_after_shuffle_output_loss(large_spark):
    lookup_df = large_spark.range(400).toDF("key").withColumn("found", F.lit(True))
    result = lookup(
        with_position(skewed(large_spark), "n", "id"), lookup_df, "key", row_id="id"
    )
    expected = sorted(result.collect())

    spark_env = large_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert sorted(result.collect()) == expected


def test_connected_components_of_chain_star_and_disjoint_pairs(spark):
    nodes = random.Random(1).sample(range(10_000), 700)
    groups = [
        nodes[:400],
        nodes[400:600],
        *(nodes[n : n + 2] for n in range(600, 700, 2)),
    ]
    edges = list(zip(groups[0], groups[0][1:]))
    edges += [(group[0], node) for group in groups[1:] for node in group]
    edges += [(b, a) for a, b in edges[:50]] + [(-1, -1), (-2, None)]

    labels = connected_components(make_df(spark, "a long, b long", edges))

    components = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(members) for _, members in components) == sorted(
        map(sorted, groups)
    )
    assert all(component in members for component, members in components)


@pytest.mark.parametrize("heavy_first", [True, False])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, heavy_first
):
    index = F.col("id") if heavy_first else 199_999 - F.col("id")
    value = (
        F.when(index < 3000, -1)
        .when(index < 5600, -2)
        .when(index < 7000, -3)
        .otherwise(index)
    )
    heavy_hitters = find_heavy_hitters(
        spark.range(200_000), value, share=0.01
    ).collect()
    assert {row.total for row in heavy_hitters} == {200_000}
    estimates = {row.value: row.estimate for row in heavy_hitters}
    assert estimates == pytest.approx({-1: 3000, -2: 2600}, abs=500)


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    key = F.col("id").cast("string")
    num_keys = 100_000
    bloom = save(build_filter(spark.range(num_keys), key), str(tmp_path / "bloom"))
    probed = probe_filter(spark.range(2 * num_keys), key, bloom, "maybe")

    positives = dict(
        probed.groupBy(F.col("id") < num_keys).agg(F.count_if("maybe")).collect()
    )
    assert positives[True] == num_keys and positives[False] < 0.003 * num_keys
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 3 * num_keys
    )


def test_numeric_key_column_matches_on_integer_value(spark):
    store_rows = [
        ("recA", 0, True, 7.0),
        ("recB", 1, True, 8.5),
        ("recC", 2, True, 2e10),
    ]
    schema = "record_id string, scan_pos long, in_view boolean, client_id double"
    store_df = make_df(spark, schema, store_rows)
    source_df = client_rows(make_df(spark, "src_clients", [(7,), (8,), (2 * 10**10,)]))
    matched = collect_sorted_rows(
        match_records(source_df, store_df, CLIENTS), "source_id", "record_id"
    )
    assert matched == [(7, "recA"), (8, None), (2 * 10**10, "recC")]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_latest_and_earliest_return_intact_rows_with_ties_and_nulls(large_spark, kind):
    rows = [(1, None, 1, 1), (1, -4, None, 2), (2, None, 3, None), (None, 1, 4, 4)]
    rows += [(3, 7, n, n) for n in range(500)]
    df = make_df(
        large_spark, "key long, version int, a long, b long", rows
    ).repartition(5)
    df = df.withColumn("b", F.col("b").cast(kind))
    for deduplicate, expected_for_key_1 in ((latest, rows[1]), (earliest, rows[0])):
        deduped = deduplicate(df, ["key"], ["version"], n=F.count("*"))
        *untied, tied = collect_sorted_rows(
            deduped.withColumn("b", F.col("b").cast("long"))
        )
        assert untied == [(*rows[3], 1), (*expected_for_key_1, 2), (*rows[2], 1)]
        assert tied[:4] in rows[4:] and tied[4] == 500
