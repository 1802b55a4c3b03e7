"""Tests that compare the generic operators with brute-force Python implementations."""

import statistics
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spintally.operators import cooccurrence, graphs, large_baskets
from spintally.operators.joins import join_on, lookup_join
from spintally.operators.merges import replace_by_key, update_by_key
from spintally.operators.neighbours import nearest_neighbours
from spintally.operators.ranking import weighted_median
from spintally.operators.skew import split_hot_keys
from spintally.session import configured
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose rows are split evenly between key 0, null keys and unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(3_000).withColumn("key", key)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_equals_a_plain_join(spark, skewed, how, match_nulls):
    labels = [(0, "a"), (0, "b"), (None, "c"), (4, "d"), (5, "e")]
    dimension_df = spark.createDataFrame(labels, "key int, label string")
    expected_df = join_on(skewed, dimension_df, ["key"], how, match_nulls=match_nulls)
    assert_rows_equal(
        lookup_join(skewed, dimension_df, ["key"], how, match_nulls=match_nulls),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_lookup_balances_partitions(spark, skewed):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("id"), F.max("count"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 3_000 / 4


def test_split_hot_keys_preserves_all_rows(spark, skewed):
    regular_df, hot_df = split_hot_keys(skewed, ["key"])
    assert (regular_df.count(), hot_df.count()) == (1_000, 2_000)
    regular_df, hot_df = split_hot_keys(spark.range(50), ["id"])
    assert (regular_df.count(), hot_df.count()) == (50, 0)


def test_replace_by_key_keeps_null_keys_and_inserts_duplicates(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, v string"
    )
    updates_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (None, "z")], target_df.schema
    )
    expected = [(1, "x"), (1, "y"), (2, "c"), (None, "d"), (None, "z")]
    assert_rows_equal(replace_by_key(target_df, updates_df, ["key"]), expected)


def test_update_by_key_sets_only_the_given_columns(spark):
    target_df = spark.createDataFrame(
        [(1, 5, "note"), (2, 6, None)], "key int, n int, note string"
    )
    updates_df = spark.createDataFrame([(1, None), (3, 8)], "key int, n int")
    expected = [(1, None, "note"), (2, 6, None), (3, 8, None)]
    assert_rows_equal(update_by_key(target_df, updates_df, ["key"]), expected)


def test_weighted_median_equals_median_of_repeated_values(spark):
    randint = Random(5).randint
    rows = [(randint(0, 39), randint(-9, 9) / 4, randint(1, 3)) for _ in range(150)]
    values_by_group = defaultdict(list)
    for group, value, weight in rows:
        values_by_group[group] += [value] * weight
    df = spark.createDataFrame(rows, "group int, value double, weight long")
    expected = [
        (group, statistics.median(values)) for group, values in values_by_group.items()
    ]
    assert_rows_equal(
        weighted_median(df, ["group"], "value", "weight", "median"), expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_page_rank_with_sharded_hubs_equals_the_power_method(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 4)
    weights = (
        np.random.default_rng(1).integers(0, 4, (20, 20))
        * (np.arange(20) % 3 > 0)[:, None]
    )
    edges = [(a, b, int(weights[a, b])) for a in range(20) for b in range(20)]
    out_weights = weights.sum(axis=1)
    transition_matrix = np.where(
        out_weights[:, None] > 0, weights / np.maximum(out_weights, 1)[:, None], 1 / 20
    )
    scores = np.full(20, 1 / 20)
    for _ in range(5):
        scores = 0.15 / 20 + 0.85 * scores @ transition_matrix
    expected = zip(
        range(20), weights.sum(axis=0).tolist(), out_weights.tolist(), scores.tolist()
    )
    edges_df = spark.createDataFrame(edges, "source int, target int, weight long")
    assert_rows_equal(graphs.page_rank(edges_df, iterations=5), expected)


def test_connected_components_merge_long_chains_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_BATCHES_PER_CONTRACTION", 1)
    nodes = Random(2).sample([f"n{i:02}" for i in range(40)], 40)
    chains = [nodes[:30], nodes[30:39], nodes[39:]]
    edges = [(a, b) for chain in chains for a, b in zip(chain, chain[1:] or chain)]
    edges_df = spark.createDataFrame(sorted(edges), "source string, target string")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        components_df = graphs.connected_components(edges_df)
    assert_rows_equal(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )


@pytest.mark.parametrize(("large_basket", "few_baskets"), [(0, 8), (8, 3)])
def test_top_cooccurring_items_are_exact_with_large_baskets(
    spark, monkeypatch, large_basket, few_baskets
):
    monkeypatch.setattr(cooccurrence, "LARGE_BASKET", large_basket)
    overrides = {
        "ASKING_BLOCK": 20,
        "RIVAL_BLOCK": 50,
        "_FIRST_RIVALS": 2,
        "FEW_BASKETS": few_baskets,
    }
    for name, size in overrides.items():
        monkeypatch.setattr(large_baskets, name, size)
    rng = Random(4)
    items = [f"i{i}" for i in range(90)]
    basket_sizes = [60, 50, 50, 30, 9, *rng.choices(range(1, 9), k=150)]
    basket_items = [
        (basket, item)
        for basket, size in enumerate(basket_sizes)
        for item in rng.sample(items[:70] if size > 8 else items, size)
    ]
    baskets_by_item = {
        item: {basket for basket, member in basket_items if member == item}
        for item in items
    }
    expected = []
    for item, baskets in baskets_by_item.items():
        candidates = sorted(
            (
                -len(baskets & other_baskets) / len(baskets | other_baskets),
                other_item,
                len(baskets & other_baskets),
            )
            for other_item, other_baskets in baskets_by_item.items()
            if other_item != item and len(baskets & other_baskets) >= 2
        )
        for rank, (neg_jaccard, other_item, shared_count) in enumerate(
            candidates[:3], start=1
        ):
            expected.append((item, rank, other_item, shared_count, -neg_jaccard))
    basket_items_df = spark.createDataFrame(
        basket_items + basket_items[:30], "basket int, item string"
    )
    assert_rows_equal(
        cooccurrence.find_top_cooccurring_items(basket_items_df, ["basket"], 3),
        expected,
    )


def test_items_in_same_large_baskets_avoid_pairwise_comparison(spark):
    """Comparing these 60,000 items pairwise would produce 3.6 billion pairs."""
    basket_items_df = (
        spark.range(180_000)
        .select(F.col("id") % 3, F.expr("id DIV 3"))
        .toDF("basket", "item")
    )
    actual_df = cooccurrence.find_top_cooccurring_items(basket_items_df, ["basket"], 2)
    expected = [(0, 3, 1.0, 59_999), (1, 3, 1.0, 59_999), (2, 3, 1.0, 2)]
    assert_rows_equal(
        actual_df.groupBy("partner", "shared", "similarity").count(), expected
    )


@pytest.mark.parametrize("count", [0, 1, 3, 40])
def test_nearest_neighbours_are_exact_for_small_inputs(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 3))
    rows = [(str(point_id), vector.tolist()) for point_id, vector in enumerate(vectors)]
    expected = []
    for point_id, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        for rank, neighbour_id in enumerate(np.argsort(distances)[1:6], start=1):
            expected.append(
                (str(point_id), rank, str(neighbour_id), float(distances[neighbour_id]))
            )
    points_df = spark.createDataFrame(rows, "id string, vector array<double>")
    assert_rows_equal(nearest_neighbours(points_df, 5), expected)


def test_duplicate_points_each_get_k_neighbours(spark):
    vector = F.array(F.least("id", F.lit(100)) / 100, F.lit(0.0))
    points_df = spark.range(300).select(
        F.col("id").cast("string"), vector.alias("vector")
    )
    actual = nearest_neighbours(points_df, 5, block_points=16).collect()
    assert (
        len(
            {(row.id, row.neighbour_id) for row in actual if row.id != row.neighbour_id}
        )
        == 1_500
    )
    assert all(row.distance == 0 for row in actual if int(row.id) >= 100)
