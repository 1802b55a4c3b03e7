"""Utilities for handling data skew caused by hot keys or too few input splits."""

import math
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.session import estimate_size_bytes, get_shuffle_partitions

# A key is hot when it reaches both this fraction of an average task's rows and this row count.
HOT_TASK_SHARE = 0.5
LEAST_HOT_ROWS = 1_000

# Keep sketch error under a fifth of the threshold, and sketch size within Spark's 1M-key limit.
_TRACKED_PER_HOT_KEY = 20
_MAX_HOT_KEYS = 50_000
_MERGE_BUCKETS = 64

# Below this size per core, a scan has too few row groups to keep all cores busy.
_BYTES_PER_CORE = 32 * 2**20


class HotKeyDetector:
    """Lazily detect the hot values of several keys in a single pass over a DataFrame.

    Hashed values are counted in one heavy-hitter sketch per key, so only sketches are shuffled.
    Only the top hashes are collected; `HOT_TASK_SHARE` limits these to two per task.
    """

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self.rows, self.keys = df, list(map(tuple, keys))

    def test(self, key: Sequence[str]) -> Column | None:
        """Return a predicate matching hot values of the `key` columns, or None if there are none."""
        hot_hashes = self._hashes[tuple(key)]
        return self._hash(key).isin(hot_hashes) if hot_hashes else None

    def _hash(self, key: Sequence[str]) -> Column:
        return F.xxhash64(
            *(F.col(name).try_cast(self.rows.schema[name].dataType) for name in key)
        )

    @cached_property
    def _hashes(self) -> dict[tuple[str, ...], list[int]]:
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        max_hot_keys = min(math.ceil(num_partitions / HOT_TASK_SHARE), _MAX_HOT_KEYS)
        sketch_size = F.lit(max_hot_keys * _TRACKED_PER_HOT_KEY)
        sketch_cols = [f"key{n}" for n in range(len(self.keys))]

        def build_sketch_aggs(step: str, columns: Iterable[Column]) -> list[Column]:
            return [
                F.call_function(f"approx_top_k_{step}", column, sketch_size)
                for column in columns
            ]

        # Merge the per-task sketches in two stages so that no single task receives all of them.
        by_bucket = self.rows.withColumn(
            "_relay", F.spark_partition_id() % _MERGE_BUCKETS
        ).groupBy("_relay")
        partial_sketches = by_bucket.agg(
            F.count("*"), *build_sketch_aggs("accumulate", map(self._hash, self.keys))
        )
        merged_sketches = build_sketch_aggs("combine", map(F.col, sketch_cols))
        estimates = (
            F.call_function("approx_top_k_estimate", sketch, F.lit(max_hot_keys))
            for sketch in merged_sketches
        )
        summary_df = (
            partial_sketches.toDF("relay", "rows", *sketch_cols)
            .groupBy(F.lit(True))
            .agg(F.sum("rows"), *estimates)
        )
        _, total_rows, *top_counts = summary_df.first() or (
            None,
            0,
            *([] for _ in sketch_cols),
        )
        threshold = max(HOT_TASK_SHARE * total_rows / num_partitions, LEAST_HOT_ROWS)
        hot_hashes = (
            [value for value, count in counts if count >= threshold]
            for counts in top_counts
        )
        return dict(zip(self.keys, hot_hashes))


def build_hot_key_predicate(
    source: DataFrame | HotKeyDetector, keys: Sequence[str]
) -> Column | None:
    """Return `HotKeyDetector.test(keys)`, reusing the given detector or scanning the DataFrame."""
    return (
        source if isinstance(source, HotKeyDetector) else HotKeyDetector(source, keys)
    ).test(keys)


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys and rows with hot keys.

    If there are no hot keys, the second DataFrame is `limit(0)`, so Spark prunes downstream work.
    """
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return df, df.limit(0)
    return df.filter(~is_hot), df.filter(is_hot)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` across all cores ahead of expensive per-row work, but only if it is small."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * _BYTES_PER_CORE
    return df.repartition(num_cores, key) if is_small else df
