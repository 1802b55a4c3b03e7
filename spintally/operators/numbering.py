"""Contiguous row indexing without collecting all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spintally.operators.skew import build_hot_key_predicate
from spintally.session import get_shuffle_partitions
from spintally.workspace import materialize

_BUCKETS_PER_TASK = 4


def add_row_index(
    df: DataFrame, index_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a contiguous, zero-based row index, in hash order, to each `within` group.

    To avoid sorting a whole group in one task, rows are hashed into buckets and each bucket is
    offset by the row count of the preceding ones. Heavily duplicated rows are salted so that they
    are also spread across buckets.
    """
    columns = df.columns
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    df = materialize(df.withColumn("_copy", F.monotonically_increasing_id()))
    is_hot = build_hot_key_predicate(df, columns)
    salt = [] if is_hot is None else [F.when(is_hot, F.col("_copy"))]
    row_hash = F.shiftrightunsigned(F.xxhash64(*columns, *salt), 1)
    df = df.withColumn("_order", row_hash).withColumn(
        "_lane", F.floor(row_hash * (num_buckets / 2.0**63))
    )

    bucket_keys = [*within, "_lane"]
    offset_window = Window.partitionBy(*within).orderBy("_lane")
    offset = (F.sum("count").over(offset_window) - F.col("count")).alias("_ahead")
    bucket_offsets = df.groupBy(bucket_keys).count().select(*bucket_keys, offset)
    local_index = (
        F.row_number().over(Window.partitionBy(bucket_keys).orderBy("_order", "_copy"))
        - 1
    )
    return df.join(bucket_offsets, bucket_keys).select(
        *columns, (F.col("_ahead") + local_index).alias(index_col)
    )
