"""Blocked joins: small records with the same target block are shuffled as one binary message.

When an operator emits a hundred records per input row, Spark's per-row overhead would exceed the
cost of processing them. Records are therefore grouped by `block` ID, as in the blocked joins of
alternating least squares (ALS), and exposed to tasks as NumPy structured arrays.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spintally.llm import arrays

MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "kind": pa.string(),
        "count": pa.int64(),
        "records": pa.binary(),
    }
)


def make_records(dtype: np.dtype, **fields: np.ndarray | float) -> np.ndarray:
    """Build a structured array from `fields`, taking its length from the first field."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_messages(
    kind: str, records: np.ndarray, block_ids: np.ndarray | int
) -> pa.Table:
    """Serialize `records` into one message row per target block."""
    if np.ndim(block_ids):
        order = np.argsort(block_ids, kind="stable")
        records = records.take(order)
        offsets = arrays.run_offsets(block_ids[order])
        block_ids = block_ids[order[offsets[:-1]]]
    else:
        block_ids = [block_ids]
        offsets = np.array([0, len(records)])
    payload = arrays.to_binary_array(records, offsets)
    return pa.table(
        [block_ids, [kind] * len(block_ids), np.diff(offsets), payload],
        schema=MESSAGE_SCHEMA,
    )


def unpack_messages(messages: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records of the given kind from a block's messages."""
    data, _ = arrays.flatten_binary(
        messages["records"].filter(pc.equal(messages["kind"], kind))
    )
    return data.view(dtype)


def filter_by_kind(messages_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages_df.where(F.col("kind").isin(*kinds))


def count_records(messages_df: DataFrame, kind: str) -> int:
    """Count the records across all messages of the given kind."""
    return filter_by_kind(messages_df, kind).agg(F.sum("count")).first()[0] or 0


def cogroup_blocks(
    func: Callable[[int, pa.Table], Iterable[pa.Table]],
    *dfs: DataFrame,
    schema: pa.Schema = MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup the DataFrames by `block` and apply `func` to each block's ID and rows."""

    def process_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return pa.concat_tables([schema.empty_table(), *func(key[0].as_py(), rows)])

    grouped = reduce(DataFrame.unionByName, dfs).groupBy("block")
    return grouped.applyInArrow(process_block, from_arrow_schema(schema))


def map_batches(
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.Table]],
    df: DataFrame,
    schema: pa.Schema = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply `func` to the Arrow record batches of each partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in func(batches):
            yield from table.to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))
