"""Corpus table access and document helpers shared by all operators.

Operators accept any DataFrame with `doc_id` and `text` and ignore other columns, regardless of
their names. Null text is treated as empty. A `doc_id` may be null or duplicated.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.llm import arrays
from spintally.sources.tables import table_path

# Processing text in slices of this size keeps temporary arrays in the CPU cache.
SLICE_BYTES = 2**19

NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    """Return `doc_id` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Return the document join key. It is never null, and only duplicate rows share it."""
    return F.struct(doc_id(), F.xxhash64(text_bytes()).alias("text_hash"))


def in_fold(fold: int) -> Column:
    """Check whether the `doc_id` string's CRC-32 modulo `NUM_FOLDS` is `fold`; false for null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(fold)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `target_bytes` each, without splitting any text."""
    return arrays.slice_by_size(
        np.diff(arrays.flatten_binary(texts)[1]) + 1, target_bytes
    )


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about `target_bytes` of `text` per batch, regardless of input batch sizes."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes // 16):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to `text_bytes` in an Arrow UDF, one batch slice at a time."""

    @F.arrow_udf(result_type)
    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return compute_batch(text_bytes())
