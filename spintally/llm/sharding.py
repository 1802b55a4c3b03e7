"""Assign documents to shards with weighted rendezvous hashing.

Each key is scored against every shard and assigned to the highest-scoring one (Schindelhauer and
Schomaker, "Weighted distributed hash tables", 2005). A score depends only on the key, the shard
index and the shard weight. Adding a shard or increasing its weight therefore only moves rows into
that shard, setting its weight to 0 only moves rows out of it, and no other rows are reassigned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.llm.corpus import doc_id, text_bytes
from spintally.operators.numbering import add_row_index


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the zero-based shard index for a key, distributing keys in proportion to `weights`."""
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + 0.5) / 2**52
        return weight / -F.log(uniform)

    def argmax(scores: Column) -> Column:
        return F.array_position(scores, F.array_max(scores)) - 1

    scores = F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    return F.transform(F.array(scores), argmax)[0].cast("int")


def build_shard_manifest(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each row of `docs` a `shard` and a contiguous, zero-based `slot` within that shard.

    `size` is the UTF-8 byte length of the text plus one for a terminator, and `text_crc32` is its
    checksum. Null text is treated as empty. The shard key is `doc_id`, so rows with the same id
    (including null) land in the same shard, each in a separate slot.
    """
    sharded = docs.select(
        doc_id(),
        (F.length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    ).withColumn("shard", rendezvous_shard(F.col("doc_id"), weights))
    return add_row_index(sharded, "slot", within=["shard"])


def write_shards(docs: DataFrame, weights: Sequence[float], output_dir: str) -> None:
    """Write `docs` as Parquet to `<output_dir>/shard=<index>`; `output_dir` must not exist.

    Large shards are split across multiple write tasks. An existing `shard` column is overwritten.
    """
    sharded = docs.withColumn(
        "shard", rendezvous_shard(F.col("doc_id").cast("bigint"), weights)
    )
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
