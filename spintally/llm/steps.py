"""Helpers for materializing intermediate results and taking bounded samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.session import configured
from spintally.workspace import materialize

_SPARK_CONF = {
    # Shuffle files are never read again once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each text batch are held in memory during transfer to the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Sampling twice the limit plus this margin keeps the probability of too few rows below 1e-40.
_OVERSAMPLE_MARGIN = 200


def store(df: DataFrame) -> DataFrame:
    """Call `materialize` with settings that reduce executor disk and memory usage."""
    with configured(df.sparkSession, _SPARK_CONF):
        return materialize(df)


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the smallest hash of `key`, which must be unique.

    A plain limit would send `limit` rows from every partition to a single task. Filtering on a
    hash threshold first reduces that to about twice `limit` rows in total.
    """
    df, key_hash = store(df), F.xxhash64(key)
    fraction = (2 * limit + _OVERSAMPLE_MARGIN) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)
    )
