"""Materialize intermediate results to shared storage so they survive executor loss.

Each application writes to its own subdirectory of `spark.checkpoint.dir`, named after its ID.
DataFrames read from that directory lazily, so it must exist until the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spintally.session import configured

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Unlike Spark's default codec, zstd also compresses unique IDs.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# Narrow rows of IDs expand to at least 10x their on-disk size in a task's sort or hash table.
_SMALL_TASK_SETTINGS = {
    "parquet.block.size": str(4 * 2**20),
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def generate_unique_name() -> str:
    """Return a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spintally-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/spintally-{app_id}/{prefix}-{generate_unique_name()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory as Parquet and read the result back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics
    for deciding whether to broadcast the result in downstream joins.
    """
    path = new_temp_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize `rows` and collect the aggregate `metrics` in the same pass."""
    observation = Observation()
    names = [f"figure{i}" for i in range(len(metrics))]
    exprs = (metric.alias(name) for metric, name in zip(metrics, names))
    return materialize(rows.observe(observation, *exprs)), [
        observation.get[name] for name in names
    ]


def use_compression_and_small_tasks(
    spark: SparkSession,
) -> AbstractContextManager[None]:
    """Temporarily use zstd compression and partitions small enough to avoid spills."""
    return configured(spark, COMPRESSION_SETTINGS | _SMALL_TASK_SETTINGS)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context; lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
