"""Run streaming queries over all currently available data.

Each job stores its tables and checkpoint under one folder, and they must be retained or deleted
together. The checkpoint tracks which files have been read. Spark replays the last batch after an
interruption, so every step must be idempotent: it either passes the batch ID, which a table
commits only once, or produces the same rows on replay.

No job uses a watermark, because listens must be counted no matter how late they arrive.
"""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spintally.files.hadoop import HadoopFileSystem
from spintally.schemas import Schema
from spintally.session import configured
from spintally.sources.arrivals import stream_parquet_files
from spintally.workspace import (
    use_compression_and_small_tasks,
    materialize,
    generate_unique_name,
)

BatchHandler = Callable[[DataFrame, int], object]

# State is never evicted, so store it on disk in RocksDB and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def process_new_rows(stream: DataFrame, folder: str, handler: BatchHandler) -> None:
    """Call `handler` on each micro-batch of rows added since the last run, blocking until done."""
    _await_and_stop(_build_stream_writer(stream, folder, handler).start())


def process_aggregate_updates(
    aggregates: DataFrame, folder: str, handler: BatchHandler
) -> None:
    """Run a streaming aggregation over new rows, passing each batch's updated groups to `handler`.

    The updates are materialized first, because every action would otherwise rerun the aggregation.
    """
    _process_updates(
        aggregates,
        folder,
        lambda batch_df, batch_id: handler(materialize(batch_df), batch_id),
    )


class RunningCounts:
    """Sums of `listens` by the other columns of `schema`, kept in Spark's state store.

    It serves a job that must join and count a batch before it can add it up, and needs to know
    both the batch's counts and their totals. Each batch's counts become a file of a stream of
    their own below `folder`, which is run as far as that file.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: Schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._files = HadoopFileSystem(spark, folder)

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Accumulate `counts` and return them with their running `total`. Idempotent per batch."""
        self._keep_first(
            counts.withColumn("batch", F.lit(batch_id).cast("bigint")),
            f"counts/{batch_id}",
        )
        stream_schema = {**self.schema, "batch": "bigint"}
        stream = stream_parquet_files(
            self.spark, f"{self.folder}/counts", stream_schema, batch_bytes=2**62
        )
        totals = stream.groupBy(
            [name for name in self.schema if name != "listens"]
        ).agg(
            F.max_by("listens", "batch").alias("listens"),
            F.sum("listens").alias("total"),
        )
        output_subdir = f"totals/{batch_id}"
        _process_updates(
            totals,
            self.folder,
            lambda updated_totals, _: self._keep_first(updated_totals, output_subdir),
        )
        return self.spark.read.schema(totals.schema).parquet(
            f"{self.folder}/{output_subdir}"
        )

    def keep(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Stage `df` with a `batch` column for `add_kept`. A replay keeps the original rows."""
        with_batch_id = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        with use_compression_and_small_tasks(df.sparkSession):
            self._keep_first(with_batch_id, f"rows/{batch_id}")
        return self.spark.read.schema(with_batch_id.schema).parquet(
            f"{self.folder}/rows/{batch_id}"
        )

    def add_kept(
        self,
        staged_df: DataFrame,
        batch_id: int,
        count_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
        summarize_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Accumulate staged rows without writing their counts or totals to Parquet.

        Use this instead of `add` when the counts have more rows than the input. `count_fn` derives
        counts from the staged rows and passes the named columns through. Returns `summarize_fn`
        applied to the updated totals, whose `values` column is 1 for new keys and 0 otherwise.
        """
        schema = dict(staged_df.dtypes)
        output_subdir = f"summaries/{batch_id}"
        stream = stream_parquet_files(
            self.spark, f"{self.folder}/rows", schema, batch_bytes=2**62
        )
        keys = [name for name in self.schema if name != "listens"]
        groups = count_fn(stream, ["batch"]).groupBy(keys)
        totals = groups.agg(
            F.min("batch").alias("since"), F.sum("listens").alias("listens")
        )

        def write_summary(updated_totals: DataFrame, _: int) -> None:
            is_new = F.col("since") == batch_id
            self._keep_first(
                summarize_fn(updated_totals.withColumn("values", is_new.cast("int"))),
                output_subdir,
            )

        with use_compression_and_small_tasks(self.spark):
            _process_updates(totals, self.folder, write_summary)
        return self.spark.read.parquet(f"{self.folder}/{output_subdir}")

    def _keep_first(self, df: DataFrame, subdir: str) -> None:
        staging_path = f"{self.folder}/drafts/{generate_unique_name()}"
        folder = f"{self.folder}/{subdir}"
        df.write.parquet(staging_path)
        if not self._files.exists(folder):
            self._files.rename(staging_path, folder)


def _process_updates(aggregates: DataFrame, folder: str, handler: BatchHandler) -> None:
    spark = aggregates.sparkSession
    # A streaming query copies the session configuration when it starts.
    with _QUERY_START_LOCK:
        settings = {
            name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
        }
        with configured(spark, settings):
            query = (
                _build_stream_writer(aggregates, folder, handler)
                .outputMode("update")
                .start()
            )
    _await_and_stop(query)


def _build_stream_writer(
    stream: DataFrame, folder: str, handler: BatchHandler
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(availableNow=True).foreachBatch(handler)


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
