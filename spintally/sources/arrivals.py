"""Streaming sources for directories that continuously receive new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.files.folder import FILE_LISTING_SCHEMA, Listing, list_files
from spintally.files.hadoop import HadoopFileSystem
from spintally.functions.times import from_epoch_micros
from spintally.operators.joins import lookup_join
from spintally.schemas import LISTENS, UPLOADED_LISTENS, Schema, to_ddl
from spintally.sinks.problem_log import log_problems
from spintally.sources.csv_folder import (
    ANY_CSV,
    file_name_matches,
    is_nonempty_file,
    parse_csv_files,
)
from spintally.workspace import (
    materialize,
    materialize_with_metrics,
    generate_unique_name,
)

BATCH_BYTES = 512 * 2**30

# By default, Spark ignores files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

_INGESTED_FILES: Schema = {**FILE_LISTING_SCHEMA, "fault": "string"}


def stream_parquet_files(
    spark: SparkSession, folder: str, schema: Schema, *, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files under `folder` in micro-batches of about `batch_bytes`.

    Files are tracked by path, which is safe for tables because their writers never reuse a name.
    """
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes)
        .parquet(folder, recursiveFileLookup=True)
    )


def stream_uploads(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Ingest new CSV files from `inbox` and stream all ingested rows as `UPLOADED_LISTENS`.

    Files are identified by name, size and modification time, so senders can reuse a name and
    multiple jobs can share an inbox. The modification time becomes each listen's `arrived_at`.
    Columns are matched by name. A file with any error is rejected entirely and logged in
    `<folder>/refused`, without blocking other files.
    """
    fs = HadoopFileSystem(spark, folder)
    file_filter = file_name_matches(ANY_CSV) & is_nonempty_file()
    pending = list_files(spark, inbox, file_filter)
    if fs.names(f"{folder}/taken"):
        ingested_files = spark.read.schema(to_ddl(_INGESTED_FILES)).parquet(
            f"{folder}/taken/*/files"
        )
        pending = pending.narrowed(
            pending.files.join(ingested_files, list(FILE_LISTING_SCHEMA), "left_anti")
        )
    if pending.count:
        # A single rename commits the listens together with the manifest of ingested files.
        ingest_id = generate_unique_name()
        _ingest_new_files(pending, f"{folder}/drafts/{ingest_id}", f"{folder}/refused")
        fs.rename(f"{folder}/drafts/{ingest_id}", f"{folder}/taken/{ingest_id}")
    return stream_parquet_files(spark, f"{folder}/taken/*/listens", UPLOADED_LISTENS)


def _ingest_new_files(listing: Listing, staging_path: str, log_folder: str) -> None:
    parsed = parse_csv_files(listing, LISTENS, list(LISTENS)).withColumnRenamed(
        "file", "name"
    )
    records, (error_count,) = materialize_with_metrics(
        parsed.drop("position"), F.count("fault")
    )
    file_errors = records.groupBy("name").agg(F.min("fault").alias("fault"))
    manifest = materialize(listing.files.join(file_errors, "name", "left"))
    if error_count:
        log_problems(
            manifest.filter(F.col("fault").isNotNull()), log_folder, "file refused"
        )

    valid_files = manifest.filter(F.col("fault").isNull()).select(
        "name",
        F.xxhash64(*FILE_LISTING_SCHEMA).alias("upload_id"),
        from_epoch_micros(F.expr("modified_ns DIV 1000")).alias("arrived_at"),
    )
    lookup_join(records, valid_files, ["name"]).select(*UPLOADED_LISTENS).write.parquet(
        f"{staging_path}/listens"
    )
    manifest.write.parquet(f"{staging_path}/files")
