"""Streaming ingestion of listens: file loading, deduplication, validation and late-data routing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.files.folder import Listing, list_files
from spintally.functions.times import (
    SECONDS_PER_HOUR,
    listen_date,
    listen_hour,
    time_bucket_index,
    time_bucket_start,
)
from spintally.landing.records import parse_valid_listens
from spintally.landing.validation import STATUS_OK, build_file_report, get_invalid_files
from spintally.operators.filters import filter_not_null
from spintally.operators.merges import combine_by_aggregation
from spintally.plans.inputs import list_sources
from spintally.schemas import HOUR_KEY, LANDING_FILES, LISTENS, UPLOADED_LISTENS, Schema
from spintally.session import run_concurrently
from spintally.sinks.archive import validate_archive_path, move_files
from spintally.sinks.table import StoredTable, by_day, by_day_of, by_month
from spintally.sources.arrivals import stream_parquet_files, stream_uploads
from spintally.sources.csv_folder import ANY_CSV, file_name_matches, is_nonempty_file
from spintally.stores import landed_listen_table
from spintally.streaming.runner import process_aggregate_updates, process_new_rows
from spintally.workspace import cached, generate_unique_name

ALLOWED_LATENESS_HOURS = 24

_FILE_NAME_PATTERNS = {"csv": ANY_CSV, "parquet": r"\.parquet\z"}

_HOUR_COUNTS: Schema = {
    "listen_date": "date",
    "listen_hour": "int",
    "on_time_listens": "bigint",
    "late_listens": "bigint",
    "last_arrival": "timestamp_ntz",
}

_REJECTED_FILES: Schema = {
    **LANDING_FILES,
    "status": "string",
    "missing_columns": "string",
}

_PROCESSED_FILES: Schema = {
    "path": "string",
    "modified_at": "timestamp_ntz",
    "accepted": "boolean",
    "rows_loaded": "bigint",
    "first_listen": "timestamp_ntz",
    "last_listen": "timestamp_ntz",
}


def ingest_files(
    spark: SparkSession,
    inbox: str,
    folder: str,
    archive: str,
    file_format: str = "parquet",
) -> StoredTable:
    """Append listens from new files in `inbox` to a day-partitioned table, then archive the files.

    Spark's file source tracks files by path and ignores certain names, so each file is first
    claimed by moving it to a unique path under `<archive>.claimed` and is read from there. This
    allows any file name, including a reused one. Invalid CSV files are logged in
    `<folder>/uploads/refused` and archived without being loaded.
    """
    validate_archive_path(spark, inbox, archive)
    schema = {**UPLOADED_LISTENS, "listen_date": "date"}
    table = StoredTable(spark, f"{folder}/listens", schema, by_day("listen_date"))
    claimed_folder = f"{archive.rstrip('/')}.claimed"
    pattern = _FILE_NAME_PATTERNS[file_format]
    (pending,) = list_sources(
        spark, {"streams": inbox}, file_name_matches(pattern) & is_nonempty_file()
    ).values()
    claimed_name = F.concat(
        F.lit(f"{generate_unique_name()}/"), F.regexp_replace("name", "(^|/)", "$1+")
    )
    _move_listed_files(pending, claimed_folder, claimed_name)

    if file_format == "csv":
        stream = stream_uploads(spark, claimed_folder, f"{folder}/uploads")
    else:
        stream = stream_parquet_files(spark, f"{claimed_folder}/*", UPLOADED_LISTENS)
    process_new_rows(stream.select("*", listen_date()), folder, table.append)

    _move_listed_files(
        list_files(spark, claimed_folder),
        archive,
        F.regexp_replace("name", r"^[^/]*/|(?<=/)\+", ""),
    )
    return table


def _move_listed_files(
    listing: Listing, target_folder: str, target_name: Column
) -> None:
    if listing.count:
        moves = listing.files.select("name", target_name).toDF("source", "target")
        move_files(moves, listing.path, target_folder)


def keep_distinct_listens(listens: DataFrame, folder: str) -> StoredTable:
    """Deduplicate listens and append them to a table, no matter how late duplicates arrive.

    The state store tracks the first and last batch in which each listen appeared. Unlike
    `dropDuplicates`, an aggregation combines duplicates map-side, before the shuffle.
    """
    spark = listens.sparkSession
    table = StoredTable(spark, f"{folder}/listens", LISTENS, by_day_of("listen_time"))
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    timestamped = listens.withColumn("seen_at", F.current_timestamp())
    deduplicated = timestamped.groupBy(*LISTENS).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )
    process_aggregate_updates(deduplicated.filter("is_new"), folder, table.append)
    return table


def route_late_listens(listens: DataFrame, folder: str) -> StoredTable:
    """Count on-time and late listens per hour and return the table of counts.

    A listen is late if it arrives more than a day after its hour ends. Late rows are written in
    full to `<folder>/late` for backfill, and rows with a null `listen_time` to `<folder>/undated`.
    Lateness uses each row's `arrived_at`, not a watermark, so it is independent of batching.
    """
    spark = listens.sparkSession
    counts = StoredTable(
        spark, f"{folder}/hours", _HOUR_COUNTS, by_month("listen_date")
    )
    late_table = StoredTable(
        spark, f"{folder}/late", UPLOADED_LISTENS, by_month("arrived_at")
    )
    undated_table = StoredTable(
        spark, f"{folder}/undated", UPLOADED_LISTENS, by_month("arrived_at")
    )
    hour_index = time_bucket_index(F.col("listen_time"), SECONDS_PER_HOUR)
    is_late = F.col("arrived_at") > time_bucket_start(
        hour_index + 1 + ALLOWED_LATENESS_HOURS, SECONDS_PER_HOUR
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_listens = filter_not_null(batch_df, "listen_time").select(
            listen_date(),
            listen_hour(),
            (~is_late).cast("bigint").alias("on_time_listens"),
            is_late.cast("bigint").alias("late_listens"),
            F.col("arrived_at").alias("last_arrival"),
        )
        run_concurrently(
            spark,
            lambda: late_table.append(batch_df.filter(is_late), batch_id),
            lambda: undated_table.append(
                batch_df.filter(F.col("listen_time").isNull()), batch_id
            ),
            lambda: counts.merge(
                _aggregate_by_hour(flagged_listens),
                HOUR_KEY,
                combine_by_aggregation(_aggregate_by_hour),
                batch_id,
            ),
        )

    process_new_rows(listens, folder, process_batch)
    return counts


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HOUR_KEY).agg(
        F.sum("on_time_listens").alias("on_time_listens"),
        F.sum("late_listens").alias("late_listens"),
        F.max("last_arrival").alias("last_arrival"),
    )


def ingest_valid_files(files: DataFrame, folder: str) -> StoredTable:
    """Load fully valid `streams` landing files by column name and quarantine the rest.

    Records are written to `<folder>/listens`. Rejected files are written in full, with their
    status, to `<folder>/refused`. Returns a table with one row per processed file.
    """
    spark = files.sparkSession
    listens = landed_listen_table(spark, f"{folder}/listens")
    quarantine_table = StoredTable(
        spark, f"{folder}/refused", _REJECTED_FILES, by_month("modified_at")
    )
    audit_table = StoredTable(
        spark, f"{folder}/files", _PROCESSED_FILES, by_month("modified_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_file_report(batch_df, {"streams": LISTENS})) as report:
            invalid_files = get_invalid_files(report).select(
                "path", "status", "missing_columns"
            )
            with cached(
                parse_valid_listens(batch_df).join(invalid_files, "path", "left_anti")
            ) as valid_listens:
                run_concurrently(
                    spark,
                    lambda: quarantine_table.append(
                        batch_df.join(invalid_files, "path"), batch_id
                    ),
                    lambda: listens.append(valid_listens, batch_id),
                )
                audit_table.append(_summarize_files(report, valid_listens), batch_id)

    process_new_rows(files.filter(F.col("dataset") == "streams"), folder, process_batch)
    return audit_table


def _summarize_files(report: DataFrame, valid_listens: DataFrame) -> DataFrame:
    file_stats = valid_listens.groupBy("path").agg(
        F.count("*").alias("rows_loaded"),
        F.min("listen_time").alias("first_listen"),
        F.max("listen_time").alias("last_listen"),
    )
    summaries = report.join(file_stats, "path", "left").fillna({"rows_loaded": 0})
    return summaries.withColumn("accepted", F.col("status") == STATUS_OK)
