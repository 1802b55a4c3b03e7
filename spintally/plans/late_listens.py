"""Apply late-arriving listens by incremental merge or backfill, without losing earlier counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.functions.times import timestamp_literal
from spintally.kpis.songs import (
    group_by_track_and_day,
    clock_seconds,
    listen_count,
    report_date,
    with_time_metrics,
)
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import lookup_join
from spintally.schemas import SONG_KEY, SONG_KPI_STORE, Schema, select_fields
from spintally.sinks.table import StoredTable, by_day, by_month

ADDITIVE_SONG_KPI_SCHEMA: Schema = {
    **select_fields(SONG_KPI_STORE, *SONG_KEY, "total_listens", "total_listening_time"),
    "avg_listening_time_per_user": "double",
    "editor_note": "string",
}

_MERGED_UPLOAD_SCHEMA: Schema = {
    "upload_id": "bigint",
    "arrived_at": "timestamp_ntz",
    "batch": "bigint",
}

_DAILY_SONG_SCHEMA: Schema = {
    "track_id": "string",
    "report_date": "date",
    "total_listens": "bigint",
    "unique_users": "bigint",
    "listens_added": "bigint",
    "rewritten": "boolean",
}


def merge_new_uploads(listens: DataFrame, table: StoredTable) -> StoredTable:
    """Add listens from unprocessed uploads to the totals in a song KPI table, exactly once.

    Each upload must be passed in full. Its ID is recorded under the next batch number and counts
    as merged only once that batch commits, so an interrupted run cannot lose or double-count it.
    Distinct counts are not additive, so any `unique_users` column is left unchanged.
    """
    ledger_path = f"{table.path}/uploads"
    ledger = StoredTable(
        table.spark, ledger_path, _MERGED_UPLOAD_SCHEMA, by_month("arrived_at")
    )
    batch_id = table.last_batch + 1
    merged_uploads = ledger.read().filter(F.col("batch") < batch_id)
    new_listens = lookup_join(
        listens, merged_uploads.select("upload_id"), ["upload_id"], "left_anti"
    )
    new_uploads = new_listens.groupBy("upload_id").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    ledger.overwrite(
        merged_uploads.unionByName(new_uploads.withColumn("batch", F.lit(batch_id)))
    )

    new_totals = group_by_track_and_day(
        filter_not_null(new_listens, "listen_time")
    ).agg(listen_count(), clock_seconds())
    additions = with_time_metrics(new_totals).select(
        "track_id",
        F.col("report_date").cast("string"),
        F.col("total_listens").alias("added_listens"),
        F.col("total_listening_time").cast("decimal(38,10)").alias("added_time"),
    )
    return table.merge(additions, SONG_KEY, _add_to_totals, batch_id)


def _add_to_totals(
    stored: DataFrame, additions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    total_listens = F.coalesce("total_listens", F.lit(0)) + F.col("added_listens")
    total_time = _add_decimals(
        F.coalesce("total_listening_time", F.lit(0)), F.col("added_time")
    )
    metrics = {
        "total_listens": total_listens,
        "total_listening_time": total_time,
        "avg_listening_time_per_user": F.try_divide(
            total_time.cast("double"), total_listens
        ),
    }
    has_additions = F.col("added_listens").isNotNull()
    return stored.join(additions, list(keys), "full_outer").withColumns(
        {
            name: F.when(
                has_additions, value.cast(stored.schema[name].dataType)
            ).otherwise(F.col(name))
            for name, value in metrics.items()
        }
    )


def _add_decimals(left: Column, right: Column) -> Column:
    """In a plain sum of two decimal(38,10), Spark gives up a decimal place for a carry."""
    exact_sum = left.try_cast("decimal(37,10)") + right.try_cast("decimal(37,10)")
    return F.coalesce(exact_sum, (left + right).cast("decimal(38,10)"))


def daily_song_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the `backfill` target table of listens and exact listener counts per track and day."""
    return StoredTable(spark, path, _DAILY_SONG_SCHEMA, by_day("report_date"))


def backfill(listens: DataFrame, since: str, table: StoredTable) -> StoredTable:
    """Fully recompute the date partitions that received listens at or after `since`.

    Other partitions are neither read nor written. An empty table is first populated from the
    listens that arrived before `since`.
    """
    if table.is_empty:
        table.overwrite(
            _aggregate_daily_songs(
                listens.filter(~_arrived_since(since)), since, rewritten=False
            )
        )
    new_listens = filter_not_null(listens, "track_id", "listen_time").filter(
        _arrived_since(since)
    )
    affected_dates = table.partitions_of(new_listens.select(report_date()))
    if not affected_dates:
        return table
    # Only this simple range predicate is pushed down to the scan, where it skips older files.
    recent_listens = listens.filter(
        F.col("listen_time") >= timestamp_literal(min(affected_dates))
    )
    affected_listens = recent_listens.filter(
        report_date().isin([date.fromisoformat(day) for day in affected_dates])
    )
    return table.replace(
        _aggregate_daily_songs(affected_listens, since, rewritten=True), affected_dates
    )


def _aggregate_daily_songs(
    listens: DataFrame, since: str, *, rewritten: bool
) -> DataFrame:
    return group_by_track_and_day(filter_not_null(listens, "listen_time")).agg(
        listen_count(),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if(_arrived_since(since)).alias("listens_added"),
        F.lit(rewritten).alias("rewritten"),
    )


def _arrived_since(since: str) -> Column:
    return F.col("arrived_at") >= timestamp_literal(since)
