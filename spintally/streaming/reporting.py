"""Streaming jobs that update the genre and hourly reports to match a full recomputation.

Top-ranked values and exact distinct counts are not additive, but their underlying counts are. The
state store adds each batch's counts to running totals. These identify new users and tracks and,
because counts only increase, the candidates that could replace a stored top value. Each batch
therefore rewrites only small aggregate tables and reads state only for its own keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.dimensions import get_track_genres
from spintally.functions.times import time_bucket_index, time_bucket_start
from spintally.kpis import genres, hours
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import lookup_join
from spintally.operators.merges import add_by_key, combine_by_aggregation
from spintally.schemas import GENRE_KEY, Schema
from spintally.sinks.table import StoredTable, by_month
from spintally.stores import genre_kpi_table, hourly_kpi_table
from spintally.streaming.runner import RunningCounts, process_new_rows

WINDOW_SECONDS = 60 * 60
SLIDE_SECONDS = 15 * 60

_WINDOW_KEY = ("window_start", "track_genre", "window_end")

_GENRE_WINDOWS: Schema = {
    "window_start": "timestamp_ntz",
    "track_genre": "string",
    "window_end": "timestamp_ntz",
    "listens": "bigint",
}


def keep_genre_kpis(listens: DataFrame, songs: DataFrame, folder: str) -> StoredTable:
    """Maintain daily genre KPIs over all listens, joining each batch to `songs` on arrival."""
    spark = listens.sparkSession
    running_counts = RunningCounts(
        spark, f"{folder}/tracks", genres.TRACK_COUNTS_SCHEMA
    )
    sums_table = StoredTable(
        spark, f"{folder}/sums", genres.GENRE_SUMS_SCHEMA, by_month("listen_date")
    )
    table = genre_kpi_table(spark, f"{folder}/genre_kpis")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = running_counts.add(
            genres.count_daily_track_listens(batch_df), batch_id
        )
        batch_sums = genres.compute_genre_sums(counts, songs, total="total")
        sums_table.merge(
            batch_sums,
            GENRE_KEY,
            combine_by_aggregation(genres.fold_genre_sums),
            batch_id,
        )
        affected_months = sums_table.partitions_of(counts)
        table.replace(
            genres.compute_genre_kpis_from_sums(sums_table.read(affected_months)),
            affected_months,
            batch_id,
        )

    process_new_rows(listens, folder, process_batch)
    return table


def keep_hourly_kpis(
    listens: DataFrame, songs: DataFrame, users: DataFrame, folder: str
) -> StoredTable:
    """Maintain hourly KPIs over all listens, joining each batch to its dimensions on arrival."""
    spark = listens.sparkSession
    running_counts = RunningCounts(
        spark, f"{folder}/tallies", hours.HOURLY_COUNTS_SCHEMA
    )
    sums_table = StoredTable(
        spark, f"{folder}/sums", hours.HOURLY_SUMS_SCHEMA, by_month(hours.hour_start())
    )
    table = hourly_kpi_table(spark, f"{folder}/hourly_kpis")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_listens = running_counts.keep(
            hours.cluster_listens_by_track(batch_df, songs, users), batch_id
        )
        hourly_summary = running_counts.add_kept(
            enriched_listens, batch_id, hours.single_tallies, hours.hour_sums
        )
        batch_sums = hours.compute_batch_sums(enriched_listens, hourly_summary)
        sums_table.merge(
            batch_sums, ["hour"], combine_by_aggregation(hours.fold_hour_sums), batch_id
        )
        affected_months = sums_table.partitions_of(hourly_summary)
        table.replace(
            hours.compute_hourly_kpis_from_sums(sums_table.read(affected_months)),
            affected_months,
            batch_id,
        )

    process_new_rows(listens, folder, process_batch)
    return table


def keep_sliding_genre_listens(
    listens: DataFrame, songs: DataFrame, folder: str
) -> StoredTable:
    """Maintain listen counts per genre in one-hour windows that slide every 15 minutes."""
    path = f"{folder}/windows"
    table = StoredTable(
        listens.sparkSession, path, _GENRE_WINDOWS, by_month("window_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            _count_genre_windows(batch_df, songs), _WINDOW_KEY, add_by_key, batch_id
        )

    process_new_rows(listens, folder, process_batch)
    return table


def _count_genre_windows(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Pre-aggregate listens by 15-minute bucket, then expand only the counts into four windows."""
    bucketed_listens = filter_not_null(listens, "track_id", "listen_time").select(
        "track_id",
        time_bucket_index(F.col("listen_time"), SLIDE_SECONDS).alias("quarter"),
    )
    genre_buckets = lookup_join(
        bucketed_listens, get_track_genres(songs), ["track_id"]
    ).groupBy("track_genre", "quarter")
    bucket_start = time_bucket_start(F.col("quarter"), SLIDE_SECONDS)
    window = F.window(
        bucket_start, f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    return (
        genre_buckets.count()
        .groupBy(window, "track_genre")
        .agg(F.sum("count").alias("listens"))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select(*_GENRE_WINDOWS)
    )
