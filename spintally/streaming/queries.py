"""One-off runs of the streaming jobs, each streaming a table from a data directory.

Each job writes under the shared folder and returns its output table once all files are processed.
"""

from pyspark.sql import DataFrame, SparkSession

from spintally.kpis.songs import cast_listening_time_to_bigint
from spintally.schemas import SONG_KPI_STORE
from spintally.sources.tables import read_table, read_tables, stream_table
from spintally.streaming import ingest, reporting, scheduled, sessions
from spintally.streaming.songs import (
    keep_exports_loaded,
    keep_song_totals,
    keep_top_songs,
)
from spintally.workspace import new_temp_path


def song_kpi_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song KPI table produced by running the chart job every 15 minutes."""
    listens = stream_table(spark, data_dir, "streams")
    songs = read_table(spark, data_dir, "songs")
    table = scheduled.keep_run_charts(listens, songs, new_temp_path(spark, "runs"))
    return cast_listening_time_to_bigint(table.read())


def stream_song_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per track and day."""
    listens = stream_table(spark, data_dir, "streams")
    table = keep_song_totals(listens, new_temp_path(spark, "song-totals"))
    return cast_listening_time_to_bigint(table.read())


def stream_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily top songs incrementally."""
    listens = stream_table(spark, data_dir, "streams")
    songs = read_table(spark, data_dir, "songs")
    return keep_top_songs(listens, songs, new_temp_path(spark, "top-songs")).read()


def stream_kpi_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each export as it arrives and return the resulting song KPI table."""
    exports = stream_table(spark, data_dir, "kpi_exports")
    initial_kpis = read_table(spark, data_dir, "song_kpi_store")
    table = keep_exports_loaded(
        exports, initial_kpis, new_temp_path(spark, "kpi-upserts")
    )
    return table.read().select(*SONG_KPI_STORE)


def stream_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily genre KPIs incrementally."""
    listens = stream_table(spark, data_dir, "streams")
    songs = read_table(spark, data_dir, "songs")
    return reporting.keep_genre_kpis(
        listens, songs, new_temp_path(spark, "genre-kpis")
    ).read()


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly KPIs incrementally."""
    listens = stream_table(spark, data_dir, "streams")
    songs, users = read_tables(spark, data_dir, "songs", "users")
    return reporting.keep_hourly_kpis(
        listens, songs, users, new_temp_path(spark, "hours")
    ).read()


def stream_sliding_genre_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens per genre in one-hour windows that slide every 15 minutes."""
    listens = stream_table(spark, data_dir, "streams")
    songs = read_table(spark, data_dir, "songs")
    return reporting.keep_sliding_genre_listens(
        listens, songs, new_temp_path(spark, "sliding")
    ).read()


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's listens incrementally."""
    listens = stream_table(spark, data_dir, "streams")
    return sessions.keep_sessions(listens, new_temp_path(spark, "sessions")).read()


def stream_dedup_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listens across all uploads."""
    listens = stream_table(spark, data_dir, "streams")
    return ingest.keep_distinct_listens(
        listens, new_temp_path(spark, "distinct")
    ).read()


def stream_late_listen_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late listens per hour."""
    listens = stream_table(spark, data_dir, "streams")
    return ingest.route_late_listens(listens, new_temp_path(spark, "routing")).read()


def stream_validated_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the `streams` landing files and report which were loaded or rejected."""
    files = stream_table(spark, data_dir, "landing_files")
    return (
        ingest.ingest_valid_files(files, new_temp_path(spark, "ingest"))
        .read()
        .drop("modified_at")
    )
