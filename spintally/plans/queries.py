"""Queries that run the batch jobs against a data directory.

Each job writes to its own temporary path in the shared workspace and returns the stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.plans import deliveries, late_listens, publishing, song_loads
from spintally.sources.tables import read_table, read_tables
from spintally.stores import song_kpi_table
from spintally.workspace import new_temp_path

BACKFILL_SINCE = "2024-03-31"


def song_kpi_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song KPI table after upserting the valid rows of the latest export."""
    exports, existing_kpis = read_tables(
        spark, data_dir, "kpi_exports", "song_kpi_store"
    )
    table = song_kpi_table(spark, new_temp_path(spark, "song-kpis")).overwrite(
        existing_kpis
    )
    return song_loads.load_latest_export(exports, table).read()


def song_kpi_atomic_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song KPI table after replacing rows by key from each fully valid export."""
    exports, existing_kpis = read_tables(
        spark, data_dir, "kpi_exports", "song_kpi_store"
    )
    table = song_kpi_table(
        spark, new_temp_path(spark, "song-kpis"), song_loads.REPLACED_SONG_KPI_SCHEMA
    )
    table.overwrite(existing_kpis.withColumn("loaded_from", F.lit(None)))
    return song_loads.replace_from_exports(exports, table).read()


def song_kpi_additive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song KPI table after adding all uploads to its totals."""
    listens, existing_kpis = read_tables(spark, data_dir, "streams", "song_kpi_store")
    table = song_kpi_table(
        spark, new_temp_path(spark, "song-kpis"), late_listens.ADDITIVE_SONG_KPI_SCHEMA
    )
    return late_listens.merge_new_uploads(
        listens, table.overwrite(existing_kpis)
    ).read()


def kpi_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the pending KPI rows that fail validation."""
    exports = read_table(spark, data_dir, "kpi_exports")
    return song_loads.quarantine_rejects(
        exports, new_temp_path(spark, "kpi-rejects")
    ).read()


def late_date_backfill(
    spark: SparkSession, data_dir: str, since: str = BACKFILL_SINCE
) -> DataFrame:
    """Build the daily song table as of `since`, then backfill dates affected by later arrivals."""
    listens = read_table(spark, data_dir, "streams")
    table = late_listens.daily_song_table(spark, new_temp_path(spark, "daily-songs"))
    return late_listens.backfill(listens, since, table).read()


def enriched_listens_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return listens enriched with song and user attributes."""
    inputs = read_tables(spark, data_dir, "streams", "songs", "users")
    return publishing.publish_enriched_listens(
        *inputs, new_temp_path(spark, "enriched")
    ).read()


def songs_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue as CSV and read it back."""
    songs = read_table(spark, data_dir, "songs")
    return publishing.publish_catalogue(songs, new_temp_path(spark, "catalogue"))


def dataset_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's datasets and report whether its KPI run can proceed."""
    files = read_table(spark, data_dir, "landing_files")
    return deliveries.validate_drops(files, new_temp_path(spark, "invalid-files")).drop(
        "reason"
    )


def landed_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily genre KPIs from the raw files of each valid delivery."""
    files = read_table(spark, data_dir, "landing_files")
    return deliveries.load_genre_kpis_by_drop(
        files, new_temp_path(spark, "drop-genres")
    ).read()


def landed_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly KPIs from the raw files of each valid delivery."""
    files = read_table(spark, data_dir, "landing_files")
    return deliveries.load_hourly_kpis_by_drop(
        files, new_temp_path(spark, "drop-hours")
    ).read()


def stream_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all landed stream files by column name into one typed table."""
    files = read_table(spark, data_dir, "landing_files")
    return deliveries.stack_stream_files(
        files, new_temp_path(spark, "landed-listens")
    ).read()


def stream_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the landed stream records that cannot be cast to the schema."""
    files = read_table(spark, data_dir, "landing_files")
    quarantine = deliveries.quarantine_stream_records(
        files, new_temp_path(spark, "quarantine")
    )
    return quarantine.read().drop("modified_at")
