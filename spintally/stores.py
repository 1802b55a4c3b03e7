"""Schemas and partitioning of the tables written by multiple jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spintally.schemas import (
    GENRE_KPIS,
    HOURLY_KPIS,
    KPI_REJECTS,
    LISTENS,
    SONG_KPI_STORE,
    Schema,
)
from spintally.sinks.table import StoredTable, by_day_of, by_month


def song_kpi_table(
    spark: SparkSession, path: str, schema: Schema = SONG_KPI_STORE
) -> StoredTable:
    """Return the keyed song KPI table."""
    return StoredTable(
        spark, path, schema, by_day_of(F.col("report_date").try_cast("date"))
    )


def reject_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the quarantine table for exported KPI rows that cannot be loaded."""
    return StoredTable(spark, path, KPI_REJECTS, by_month("exported_at"))


def genre_kpi_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the genre KPI reporting table."""
    return StoredTable(spark, path, GENRE_KPIS, by_month("listen_date"))


def hourly_kpi_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the hourly KPI reporting table."""
    return StoredTable(spark, path, HOURLY_KPIS, by_month("listen_date"))


def landed_listen_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of typed listens with their source file and position, partitioned by day."""
    schema = {"path": "string", "record_no": "bigint", **LISTENS}
    return StoredTable(spark, path, schema, by_day_of("listen_time"))


# KPI table factories, keyed by the name of each table's copy in a data directory.
STORES = {
    "song_kpi_store": song_kpi_table,
    "genre_kpi_store": genre_kpi_table,
    "hourly_kpi_store": hourly_kpi_table,
}
