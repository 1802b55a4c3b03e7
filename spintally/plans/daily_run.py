"""The daily job: validate the files, load the genre and hourly tables and archive the listens.

Invalid input raises `InvalidInput` before anything is written or moved. A failed load leaves
its table unchanged, and every job in this module is safe to rerun.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.files.folder import Listing
from spintally.kpis.genres import genre_kpis
from spintally.kpis.hours import hourly_kpis
from spintally.operators.merges import replace_by_key
from spintally.plans.inputs import (
    STRICT,
    InputFolders,
    Reading,
    list_sources,
    read_sources,
)
from spintally.schemas import GENRE_KEY, HOUR_KEY
from spintally.session import run_concurrently
from spintally.sinks.archive import Archive
from spintally.sinks.table import StoredTable
from spintally.sources.csv_folder import PLAIN_CSV, file_name_matches
from spintally.workspace import use_compression_and_small_tasks, materialize

logger = logging.getLogger(__name__)

# Columns used by each load. Other required columns must exist, but their values are not validated.
_GENRE_INPUT = {
    "streams": ("track_id", "listen_time"),
    "songs": ("track_id", "track_genre", "duration_ms"),
    "users": (),
}
_HOURLY_INPUT = {
    "streams": ("user_id", "track_id", "listen_time"),
    "songs": ("track_id", "artists"),
    "users": ("user_id", "user_age"),
}
_DAILY_INPUT = _HOURLY_INPUT | {"songs": (*_GENRE_INPUT["songs"], "artists")}


def load_genre_kpis(
    spark: SparkSession,
    folders: InputFolders,
    table: StoredTable,
    reading: Reading = STRICT,
) -> DataFrame:
    """Upsert genre KPIs by day and genre, and return a change summary per date."""
    listens, songs, _ = read_sources(_list(spark, folders), _GENRE_INPUT, reading)
    return _load_genres(listens, songs, table)


def load_hourly_kpis(
    spark: SparkSession,
    folders: InputFolders,
    table: StoredTable,
    reading: Reading = STRICT,
) -> DataFrame:
    """Upsert hourly KPIs by day and hour, and return a change summary per date."""
    return _load_hours(
        *read_sources(_list(spark, folders), _HOURLY_INPUT, reading), table
    )


def run_daily_kpis(
    spark: SparkSession,
    folders: InputFolders,
    genre_table: StoredTable,
    hourly_table: StoredTable,
    archive: str,
    reading: Reading = STRICT,
) -> DataFrame | None:
    """Load both tables from the same input files, then archive the stream files.

    Returns a change summary per table and date, or None if there are no stream files to process.
    """
    stream_archive = Archive(spark, folders.streams, archive)
    stream_archive.resume()
    listings = _list(spark, folders)
    if not listings["streams"].count:
        logger.info("run skipped: no files in %s", folders.streams)
        return None
    listens, songs, users = read_sources(listings, _DAILY_INPUT, reading)
    with use_compression_and_small_tasks(spark):
        genre_changes, hourly_changes = run_concurrently(
            spark,
            lambda: _load_genres(listens, songs, genre_table),
            lambda: _load_hours(listens, songs, users, hourly_table),
        )
    stream_archive.store(listings["streams"].files)
    return _add_table_name(genre_changes, "genre_kpi_store").unionByName(
        _add_table_name(hourly_changes, "hourly_kpi_store")
    )


def replace_rows(
    table: StoredTable, updates: DataFrame, keys: Sequence[str], metric_col: str
) -> DataFrame:
    """Atomically upsert `updates` into the table, replacing rows with matching keys.

    Returns `rows_deleted`, `rows_inserted` and `rows_after` per `listen_date`, along with
    `figure_sum`, a control total of `metric_col` after the load.
    """
    states = {"before": table.read()}
    try:
        states["inserted"] = materialize(updates)
        states["after"] = table.merge(states["inserted"], keys, replace_by_key).read()
    except Exception as error:
        logger.error("load failed; %s is unchanged: %s", table.path, error)
        raise

    tagged_dfs = (df.withColumn("state", F.lit(state)) for state, df in states.items())
    is_before, is_inserted, is_after = (F.col("state") == state for state in states)
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("listen_date")
        .agg(
            (
                F.count_if(is_before) + F.count_if(is_inserted) - F.count_if(is_after)
            ).alias("rows_deleted"),
            F.count_if(is_inserted).alias("rows_inserted"),
            F.count_if(is_after).alias("rows_after"),
            F.coalesce(F.sum(F.when(is_after, F.col(metric_col))), F.lit(0)).alias(
                "figure_sum"
            ),
        )
    )


def _list(spark: SparkSession, folders: InputFolders) -> dict[str, Listing]:
    return list_sources(spark, folders._asdict(), file_name_matches(PLAIN_CSV))


def _load_genres(listens: DataFrame, songs: DataFrame, table: StoredTable) -> DataFrame:
    return replace_rows(table, genre_kpis(listens, songs), GENRE_KEY, "listen_count")


def _load_hours(
    listens: DataFrame, songs: DataFrame, users: DataFrame, table: StoredTable
) -> DataFrame:
    return replace_rows(
        table, hourly_kpis(listens, songs, users), HOUR_KEY, "unique_listeners"
    )


def _add_table_name(changes: DataFrame, table_name: str) -> DataFrame:
    return changes.select(F.lit(table_name).alias("table_name"), "*")
