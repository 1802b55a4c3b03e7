"""Job entry points for schedulers.

Each public function becomes a subcommand, and each parameter except `spark` becomes an option. A
`reading` parameter expands to one flag per `ReadOptions` field.
"""

from pyspark.sql import DataFrame, SparkSession

from spintally.plans import (
    daily_run,
    deliveries,
    late_listens,
    publishing,
    song_loads,
    song_run,
)
from spintally.plans.inputs import InputFolders, Reading
from spintally.registry import STREAMS, named_queries
from spintally.sinks.csv_export import export_csv
from spintally.sinks.table import read_stored_table
from spintally.sources.arrivals import stream_uploads
from spintally.sources.export_files import read_latest_export
from spintally.sources.landing_folder import read_landing_folder
from spintally.sources.tables import read_table, read_tables, stream_table
from spintally.stores import STORES, genre_kpi_table, hourly_kpi_table, song_kpi_table
from spintally.streaming import ingest
from spintally.workspace import materialize


def import_table(spark: SparkSession, store: str, data: str, table: str) -> None:
    """Initialize a KPI table from a Parquet snapshot in a data folder."""
    STORES[store](spark, table).overwrite(read_table(spark, data, store))


def export_top_songs(
    spark: SparkSession, streams: str, songs: str, export: str, reading: Reading
) -> None:
    """Write each day's top songs from the stream and song CSV folders to a CSV folder."""
    song_run.export_top_songs(spark, streams, songs, export, reading)


def load_song_kpis(spark: SparkSession, exports: str, table: str) -> None:
    """Upsert the most recently modified export in a CSV folder into the keyed song table."""
    song_loads.upsert_export(
        read_latest_export(spark, exports), song_kpi_table(spark, table)
    )


def run_song_kpis(
    spark: SparkSession,
    streams: str,
    songs: str,
    users: str,
    export: str,
    table: str,
    archive: str,
    reading: Reading,
) -> None:
    """Validate the sources, export the top songs, upsert them and archive the stream files."""
    folders = InputFolders(streams, songs, users)
    song_run.run_song_kpis(
        spark, folders, export, song_kpi_table(spark, table), archive, reading
    )


def load_genre_kpis(
    spark: SparkSession,
    streams: str,
    songs: str,
    users: str,
    table: str,
    reading: Reading,
) -> None:
    """Validate the CSV folders and replace their daily genre KPIs in the genre table."""
    folders = InputFolders(streams, songs, users)
    daily_run.load_genre_kpis(spark, folders, genre_kpi_table(spark, table), reading)


def load_hourly_kpis(
    spark: SparkSession,
    streams: str,
    songs: str,
    users: str,
    table: str,
    reading: Reading,
) -> None:
    """Validate the CSV folders and replace their hourly KPIs in the hourly table."""
    folders = InputFolders(streams, songs, users)
    daily_run.load_hourly_kpis(spark, folders, hourly_kpi_table(spark, table), reading)


def run_daily_kpis(
    spark: SparkSession,
    streams: str,
    songs: str,
    users: str,
    genre_table: str,
    hourly_table: str,
    archive: str,
    reading: Reading,
) -> None:
    """Validate, load the genre and hourly tables, archive the stream files and show the changes."""
    tables = genre_kpi_table(spark, genre_table), hourly_kpi_table(spark, hourly_table)
    folders = InputFolders(streams, songs, users)
    changes = daily_run.run_daily_kpis(spark, folders, *tables, archive, reading)
    if changes is not None:
        changed_dates = changes.filter("rows_inserted > 0").orderBy(
            "table_name", "listen_date"
        )
        changed_dates.show(changed_dates.count())


def register_drops(spark: SparkSession, landing: str, data: str) -> None:
    """Register new files from a landing folder in a data folder's `landing_files` table."""
    deliveries.register_new_files(spark, landing, data)


def load_drops(
    spark: SparkSession, landing: str, genre_table: str, hourly_table: str
) -> None:
    """Load genre and hourly KPIs for each valid file drop in a landing folder; log invalid ones."""
    files = materialize(read_landing_folder(spark, landing))
    deliveries.load_genre_kpis_by_drop(files, genre_table)
    deliveries.load_hourly_kpis_by_drop(files, hourly_table)


def archive_drops(spark: SparkSession, landing: str) -> None:
    """Archive the stream files of each drop in a landing folder that has all three sources."""
    deliveries.archive_landing_folder(spark, landing)


def replace_song_kpis(spark: SparkSession, data: str, table: str) -> None:
    """Load each fully valid export in a data folder by delete-then-insert; log invalid ones."""
    exports = read_table(spark, data, "kpi_exports")
    song_loads.replace_from_exports(exports, song_kpi_table(spark, table))


def add_uploads(spark: SparkSession, data: str, table: str) -> None:
    """Merge unprocessed uploads from a data folder into the song table's totals."""
    late_listens.merge_new_uploads(
        read_table(spark, data, "streams"), song_kpi_table(spark, table)
    )


def backfill(spark: SparkSession, data: str, since: str, table: str) -> None:
    """Recompute a daily song table for dates affected by listens arriving since a given time."""
    listens = read_table(spark, data, "streams")
    late_listens.backfill(listens, since, late_listens.daily_song_table(spark, table))


def publish_listens(spark: SparkSession, data: str, table: str) -> None:
    """Overwrite the table of listens enriched with song and user details."""
    inputs = read_tables(spark, data, "streams", "songs", "users")
    publishing.publish_enriched_listens(*inputs, table)


def ingest_files(
    spark: SparkSession, inbox: str, folder: str, archive: str, file_format: str = "csv"
) -> None:
    """Append new listen files from an inbox to a date-partitioned table and archive them."""
    ingest.ingest_files(spark, inbox, folder, archive, file_format)


def stream(
    spark: SparkSession, job: str, data: str, folder: str, inbox: str = ""
) -> None:
    """Run a streaming job on the available input in a data folder or an inbox of CSV listens."""
    run_job, source_table, lookup_tables = STREAMS[job]
    if inbox and source_table != "streams":
        raise ValueError(f"{job} follows {source_table}, not an inbox of listens")
    if inbox:
        stream_df = stream_uploads(spark, inbox, f"{folder}/uploads")
    else:
        stream_df = stream_table(spark, data, source_table)
    run_job(stream_df, *read_tables(spark, data, *lookup_tables), folder)


def query(spark: SparkSession, name: str, data: str, export: str = "") -> None:
    """Run a named query over a data folder; show its first rows, or export all rows as CSV."""
    _export_or_show(named_queries()[name](spark, data), export)


def list_queries() -> None:
    """Print the name and description of every query."""
    for name, query_fn in sorted(named_queries().items()):
        print(f"{name:32}{query_fn.__doc__}")


def show_table(spark: SparkSession, table: str, export: str = "") -> None:
    """Show the first rows of a job's output table, or export all rows as CSV."""
    _export_or_show(read_stored_table(spark, table), export)


def _export_or_show(df: DataFrame, export: str) -> None:
    if export:
        export_csv(df, export)
    else:
        df.show(truncate=False)
