"""Frequent batch job: rank songs from pending listens, export and load them, and archive inputs."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from spintally.files.folder import Listing
from spintally.kpis.songs import SONG_DETAIL_COLUMNS, get_top_songs
from spintally.plans.inputs import (
    STRICT,
    InputFolders,
    Reading,
    list_sources,
    read_sources,
)
from spintally.plans.song_loads import upsert_export
from spintally.schemas import LISTENS, SONGS, TOP_SONGS, select_fields
from spintally.sinks.archive import Archive
from spintally.sinks.csv_export import export_csv, read_export
from spintally.sinks.table import StoredTable
from spintally.sources.csv_folder import ANY_CSV, file_name_matches, is_nonempty_file

logger = logging.getLogger(__name__)

_CHART_INPUT = {"streams": LISTENS, "songs": select_fields(SONGS, *SONG_DETAIL_COLUMNS)}


def export_top_songs(
    spark: SparkSession,
    streams_dir: str,
    songs_dir: str,
    export_dir: str,
    read_options: Reading = STRICT,
) -> None:
    """Compute daily top songs from two CSV directories and overwrite the CSV in `export_dir`."""
    _export_chart(
        _list(spark, {"streams": streams_dir, "songs": songs_dir}),
        export_dir,
        read_options,
    )


def run_song_kpis(
    spark: SparkSession,
    input_dirs: InputFolders,
    export_dir: str,
    table: StoredTable,
    archive_dir: str,
    read_options: Reading = STRICT,
) -> bool:
    """Run the job once, end to end. Return False without loading if a source has no data.

    The users source is not read, so any non-empty file satisfies its check. The chart covers only
    the pending files, and its metrics overwrite the stored values. Every step is idempotent and
    files are archived only after the load, so an interrupted run can safely be restarted.
    """
    archive = Archive(spark, input_dirs.streams, archive_dir)
    archive.resume()

    listings = _list(spark, input_dirs._asdict())
    for name, listing in listings.items():
        if not listing.count and (name in _CHART_INPUT or listing.passed_over is None):
            logger.info("run skipped: no data in %s", listing.path)
            return False

    _export_chart(listings, export_dir, read_options)
    chart = read_export(
        spark, export_dir, dict.fromkeys(TOP_SONGS, "string"), keep_empty_text=True
    )
    upsert_export(chart, table, empty_keys=True)
    archive.store(listings["streams"].files)
    return True


def _list(spark: SparkSession, input_dirs: Mapping[str, str]) -> dict[str, Listing]:
    return list_sources(
        spark, input_dirs, file_name_matches(ANY_CSV) & is_nonempty_file()
    )


def _export_chart(
    listings: Mapping[str, Listing], export_dir: str, read_options: Reading
) -> None:
    columns = {name: list(schema) for name, schema in _CHART_INPUT.items()}
    export_csv(
        get_top_songs(*read_sources(listings, columns, read_options, _CHART_INPUT)),
        export_dir,
    )
