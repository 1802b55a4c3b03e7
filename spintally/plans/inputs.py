"""List and read the batch jobs' three CSV sources: streams, songs and users."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from spintally.files.folder import Listing, list_files
from spintally.schemas import REQUIRED_COLUMNS, Schema
from spintally.session import run_concurrently, configured
from spintally.sinks.problem_log import log_problems
from spintally.sources.csv_folder import read_csv_files
from spintally.workspace import COMPRESSION_SETTINGS, new_temp_path


class InputFolders(NamedTuple):
    """Paths to each source's CSV files (with headers). Songs and users may be single files."""

    streams: str
    songs: str
    users: str


class Reading(NamedTuple):
    """CSV parsing options for a job; see `read_csv_files`."""

    tolerant: bool = False
    keep_empty_text: bool = False


STRICT = Reading()


def list_sources(
    spark: SparkSession, folders: Mapping[str, str], file_filter: Column
) -> dict[str, Listing]:
    """List each source's files that match `file_filter`, and log skipped non-empty files."""

    def list_source(path: str) -> Listing:
        listing = list_files(spark, path, file_filter)
        if listing.passed_over is not None:
            log_problems(
                listing.passed_over,
                new_temp_path(spark, "problems"),
                f"not read in {path}",
            )
        return listing

    listings = run_concurrently(
        spark, *(partial(list_source, path) for path in folders.values())
    )
    return dict(zip(folders, listings))


def read_sources(
    listings: Mapping[str, Listing],
    columns_by_source: Mapping[str, Sequence[str]],
    read_options: Reading,
    required_schemas: Mapping[str, Schema] = REQUIRED_COLUMNS,
) -> list[DataFrame]:
    """Read each source's given columns, validating all sources before raising `InvalidInput`."""
    read = partial(read_csv_files, **read_options._asdict())
    readers = (
        partial(read, listings[name], required_schemas[name], columns)
        for name, columns in columns_by_source.items()
    )
    spark = listings["streams"].files.sparkSession
    with configured(spark, COMPRESSION_SETTINGS):
        return run_concurrently(spark, *readers)
