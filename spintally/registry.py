"""Registry of queries and streaming jobs, keyed by CLI name."""

import inspect
from collections import ChainMap
from collections.abc import Callable
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spintally.kpis import queries as kpi_queries
from spintally.landing import queries as landing_queries
from spintally.models import queries as model_queries
from spintally.plans import queries as job_queries
from spintally.reports import queries as report_queries
from spintally.sinks.table import StoredTable
from spintally.streaming import ingest, reporting, scheduled, sessions, songs
from spintally.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    kpi_queries,
    landing_queries,
    job_queries,
    stream_queries,
    report_queries,
    model_queries,
)


class StreamingJob(NamedTuple):
    """A streaming job's entry point and input tables.

    `keep_current` takes a stream of the source table (`followed`), the lookup tables
    (`looked_up`) and the job's output directory.
    """

    keep_current: Callable[..., StoredTable]
    followed: str = "streams"
    looked_up: tuple[str, ...] = ()


STREAMS = {
    "run-charts": StreamingJob(scheduled.keep_run_charts, looked_up=("songs",)),
    "song-totals": StreamingJob(songs.keep_song_totals),
    "top-songs": StreamingJob(songs.keep_top_songs, looked_up=("songs",)),
    "genre-kpis": StreamingJob(reporting.keep_genre_kpis, looked_up=("songs",)),
    "hourly-kpis": StreamingJob(
        reporting.keep_hourly_kpis, looked_up=("songs", "users")
    ),
    "genre-windows": StreamingJob(
        reporting.keep_sliding_genre_listens, looked_up=("songs",)
    ),
    "sessions": StreamingJob(sessions.keep_sessions),
    "distinct-listens": StreamingJob(ingest.keep_distinct_listens),
    "late-listens": StreamingJob(ingest.route_late_listens),
    "valid-files": StreamingJob(ingest.ingest_valid_files, "landing_files"),
    "kpi-exports": StreamingJob(
        songs.keep_exports_loaded, "kpi_exports", ("song_kpi_store",)
    ),
}


def named_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules, keyed by name."""
    return dict(ChainMap(*map(public_functions, _QUERY_MODULES)))


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module`, keyed by name in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
