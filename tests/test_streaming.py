"""Tests that streaming output matches batch output regardless of micro-batching and restarts."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyarrow.csv import write_csv
from pyarrow.parquet import write_table

from spintally.kpis import sql as kpis
from spintally.kpis.songs import cast_listening_time_to_bigint
from spintally.registry import STREAMS
from spintally.schemas import UPLOADED_LISTENS
from spintally.sinks.table import StoredTable, read_stored_table
from spintally.sources.arrivals import stream_parquet_files, stream_uploads
from spintally.sources.tables import read_table, read_tables, stream_table
from spintally.streaming import sql as definitions
from spintally.streaming.ingest import ingest_files, keep_distinct_listens
from spintally.streaming.sessions import keep_sessions
from spintally.streaming.songs import keep_top_songs
from tests import odd_rows
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.folders import read_files, write_files
from tests.side_by_side import run_cases_concurrently
from tests.stops import (
    restart_until_done,
    run_with_failure_after_each_table,
    stopping_after_each_table,
)

REFERENCE_SQL = {
    "run-charts": definitions.RUN_CHARTS,
    "song-totals": definitions.SONG_TOTALS,
    "top-songs": definitions.CURRENT_CHART,
    "genre-kpis": kpis.GENRE_KPIS,
    "hourly-kpis": kpis.HOURLY_KPIS,
    "genre-windows": definitions.GENRE_WINDOWS,
    "sessions": definitions.SESSION_SPANS,
    "distinct-listens": definitions.DISTINCT_LISTENS,
    "late-listens": definitions.HOURLY_LATENESS_COUNTS,
    "valid-files": definitions.PROCESSED_FILES,
    "kpi-exports": definitions.ALL_EXPORTS_LOADED,
}

# Side output tables for each job, mapped to SQL that returns the expected final row count.
SIDE_TABLES = {
    "late-listens": {
        "late": f"SELECT sum(late_listens) FROM ({definitions.HOURLY_LATENESS_COUNTS})",
        "undated": "SELECT count(*) FROM streams WHERE listen_time IS NULL",
    },
    "valid-files": {
        "listens": f"SELECT sum(rows_loaded) FROM ({definitions.PROCESSED_FILES})",
        "refused": f"SELECT count(*) FROM ({definitions.PROCESSED_FILES}) WHERE NOT accepted",
    },
    "kpi-exports": {"rejects": f"SELECT count(*) FROM ({kpis.REJECTED_ROWS})"},
}

START = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def final_tables(spark, request, odd_data, tmp_path_factory):
    """Build each job's table from two halves of shuffled input, injecting failures in the second."""
    root = tmp_path_factory.mktemp("streams")

    def prepare_run(name: str, half: int) -> Callable[[], StoredTable]:
        run_job, source_table, lookup_tables = STREAMS[name]
        rows = odd_rows.generate_tables()[source_table]
        job_dir = root / name
        Random(1).shuffle(rows)
        odd_rows.write_table(job_dir, source_table, rows[half::2], str(half))
        stream = stream_table(spark, str(job_dir), source_table)
        return partial(
            run_job, stream, *read_tables(spark, odd_data, *lookup_tables), str(job_dir)
        )

    def run_second_half(name: str) -> StoredTable:
        first_half_futures[name].result()
        return restart_until_done(prepare_run(name, 1))

    first_half_futures = run_cases_concurrently(
        request, lambda name: prepare_run(name, 0)()
    )
    with stopping_after_each_table():
        return run_cases_concurrently(request, run_second_half)


@pytest.mark.parametrize("name", STREAMS)
def test_incremental_runs_with_restarts_match_batch_result(
    spark, final_tables, odd_data, name
):
    table = final_tables[name].result()
    connection = connect_duckdb(odd_data)
    columns = connection.sql(REFERENCE_SQL[name]).to_arrow_table().column_names
    df = read_stored_table(spark, table.path).select(*columns)
    actual_df = (
        cast_listening_time_to_bigint(df)
        if name in ("run-charts", "song-totals")
        else df
    )
    assert_matches_sql(actual_df, REFERENCE_SQL[name], odd_data)
    for side_table, sql in SIDE_TABLES.get(name, {}).items():
        side_df = read_stored_table(spark, str(Path(table.path).with_name(side_table)))
        assert [(side_df.count(),)] == connection.sql(sql).fetchall()


def stream_one_file_per_batch(spark, data_dir, *batches):
    for upload_id, listens in enumerate(batches):
        rows = [(*listen, upload_id, START) for listen in listens]
        odd_rows.write_table(data_dir, "streams", rows, str(upload_id))
    return stream_parquet_files(
        spark, f"{data_dir}/streams.parquet", UPLOADED_LISTENS, batch_bytes=1
    )


def test_late_listens_merge_and_extend_multi_day_sessions(spark, tmp_path):
    listens = [(1, "a", START + timedelta(minutes=30 * i)) for i in range(200)]
    first_batch = listens[:150] + listens[151:199]
    stream = stream_one_file_per_batch(
        spark, tmp_path, first_batch, [listens[150]], [listens[199]]
    )
    table = keep_sessions(stream, f"{tmp_path}/job")
    assert table.last_batch == 2
    assert_rows_equal(table.read(), [(1, START, listens[199][2], 200)])


def test_outranked_song_is_removed_from_chart(spark, tmp_path):
    songs = [odd_rows.make_song(i, track) for i, track in enumerate("abcd")]
    odd_rows.write_table(tmp_path, "songs", songs)
    second_batch = [(1, track, START) for track in "bbccdd"]
    stream = stream_one_file_per_batch(
        spark, tmp_path, [(1, "a", START)], second_batch, [(1, None, None)]
    )
    chart = keep_top_songs(
        stream, read_table(spark, str(tmp_path), "songs"), f"{tmp_path}/job"
    )
    assert_rows_equal(
        chart.read().select("track_id", "chart_rank"), [("b", 1), ("c", 1), ("d", 1)]
    )


def test_upload_columns_are_matched_by_name_and_invalid_file_does_not_block_others(
    spark, tmp_path
):
    def run():
        uploads = stream_uploads(spark, inbox, f"{tmp_path}/uploads")
        return keep_distinct_listens(uploads, f"{tmp_path}/job").read()

    inbox = write_files(
        tmp_path / "in", {"1.csv": "user_id,track_id,listen_time\n7.0,a\n"}
    )
    assert_rows_equal(run(), [(7, "a", None)])
    new_files = {
        "1.csv": "user_id,track_id,listen_time\n8,sent again,\n",
        "_2.csv": "track_id,extra,user_id,listen_time\n1,x,2,\n",
        # Synthetic invalid file created for this test.
        "3.csv": "user_id,track_id,listen_time\n3,sound,\n4,a,soon\n",
    }
    write_files(inbox, new_files)
    assert_rows_equal(run(), [(7, "a", None), (8, "sent again", None), (2, "1", None)])
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/uploads/refused/*").select("name"), [("3.csv",)]
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_files_are_ingested_exactly_once_when_filename_is_reused(
    spark, tmp_path, file_format
):
    def upload(name: str, user_id: int) -> bytes:
        listen = dict(zip(UPLOADED_LISTENS, (user_id, "a", START, user_id, START)))
        path = tmp_path / f"inbox/{name}.{file_format}"
        path.parent.mkdir(parents=True, exist_ok=True)
        write = {"csv": write_csv, "parquet": write_table}[file_format]
        write(pa.Table.from_pylist([listen] * 2), path)
        return path.read_bytes()

    def run():
        dirs = (f"{tmp_path}/{name}" for name in ("inbox", "job", "done"))
        return ingest_files(spark, *dirs, file_format)

    uploaded = [upload("1", 1)]
    run()
    uploaded += [upload("_eu/+2", 2), upload("1", 3)]
    run_with_failure_after_each_table(run)
    ingested_df = run().read()
    assert_rows_equal(ingested_df.select("user_id"), zip([1, 1, 2, 2, 3, 3]))
    assert ingested_df.select("upload_id").distinct().count() == 3
    archived = [path.read_bytes() for path in tmp_path.glob(f"done/**/*.{file_format}")]
    assert (
        sorted(archived) == sorted(uploaded)
        and (tmp_path / f"done/_eu/+2.{file_format}").exists()
    )
    assert read_files(tmp_path / "inbox", "*") == {}
