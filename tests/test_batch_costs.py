"""Tests that the cost of a small micro-batch is independent of the size of its date partitions."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spintally.registry import STREAMS
from spintally.schemas import SONG_KEY, SONG_TOTALS, to_ddl
from spintally.sinks import table as tables
from spintally.sinks.change_table import ChangeTable
from spintally.sources.tables import read_tables, stream_table
from tests import odd_rows
from tests.compare import assert_rows_equal
from tests.side_by_side import run_cases_concurrently

NOON = datetime(2024, 3, 1, 12)

# Excludes sessions and run-charts, which look up their keys in the affected date partitions.
STATEFUL_JOBS = ["song-totals", "genre-kpis", "hourly-kpis", "distinct-listens"]


def count_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.fixture(scope="module")
def costs(spark, request, tmp_path_factory):
    """Measure table rows read and total rows written by one batch, for short and long histories."""
    root = tmp_path_factory.mktemp("costs")
    original_read = tables._read
    files_read = []

    def spy_read(session, path, schema, folders):
        files_read.extend(
            file for name in folders for file in Path(path, "data", name).glob("part*")
        )
        return original_read(session, path, schema, folders)

    def measure_cost(name: str, history_size: int) -> tuple[int, int]:
        (run_stream, _, lookup_tables), data_dir = (
            STREAMS[name],
            root / f"{name}-{history_size}",
        )
        songs = [
            odd_rows.make_song(n, f"t{n}", artists="Bo", track_genre="pop")
            for n in range(history_size)
        ]
        odd_rows.write_table(data_dir, "songs", songs)
        odd_rows.write_table(
            data_dir, "users", [(n, "Kim", 30, None, None) for n in range(history_size)]
        )
        for upload_id, num_rows in enumerate([history_size, 3]):
            listen_time, arrival_time = NOON + timedelta(
                minutes=upload_id
            ), NOON + timedelta(hours=upload_id)
            listens = [
                (n, f"t{n}", listen_time, upload_id, arrival_time)
                for n in range(num_rows)
            ]
            odd_rows.write_table(data_dir, "streams", listens, str(upload_id))
            existing_files = set(data_dir.glob("job/**/*.parquet"))
            read_offset = len(files_read)
            stream_df = stream_table(spark, str(data_dir), "streams")
            run_stream(
                stream_df,
                *read_tables(spark, str(data_dir), *lookup_tables),
                f"{data_dir}/job",
            )
        new_files = set(data_dir.glob("job/**/*.parquet")) - existing_files
        return count_rows(
            existing_files.intersection(files_read[read_offset:])
        ), count_rows(new_files)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "_read", spy_read)
        return run_cases_concurrently(
            request,
            lambda name: [
                measure_cost(name, history_size) for history_size in (5, 500)
            ],
        )


@pytest.mark.parametrize("name", [*STATEFUL_JOBS, "sessions", "run-charts"])
def test_batch_cost_is_independent_of_history_size(costs, name):
    (short_history_reads, short_history_writes), (
        long_history_reads,
        long_history_writes,
    ) = costs[name].result()
    assert 0 < short_history_writes == long_history_writes
    assert short_history_reads == long_history_reads or name not in STATEFUL_JOBS


def test_compacts_changes_and_keeps_totals_exact_beyond_64_bits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "APPENDS_PER_PACK", 3)
    table = ChangeTable(
        spark, str(tmp_path), SONG_TOTALS, SONG_KEY, tables.by_day("report_date")
    )

    def make_totals_rows(**listen_counts: int) -> list[tuple]:
        return [
            (
                track_id,
                date(2024, 1, 1),
                count,
                1,
                Decimal(1_704_067_200 * count),
                1_704_067_200.0,
            )
            for track_id, count in listen_counts.items()
        ]

    def create_totals_df(**listen_counts: int):
        return spark.createDataFrame(
            make_totals_rows(**listen_counts), to_ddl(SONG_TOTALS)
        )

    table.upsert(create_totals_df(a=1, b=1, c=1), 0).revise(
        table.read(), create_totals_df(a=2, c=1), 1
    )
    assert count_rows(tmp_path.glob("data/*/*/part*")) == 5
    for _ in range(2):
        table.upsert(create_totals_df(a=6 * 10**9), 2)
    assert len(table.read().inputFiles()) == 1
    assert_rows_equal(
        tables.read_stored_table(spark, str(tmp_path)),
        make_totals_rows(a=6 * 10**9, c=1),
    )
