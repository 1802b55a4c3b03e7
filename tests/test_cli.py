"""End-to-end CLI tests, from option parsing to output files and tables."""

import pytest

from spintally import cli
from spintally.plans.sql import EXPORTS_REPLACED, UPLOADS_ADDED
from spintally.schemas import LISTENS, TOP_SONGS
from spintally.sinks.table import read_stored_table
from spintally.sources.tables import read_table
from spintally.streaming.sql import DISTINCT_LISTENS
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.folders import read_files, write_files
from tests.odd_rows import to_csv_text
from tests.small_delivery import (
    GENRE_ROW,
    HOUR_ROW,
    SONG_ROW,
    STREAM_FILES,
    write_sources,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run_command(command: str, **options) -> int:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.main([*command.split(), *flags])

    return run_command


@pytest.fixture
def sources(tmp_path) -> dict[str, str]:
    return write_sources(tmp_path)._asdict()


def test_exports_top_songs_then_loads_song_kpis(spark, run, sources, tmp_path):
    export_dir = f"{tmp_path}/export"
    table_path = f"{tmp_path}/table"
    del sources["users"]
    assert run("export-top-songs", **sources, export=export_dir) == 0
    assert run("load-song-kpis", exports=export_dir, table=table_path) == 0
    assert_rows_equal(read_stored_table(spark, table_path), [(*SONG_ROW, None)])


def test_last_export_part_takes_precedence_regardless_of_size(spark, run, tmp_path):
    def make_part_csv(total_listens: int, num_rows: int) -> str:
        return to_csv_text(
            TOP_SONGS, [("day", "a", "", "", "", total_listens, 1, 1, 1)] * num_rows
        )

    part_files = {
        f"part-0000{n}-x-c000.csv": make_part_csv(n, num_rows)
        for n, num_rows in enumerate([1, 900, 30])
    }
    exports_dir = write_files(tmp_path / "exports", part_files)
    assert run("load-song-kpis", exports=exports_dir, table=tmp_path / "table") == 0
    assert_rows_equal(
        read_stored_table(spark, f"{tmp_path}/table").select("total_listens"), [(2,)]
    )


def test_tolerant_export_succeeds_with_invalid_value(run, sources, tmp_path):
    del sources["users"]
    # The non-numeric user ID is synthetic test data.
    write_files(
        sources["streams"],
        {"_3.csv": to_csv_text(LISTENS, [("guest", "a", "1970-01-01")])},
    )
    export_dir = tmp_path / "export"
    assert (
        run("export-top-songs", **sources, export=export_dir)
        == cli.INVALID_INPUT_STATUS
    )
    assert run("export-top-songs --tolerant", **sources, export=export_dir) == 0
    assert ",pop,3,2,30," in "".join(read_files(export_dir).values())


@pytest.mark.parametrize(
    ("command", "row"), [("load-genre-kpis", GENRE_ROW), ("load-hourly-kpis", HOUR_ROW)]
)
def test_loads_kpis_then_exports_table(run, sources, tmp_path, command, row):
    assert run(command, **sources, table=tmp_path / "table") == 0
    assert run("show-table", table=tmp_path / "table", export=tmp_path / "out") == 0
    (text,) = read_files(tmp_path / "out").values()
    assert text.splitlines()[1:] == [",".join(map(str, row))]


def test_invalid_input_returns_dedicated_exit_code(run, sources, tmp_path, caplog):
    write_files(sources["songs"], {"songs.csv": "track_id\na\n"})
    assert (
        run("load-genre-kpis", **sources, table=tmp_path / "table")
        == cli.INVALID_INPUT_STATUS
    )
    assert "songs.csv: missing columns acousticness" in caplog.text
    assert not (tmp_path / "table").exists()


def test_stream_output_matches_reference_sql(spark, run, odd_data, tmp_path):
    assert run("stream", job="distinct-listens", data=odd_data, folder=tmp_path) == 0
    assert_matches_sql(
        read_stored_table(spark, f"{tmp_path}/listens"), DISTINCT_LISTENS, odd_data
    )


def test_stream_ingests_uploads_from_inbox(spark, run, tmp_path):
    inbox_dir = write_files(tmp_path / "inbox", {"1.csv": STREAM_FILES["1.csv"]})
    assert (
        run(
            "stream",
            job="late-listens",
            data=tmp_path,
            inbox=inbox_dir,
            folder=tmp_path,
        )
        == 0
    )
    hourly_df = read_stored_table(spark, f"{tmp_path}/hours")
    assert_rows_equal(hourly_df.select("on_time_listens", "late_listens"), [(0, 1)])


def test_drops_are_loaded_and_archived(spark, run, tmp_path):
    landing_dir, genre_path, hourly_path = (
        f"{tmp_path}/{name}" for name in ("landing", "genres", "hours")
    )
    write_sources(tmp_path / "landing/drop-7", title="one line, as drops need")
    write_files(landing_dir, {"drop-8/streams/1.csv": STREAM_FILES["1.csv"]})
    write_files(landing_dir, {"drop-7/streams/_SUCCESS": ""})
    assert (
        run(
            "load-drops",
            landing=landing_dir,
            genre_table=genre_path,
            hourly_table=hourly_path,
        )
        == 0
    )
    assert_rows_equal(read_stored_table(spark, genre_path), [(7, *GENRE_ROW)])
    assert_rows_equal(read_stored_table(spark, hourly_path), [(7, *HOUR_ROW)])
    for _ in range(2):
        assert run("archive-drops", landing=landing_dir) == 0
    archived_files = read_files(f"{landing_dir}/drop-7/processed/archived_streams", "*")
    assert archived_files == STREAM_FILES | {"_SUCCESS": ""}
    assert list(read_files(landing_dir, "streams/*")) == ["drop-8/streams/1.csv"]


def test_each_landing_file_is_registered_once(spark, run, tmp_path):
    for name in ("drop-1/songs/a.csv", "drop-1/users/b.csv"):
        landing_dir = write_files(tmp_path / "landing", {name: name[-5]})
        assert run("register-drops", landing=landing_dir, data=tmp_path) == 0
    files_df = read_table(spark, str(tmp_path), "landing_files")
    assert_rows_equal(
        files_df.select("dataset", "body"), [("songs", "a"), ("users", "b")]
    )


def test_uploads_are_added_to_an_imported_table(spark, run, odd_data, tmp_path):
    assert (
        run("import-table", store="song_kpi_store", data=odd_data, table=tmp_path) == 0
    )
    assert run("add-uploads", data=odd_data, table=tmp_path) == 0
    totals_df = read_stored_table(spark, str(tmp_path)).drop(
        "unique_users", "avg_listening_time_per_user"
    )
    expected_sql = (
        f"SELECT * EXCLUDE (avg_listening_time_per_user) FROM ({UPLOADS_ADDED})"
    )
    assert_matches_sql(totals_df, expected_sql, odd_data)


def test_all_song_load_commands_work_on_the_same_imported_table(
    spark, run, odd_data, tmp_path
):
    table_path = f"{tmp_path}/table"
    assert (
        run("import-table", store="song_kpi_store", data=odd_data, table=table_path)
        == 0
    )
    assert run("replace-song-kpis", data=odd_data, table=table_path) == 0
    expected_sql = f"SELECT * EXCLUDE (loaded_from) FROM ({EXPORTS_REPLACED})"
    assert_matches_sql(read_stored_table(spark, table_path), expected_sql, odd_data)
    export_files = {
        "a.csv": to_csv_text(TOP_SONGS, [("day", "new", "", "", "", 1, 1, 1, 1)])
    }
    assert (
        run(
            "load-song-kpis",
            exports=write_files(tmp_path / "in", export_files),
            table=table_path,
        )
        == 0
    )
    assert run("add-uploads", data=odd_data, table=table_path) == 0
    assert read_stored_table(spark, table_path).filter("track_id = 'new'").count() == 1


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("replace-song-kpis", {}),
        ("publish-listens", {}),
        ("backfill", {"since": "2024-03-31"}),
    ],
)
def test_jobs_populate_new_table_from_data_dir(
    spark, run, odd_data, tmp_path, command, options
):
    assert run(command, data=odd_data, table=tmp_path, **options) == 0
    assert not read_stored_table(spark, str(tmp_path)).isEmpty()


def test_list_queries_prints_descriptions(capsys):
    assert cli.main(["list-queries"]) == 0
    assert "The five most played genres of each day." in capsys.readouterr().out


def test_query_prints_rows_and_rejects_unknown_names(run, odd_data, capsys):
    assert run("query", name="source_readiness", data=odd_data) == 0
    assert "stream_bytes" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query", name="no_such_query", data=odd_data)
