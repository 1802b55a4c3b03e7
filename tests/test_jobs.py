"""End-to-end tests for the batch jobs, covering invalid input, failure recovery and reruns."""

import pytest
from pyspark.sql import functions as F

from spintally.kpis.sql import ENRICHED_LISTENS
from spintally.plans import (
    daily_run,
    deliveries,
    late_listens,
    publishing,
    song_loads,
    song_run,
)
from spintally.plans import sql as definitions
from spintally.plans.inputs import InputFolders
from spintally.schemas import LISTENS, SONG_KPI_STORE, SONGS, to_ddl
from spintally.sinks import archive
from spintally.sources.csv_folder import InvalidInput
from spintally.sources.tables import read_table, read_tables
from spintally.stores import genre_kpi_table, hourly_kpi_table, song_kpi_table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.folders import read_files, write_files
from tests.odd_rows import to_csv_text
from tests.small_delivery import (
    DAY,
    GENRE_ROW,
    HOUR_ROW,
    SONG_ROW,
    STREAM_FILES,
    write_sources,
)
from tests.stops import STOP_MESSAGE, run_with_failure_after_each_table, stop


@pytest.fixture
def sources(tmp_path) -> InputFolders:
    return write_sources(tmp_path)


class TestSongRun:
    @pytest.fixture
    def table(self, spark, tmp_path):
        existing_rows = [
            ("a", "1970-01-01", 99, 9, None, None, "note"),
            ("b", "x", *[None] * 5),
        ]
        table = song_kpi_table(spark, f"{tmp_path}/table")
        return table.overwrite(
            spark.createDataFrame(existing_rows, to_ddl(SONG_KPI_STORE))
        )

    @pytest.fixture
    def run(self, spark, tmp_path, sources, table):
        export_dir = f"{tmp_path}/export"
        archive_dir = f"{tmp_path}/done"
        return lambda: song_run.run_song_kpis(
            spark, sources, export_dir, table, archive_dir
        )

    def test_loads_and_archives_then_rerun_is_noop(self, run, table, tmp_path, caplog):
        assert run()
        assert '"bad_column":"report_date"' in caplog.text
        assert read_files(tmp_path / "done") == STREAM_FILES
        assert not run()
        assert_rows_equal(table.read(), [(*SONG_ROW, "note"), ("b", "x", *[None] * 5)])

    def test_skips_run_when_a_source_is_empty(self, run, sources, tmp_path):
        write_files(sources.users, {"users.csv": ""})
        assert not run()
        assert read_files(sources.streams) == STREAM_FILES
        assert not (tmp_path / "export").exists()

    def test_accepts_any_users_file_name_and_logs_skipped_files(
        self, run, tmp_path, caplog
    ):
        (tmp_path / "users/users.csv").rename(tmp_path / "users/users.tmp")
        write_files(tmp_path, {"streams/3.part": "still arriving"})
        assert run()
        assert '"name":"3.part"' in caplog.text
        assert read_files(tmp_path / "streams", "*") == {"3.part": "still arriving"}

    def test_keeps_input_files_until_load_succeeds(
        self, run, sources, table, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match=STOP_MESSAGE
        ):
            patch.setattr(table, "merge", stop)
            run()
        assert read_files(sources.streams) == STREAM_FILES
        assert run()
        assert_rows_equal(table.read().filter("track_id = 'a'"), [(*SONG_ROW, "note")])

    def test_does_not_reprocess_files_after_interrupted_archiving(
        self, run, table, tmp_path, monkeypatch
    ):
        original_move_files = archive.move_files

        def move_one_file_then_fail(moves_df, *folders):
            original_move_files(moves_df.filter("source = '1.csv'"), *folders)
            stop()

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match=STOP_MESSAGE
        ):
            patch.setattr(archive, "move_files", move_one_file_then_fail)
            run()
        assert not run()
        assert read_files(tmp_path / "done") == STREAM_FILES
        assert_rows_equal(table.read().filter("track_id = 'a'"), [(*SONG_ROW, "note")])


class TestDailyRun:
    @pytest.fixture
    def open_tables(self, spark, tmp_path):
        genre_path = f"{tmp_path}/genres"
        hourly_path = f"{tmp_path}/hours"
        return lambda: (
            genre_kpi_table(spark, genre_path),
            hourly_kpi_table(spark, hourly_path),
        )

    @pytest.fixture
    def run(self, spark, tmp_path, sources, open_tables):
        return lambda: daily_run.run_daily_kpis(
            spark, sources, *open_tables(), f"{tmp_path}/done"
        )

    def test_reports_replaced_row_counts(self, spark, run, sources, open_tables):
        daily_run.load_genre_kpis(spark, sources, open_tables()[0])
        expected = [
            ("genre_kpi_store", DAY, 1, 1, 1, 2),
            ("hourly_kpi_store", DAY, 0, 1, 1, 2),
        ]
        assert_rows_equal(run(), expected)
        assert run() is None

    def test_recovers_from_failure_at_every_step(self, run, open_tables, tmp_path):
        run_with_failure_after_each_table(run)
        genre_table, hourly_table = open_tables()
        assert_rows_equal(genre_table.read(), [GENRE_ROW])
        assert_rows_equal(hourly_table.read(), [HOUR_ROW])
        assert read_files(tmp_path / "done") == STREAM_FILES

    # These malformed files are synthetic.
    @pytest.mark.parametrize(
        ("name", "text", "error", "message"),
        [
            (
                "users/users.csv",
                "user_id\n1\n",
                InvalidInput,
                "missing columns created_at",
            ),
            (
                "streams/3.csv",
                "user_id,track_id\n",
                InvalidInput,
                "missing columns listen_time",
            ),
            (
                "streams/3.csv",
                to_csv_text(LISTENS, [(1, "a", "soon")]),
                InvalidInput,
                "not a time",
            ),
            (
                "songs/_more.csv",
                to_csv_text(SONGS, [[4] * 22]),
                InvalidInput,
                "_more.csv: too wide",
            ),
        ],
        ids=["narrow users", "narrow stream", "bad time", "wide song"],
    )
    def test_invalid_input_loads_nothing(
        self, run, open_tables, tmp_path, name, text, error, message
    ):
        write_files(tmp_path, {name: text})
        with pytest.raises(error, match=message):
            run()
        assert all(table.is_empty for table in open_tables())
        assert read_files(tmp_path / "done") == {}


def test_loading_exports_is_idempotent(spark, odd_data, tmp_path, caplog):
    exports_df, existing_df = read_tables(
        spark, odd_data, "kpi_exports", "song_kpi_store"
    )
    table = song_kpi_table(spark, str(tmp_path), song_loads.REPLACED_SONG_KPI_SCHEMA)
    table.overwrite(existing_df.withColumn("loaded_from", F.lit(None)))
    for _ in range(2):
        song_loads.replace_from_exports(exports_df, table)
    assert_matches_sql(table.read(), definitions.EXPORTS_REPLACED, odd_data)
    assert 'export rolled back: {"exported_at":"2024-03-10T04:00:00' in caplog.text


def test_uploads_are_merged_exactly_once_across_batches_and_failures(
    spark, odd_data, tmp_path
):
    def open_table():
        return song_kpi_table(
            spark, str(tmp_path), late_listens.ADDITIVE_SONG_KPI_SCHEMA
        )

    listens_df, existing_df = read_tables(spark, odd_data, "streams", "song_kpi_store")
    late_listens.merge_new_uploads(
        listens_df.filter("upload_id <= 3"), open_table().overwrite(existing_df)
    )
    run_with_failure_after_each_table(
        lambda: late_listens.merge_new_uploads(listens_df, open_table())
    )
    assert_matches_sql(open_table().read(), definitions.UPLOADS_ADDED, odd_data)


def test_backfill_does_not_rewrite_unaffected_partitions(spark, odd_data, tmp_path):
    listens_df = read_table(spark, odd_data, "streams")
    table = late_listens.daily_song_table(spark, str(tmp_path))
    initial_df = listens_df.filter("arrived_at < TIMESTAMP_NTZ '2024-03-31'")
    files_before = set(
        late_listens.backfill(initial_df, "2024-03-31", table).read().inputFiles()
    )
    for _ in range(2):
        late_listens.backfill(listens_df, "2024-03-31", table)
    unchanged_partitions = table.partitions_of(table.read().filter("NOT rewritten"))
    assert unchanged_partitions
    assert files_before & set(table.read().inputFiles()) == set(
        table.read(unchanged_partitions).inputFiles()
    )
    assert_matches_sql(table.read(), definitions.BACKFILLED_DAILY_SONGS, odd_data)


def test_published_listens_are_overwritten_and_read_by_date(spark, odd_data, tmp_path):
    input_dfs = read_tables(spark, odd_data, "streams", "songs", "users")
    for _ in range(2):
        table = publishing.publish_enriched_listens(*input_dfs, str(tmp_path))
    leap_day_sql = (
        f"SELECT * FROM ({ENRICHED_LISTENS}) WHERE listen_date = '2024-02-29'"
    )
    assert_matches_sql(table.read(["2024-02-29"]), leap_day_sql, odd_data)


def test_failed_drops_are_logged_and_a_rerun_replaces_rows(spark, odd_data, tmp_path):
    files_df = read_table(spark, odd_data, "landing_files")
    deliveries.load_genre_kpis_by_drop(files_df.filter("drop_id < 2"), str(tmp_path))
    table = deliveries.load_genre_kpis_by_drop(files_df, str(tmp_path))
    assert_matches_sql(table.read(), definitions.GENRE_KPIS_BY_DROP, odd_data)
    failure_reasons = dict(spark.read.json(f"{tmp_path}/failed/*").collect())
    assert failure_reasons[5] == "drop-5/streams/lost.csv: unreadable"
    assert failure_reasons[50] == "drop-50/songs/a.csv: empty; no users file"


def test_archiving_drops_resumes_without_data_loss(spark, odd_data, tmp_path):
    files_df = read_table(spark, odd_data, "landing_files")
    bodies = dict(files_df.filter("body IS NOT NULL").select("path", "body").collect())
    landing_dir = write_files(tmp_path, bodies)
    deliveries.archive_ready_drops(files_df.filter("drop_id < 3"), landing_dir)
    final_paths = {
        row[0]: row[1]
        for row in collect_sorted_rows(
            deliveries.archive_ready_drops(files_df, landing_dir)
        )
    }

    assert read_files(landing_dir, "*") == {
        final_paths[path]: body for path, body in bodies.items()
    }
    nested_path = "drop-1/processed/archived_streams/streams/again.csv"
    assert final_paths["drop-1/streams/streams/again.csv"] == nested_path
    for unmoved_path in (
        "drop-1/songs/a.csv",
        "drop-5/streams/lost.csv",
        "drop-50/streams/a.csv",
    ):
        assert final_paths[unmoved_path] == unmoved_path
