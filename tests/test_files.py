"""Tests for reading, writing and archiving files on disk. Malformed files are synthetic."""

import csv
import gzip
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spintally.files.folder import list_files
from spintally.schemas import LISTENS, TOP_SONGS
from spintally.sinks import archive
from spintally.sinks.csv_export import export_csv
from spintally.sources import csv_folder
from spintally.sources.csv_folder import (
    ANY_CSV,
    InvalidInput,
    file_name_matches,
    read_csv_files,
)
from spintally.sources.export_files import read_latest_export
from spintally.sources.landing_folder import read_landing_folder
from tests.compare import assert_rows_equal
from tests.folders import read_files, write_files
from tests.odd_rows import to_csv_text
from tests.stops import STOP_MESSAGE, stop

HEADER = "user_id,track_id,listen_time"
NOON = datetime(2024, 3, 10, 12)


def read_listens(spark, path: str, columns=None, **read_options):
    return read_csv_files(
        list_files(spark, path, file_name_matches(ANY_CSV)),
        LISTENS,
        columns,
        **read_options,
    )


def test_files_are_unioned_by_column_name(spark, tmp_path):
    files = {
        "a.csv": f'{HEADER}\n1,"He said ""hi"", ok",2024-03-10 12:00:00\n2.0,back\\\n',
        "deep/b [1] 100%.csv": "\ufefflisten_time,x,track_id,user_id\r\n2024-03-10T12:00:00,, t ,3",
        "late header.csv": f"\n\n{HEADER}\n\n4,,\n",
        "part=1/header only.csv": HEADER,
        "notes.txt": "not data",
        "_temporary/c.csv": "not data",
    }
    assert_rows_equal(
        read_listens(spark, write_files(tmp_path, files)),
        [
            (1, 'He said "hi", ok', NOON),
            (2, "back\\", None),
            (3, " t ", NOON),
            (4, None, None),
        ],
    )


def test_reads_hidden_and_unusually_named_files(spark, tmp_path):
    names = ["_late.csv", "_eu/x.csv", ".deep/er/.y.csv", "12:00.CSV"]
    write_files(
        tmp_path, {name: f"{HEADER}\n1,{name}," for name in names} | {".a.csv.crc": "x"}
    )
    (tmp_path / "z.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n1,z.csv.gz,".encode())
    )
    assert_rows_equal(
        read_listens(spark, str(tmp_path), ["track_id"]), zip([*names, "z.csv.gz"])
    )
    assert list_files(spark, str(tmp_path)).count == 5


def test_single_file_path_excludes_sibling_files(spark, tmp_path):
    write_files(tmp_path, {"a.csv": f"{HEADER}\n1,a,", "b.csv": f"{HEADER}\n2,b,"})
    assert_rows_equal(read_listens(spark, f"file:{tmp_path}/a.csv"), [(1, "a", None)])


@pytest.mark.parametrize("name", ["a.csv", "a.csv.gz"])
def test_multiline_csv_is_split_without_data_loss(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(csv_folder, "PART_BYTES", 37)
    tracks = ["plain", "two\nlines", 'a "b",\r\n\nc\n', "", None, "é" * 50]
    rows = [(i, tracks[i % 6], None)[: 2 + (i % 7 > 0)] for i in range(200)]
    data = to_csv_text(LISTENS, rows, quoting=csv.QUOTE_NOTNULL).encode()
    (tmp_path / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    columns = ["position", "user_id", "track_id"]
    actual = read_listens(spark, str(tmp_path), columns, keep_empty_text=True).collect()
    assert [row[1:] for row in sorted(actual)] == [row[:2] for row in rows]


def test_every_invalid_file_is_reported(spark, tmp_path):
    files = {"good.csv": HEADER, "narrow.csv": "USER_ID,track_id\n", "zero.csv": ""}
    files |= {"blob.csv": "x" * 200_000, "open.csv": f'{HEADER}\n1,"a,\n2,b,\n'}
    files["wide.csv"] = f"{HEADER}\n1,a,\n2,Hello, World,"
    (tmp_path / "binary.csv").write_bytes(b"\xff\xfe\xfa")
    with pytest.raises(InvalidInput) as exc_info:
        read_listens(spark, write_files(tmp_path, files))
    binary, blob, missing_columns, unclosed_quote, extra_fields, empty = (
        exc_info.value.problems
    )
    assert binary.startswith(f"{tmp_path}/binary.csv: unreadable")
    assert blob.startswith(f"{tmp_path}/blob.csv: unreadable")
    assert (
        missing_columns == f"{tmp_path}/narrow.csv: missing columns listen_time,user_id"
    )
    assert unclosed_quote == f"{tmp_path}/open.csv: a quote is not closed"
    assert extra_fields == f"{tmp_path}/wide.csv: too wide: 2,Hello, World,"
    assert empty == f"{tmp_path}/zero.csv: empty"


def test_file_replaced_after_listing_is_rejected(spark, tmp_path):
    listing = list_files(spark, write_files(tmp_path, {"a.csv": HEADER}))
    write_files(tmp_path, {"a.csv": f"{HEADER}\n1,sent again,"})
    with pytest.raises(InvalidInput, match="a.csv: changed since it was listed"):
        read_csv_files(listing, LISTENS)


def test_missing_folder_raises_invalid_input(spark, tmp_path):
    with pytest.raises(InvalidInput) as exc_info:
        read_listens(spark, f"{tmp_path}/absent")
    assert exc_info.value.problems == [f"{tmp_path}/absent: no CSV files"]


def test_malformed_record_fails_read_unless_tolerant(spark, tmp_path, caplog):
    folder = write_files(tmp_path, {"a.csv": f'{HEADER}\n1,a,soon\n2,b,,\n"","",""'})
    with pytest.raises(InvalidInput, match="listen_time is not a timestamp_ntz: soon"):
        read_listens(spark, folder)
    caplog.clear()
    assert_rows_equal(
        read_listens(spark, folder, tolerant=True), [(1, "a", None), (None, None, None)]
    )
    assert "soon" in caplog.text and "too wide: 2,b,," in caplog.text


def test_export_overwrites_existing_files_only_on_success(spark, tmp_path):
    folder = f"{tmp_path}/export"
    export_csv(spark.range(4, numPartitions=4), folder)
    names = [' "quoted", padded ', "two\nlines\\"]
    export_csv(
        spark.createDataFrame([(name,) for name in names], "name string"), folder
    )
    with pytest.raises(Exception, match="no disk"):
        export_csv(
            spark.range(1).select(F.raise_error("no disk").cast("string")), folder
        )

    actual = []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            actual += [record["name"] for record in csv.DictReader(csv_file)]
    assert sorted(actual) == names


@pytest.mark.parametrize(
    ("newest", "expected"),
    [("b.csv", ["b.csv"]), ("part-0-y-c0.csv", ["part-0-y-c0.csv", "part-1-y-c0.csv"])],
)
def test_latest_export_is_last_modified_file_and_sibling_parts(
    spark, tmp_path, newest, expected
):
    names = ["a.csv", "b.csv", "part-0-x-c0.csv", "part-0-y-c0.csv", "part-1-y-c0.csv"]
    write_files(
        tmp_path, {name: to_csv_text(TOP_SONGS, [["day", name]]) for name in names}
    )
    for name in set(names) - {newest}:
        os.utime(tmp_path / name, (10, 10))
    write_files(
        tmp_path, {"_SUCCESS": "", "empty.csv": "", "log.txt": "newer, but no export"}
    )
    actual_df = read_latest_export(spark, str(tmp_path)).select("track_id")
    assert_rows_equal(actual_df, [(name,) for name in expected])


def test_landing_folder_includes_empty_and_unreadable_files(spark, tmp_path):
    files = {
        "drop-07/songs/a b/é.csv": "é",
        "drop-8/users/a.csv": "",
        "notes/a/b.txt": "x",
    }
    write_files(tmp_path, files)
    (tmp_path / "drop-8/users/b.csv").write_bytes(b"\xff")
    for path in tmp_path.rglob("*.csv"):
        os.utime(path, (30, 30))
    modified_at = datetime(1970, 1, 1, 0, 0, 30)
    expected = [
        ("drop-07/songs/a b/é.csv", 7, "songs", 2, modified_at, "é"),
        ("drop-8/users/a.csv", 8, "users", 0, modified_at, ""),
        ("drop-8/users/b.csv", 8, "users", 1, modified_at, None),
    ]
    assert_rows_equal(read_landing_folder(spark, str(tmp_path)), expected)


def test_archive_keeps_both_files_on_name_collision(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "new", "same.csv": "same", "x y/b.csv": "b"}
    )
    archive_dir = write_files(tmp_path / "done", {"a.csv": "old", "same.csv": "same"})
    archive.Archive(spark, input_dir, archive_dir).store(
        list_files(spark, input_dir).files
    )
    assert read_files(input_dir) == {}
    assert sorted(read_files(archive_dir).values()) == ["b", "new", "old", "same"]


def test_file_replaced_during_a_run_is_not_archived(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": "a", "b.csv": "b"})
    archive_dir = f"{tmp_path}/done"
    loaded_files = list_files(spark, input_dir).files
    write_files(input_dir, {"b.csv": "sent again"})
    archive.Archive(spark, input_dir, archive_dir).store(loaded_files)
    assert (read_files(archive_dir), read_files(input_dir)) == (
        {"a.csv": "a"},
        {"b.csv": "sent again"},
    )


def test_archive_resume_moves_only_loaded_files(spark, tmp_path, monkeypatch):
    input_dir = write_files(tmp_path / "in", {"a.csv": "a", "b.csv": "b"})
    archive_dir = f"{tmp_path}/done"
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=STOP_MESSAGE
    ):
        patch.setattr(archive, "move_files", stop)
        archive.Archive(spark, input_dir, archive_dir).store(
            list_files(spark, input_dir).files
        )
    write_files(input_dir, {"b.csv": "sent again", "c.csv": "c"})
    archive.Archive(spark, input_dir, archive_dir).resume()
    assert read_files(archive_dir) == {"a.csv": "a"}
    assert read_files(input_dir) == {"b.csv": "sent again", "c.csv": "c"}


def test_archive_inside_input_folder_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        archive.Archive(spark, f"{tmp_path}/in", f"file:{tmp_path}/in/archived")
