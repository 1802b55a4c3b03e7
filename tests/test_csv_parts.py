"""Tests that reading a CSV file in splits returns its exact records for any split boundaries."""

import csv
import gzip
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from spintally.files.csv_file import CsvParser
from spintally.files.folder import Folder

COLUMNS = ["number", "first", "second"]

EDGE_CASE_TEXT = st.lists(
    st.sampled_from(["\n", "\r\n", ",", '"', "a", "1,b,c\n"])
).map("".join)


def round_trip_in_splits(
    path: Path, records: list[tuple], split_bytes: int
) -> list[tuple]:
    """Write records as CSV and read them back split by split as (parse error, *fields) tuples."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows([COLUMNS, *records])
    is_gzipped = path.suffix == ".gz"
    data = buffer.getvalue().encode()
    file_size = path.write_bytes(gzip.compress(data) if is_gzipped else data)
    folder = Folder(fs.LocalFileSystem(), str(path.parent))
    parser = CsvParser(
        folder, COLUMNS, COLUMNS, keep_empty_text=False, part_bytes=split_bytes
    )
    return [
        (row["fault"], *(row[column] or "" for column in COLUMNS))
        for split_index in range(
            1 if is_gzipped else (file_size - 1) // split_bytes + 1
        )
        for batch in parser.parse(
            path.name, file_size, path.stat().st_mtime_ns, split_index
        )
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("name", ["plain.csv", "packed.csv.gz"])
def test_multiline_fields_are_not_parsed_as_separate_records(tmp_path, name):
    records = [(str(index), "one, two, three\n" * 200, "end") for index in range(150)]
    assert round_trip_in_splits(tmp_path / name, records, 50_000) == [
        (None, *record) for record in records
    ]


@given(
    st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), max_size=8), st.integers(5, 60)
)
@settings(deadline=None, database=None)
def test_round_trips_arbitrary_fields_at_any_split_size(
    tmp_path_factory, field_pairs, split_bytes
):
    records = [(str(index), *fields) for index, fields in enumerate(field_pairs)]
    path = tmp_path_factory.getbasetemp() / "awkward.csv"
    assert round_trip_in_splits(path, records, split_bytes) == [
        (None, *record) for record in records
    ]
