"""Parse one split of a CSV file inside a task, matching columns by header name.

Spark's built-in reader maps columns by position, skips some file names, does not report records
with extra fields, and cannot split files with multiline fields. This module is pickled by value,
so executors do not need the package installed.
"""

import csv
import io
import re
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle

from spintally.files.folder import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)$"

# Other read errors may be transient, so they fail the task unless decompression could be the cause.
_READ_ERRORS = (
    FileNotFoundError,
    PermissionError,
    UnicodeDecodeError,
    csv.Error,
    pa.ArrowInvalid,
)

_QUOTED_PATTERN = re.compile(rb'"[^"]*"')
_REST_OF_FIELD_PATTERN = re.compile(rb'(?:[^"]++|"")*+"(?:[,\r\n]|\Z)')

# Fields up to this size are never split. A split inside a longer field makes the file invalid.
_LOOK_AHEAD_BYTES = 2**17


class InvalidFileError(Exception):
    """Raised when an entire file is unusable."""


class CsvParser(NamedTuple):
    """Parser that checks headers for the `required` columns and reads the `wanted` subset as text.

    An empty field is null, unless it is quoted and `keep_empty_text` is set.
    """

    folder: Folder
    required: Sequence[str]
    wanted: Sequence[str]
    keep_empty_text: bool
    part_bytes: int

    @property
    def schema(self) -> pa.Schema:
        """Output schema. `position` orders records per `file`; a file-level `fault` has none."""
        metadata_fields = {
            "file": pa.string(),
            "position": pa.int64(),
            "fault": pa.string(),
        }
        return pa.schema(metadata_fields | dict.fromkeys(self.wanted, pa.string()))

    def parse(
        self, name: str, size_bytes: int, modified_ns: int, split: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the records in one split of a listed file. Compressed files only have split 0."""
        read_errors = (
            (*_READ_ERRORS, OSError)
            if re.search(COMPRESSED_SUFFIX_PATTERN, name)
            else _READ_ERRORS
        )
        try:
            header = self._header(name)
            for start, chunk in self._pieces(name, split, len(header)):
                yield from self._records(name, header, start, chunk).to_batches()
            if not self.folder.is_as_listed(name, size_bytes, modified_ns):
                raise InvalidFileError("changed since it was listed")
        except (InvalidFileError, *read_errors) as error:
            message = (
                str(error)
                if isinstance(error, InvalidFileError)
                else f"unreadable ({error})"
            )
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "fault": message}], self.schema
            )

    def _open(self, name: str) -> io.BufferedReader:
        filesystem = self.folder.system
        opener = (
            filesystem.open_input_stream
            if re.search(COMPRESSED_SUFFIX_PATTERN, name)
            else filesystem.open_input_file
        )
        return io.BufferedReader(opener(self.folder.path(name)))

    def _header(self, name: str) -> list[str]:
        with io.TextIOWrapper(
            self._open(name), encoding="utf-8-sig", newline=""
        ) as stream:
            header = next(filter(None, csv.reader(stream)), [])
        if missing := sorted(set(self.required) - set(header)):
            raise InvalidFileError(
                f"missing columns {','.join(missing)}" if header else "empty"
            )
        return header

    def _pieces(
        self, name: str, split: int, num_cols: int
    ) -> Iterator[tuple[int, bytes]]:
        """Yield (byte offset, chunk) pairs aligned to record boundaries."""
        with self._open(name) as stream:
            if re.search(COMPRESSED_SUFFIX_PATTERN, name):
                start, lookahead = 0, b""
                while chunk := lookahead + stream.read(self.part_bytes):
                    tail, lookahead = _read_to_record_boundary(stream, num_cols)
                    yield start, chunk + tail
                    start += len(chunk) + len(tail)
                return
            start = (
                _find_next_split_offset(stream, split * self.part_bytes, num_cols)
                if split
                else 0
            )
            end = _find_next_split_offset(
                stream, (split + 1) * self.part_bytes, num_cols
            )
            stream.seek(start)
            yield start, stream.read(end - start)

    def _records(
        self, name: str, header: list[str], start: int, chunk: bytes
    ) -> pa.Table:
        table, invalid_rows = self._split(header, chunk)
        short_rows = [row for row in invalid_rows if row.actual_columns < len(header)]
        wide_rows = [row for row in invalid_rows if row.actual_columns > len(header)]
        invalid_indices = [row.number - 1 for row in invalid_rows]
        indices = np.delete(np.arange(len(table) + len(invalid_rows)), invalid_indices)
        if short_rows:
            padded = (
                row.text + "," * (len(header) - row.actual_columns)
                for row in short_rows
            )
            table = pa.concat_tables(
                [table, self._split(header, "\n".join(padded).encode())[0]]
            )
            indices = np.append(indices, [row.number - 1 for row in short_rows])

        metadata = [
            pa.repeat(name, len(table)),
            start + indices,
            pa.nulls(len(table), pa.string()),
        ]
        valid_rows = pa.table([*metadata, *table.columns[1:]], schema=self.schema)
        error_rows = [
            {
                "file": name,
                "position": start + row.number - 1,
                "fault": f"too wide: {row.text}",
            }
            for row in wide_rows
        ]
        data_rows = valid_rows if start else valid_rows[1:]
        return pa.concat_tables(
            [data_rows, pa.Table.from_pylist(error_rows, self.schema)]
        )

    def _split(self, header: list[str], chunk: bytes) -> tuple[pa.Table, list]:
        """Return a table of the first and `wanted` columns, plus rows with the wrong field count.

        A sentinel record is appended to detect an unclosed quote, which would consume it.
        """
        invalid_rows = []

        def collect_invalid(row: arrow_csv.InvalidRow) -> str:
            invalid_rows.append(row)
            return "skip"

        col_ids = [str(index) for index in range(len(header))]
        data = chunk + b"\n\0" + b"," * (len(header) - 1)
        table = arrow_csv.read_csv(
            pa.BufferReader(data),
            arrow_csv.ReadOptions(
                use_threads=False, block_size=len(data), column_names=col_ids
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=collect_invalid
            ),
            arrow_csv.ConvertOptions(
                include_columns=[
                    "0",
                    *(col_ids[header.index(name)] for name in self.wanted),
                ],
                column_types=dict.fromkeys(col_ids, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=not self.keep_empty_text,
            ),
        )
        if table.column(0)[-1:].to_pylist() != ["\0"]:
            raise InvalidFileError("a quote is not closed")
        return table[:-1], invalid_rows


def _find_next_split_offset(
    stream: io.BufferedReader, offset: int, num_cols: int
) -> int:
    return stream.seek(min(offset, stream.raw.size())) + len(
        _read_to_record_boundary(stream, num_cols)[0]
    )


def _read_to_record_boundary(
    stream: io.BufferedReader, num_cols: int
) -> tuple[bytes, bytes]:
    """Return the bytes through the next line that is a complete record, and the lookahead bytes.

    A line inside a quoted field can also look like a record. In that case the next unescaped quote
    closes the field, so it is followed by a comma or a line ending.
    """
    buffer = bytearray(stream.readline())
    end = len(buffer)
    buffer += stream.readline()
    while end < len(buffer):
        line_start = end
        end = buffer.find(b"\n", end) + 1 or len(buffer)
        if len(buffer) < end + _LOOK_AHEAD_BYTES:
            buffer += stream.read(_LOOK_AHEAD_BYTES) + stream.readline()
        outside_quotes = _QUOTED_PATTERN.sub(b"", buffer[line_start:end])
        looks_complete = (
            b'"' not in outside_quotes and outside_quotes.count(b",") >= num_cols // 2
        )
        if looks_complete and not _REST_OF_FIELD_PATTERN.match(
            buffer, end, end + _LOOK_AHEAD_BYTES
        ):
            break
    return bytes(buffer[:end]), bytes(buffer[end:])
