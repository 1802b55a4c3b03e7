"""Read and validate directories of CSV files, matching columns by header name."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spintally.files.csv_file import COMPRESSED_SUFFIX_PATTERN, CsvParser
from spintally.files.folder import Listing
from spintally.schemas import Schema
from spintally.sinks.problem_log import MAX_ECHOED_LINES, log_problems
from spintally.workspace import materialize_with_metrics, new_temp_path

# PLAIN_CSV matches only a `.csv` suffix. ANY_CSV ignores its case and allows a compression suffix.
PLAIN_CSV = r"\.csv\z"
ANY_CSV = rf"(?i:\.csv)({COMPRESSED_SUFFIX_PATTERN}|\z)"

PART_BYTES = 4 * 2**20


class InvalidInput(ValueError):
    """Input files are missing or invalid. `problems` lists the first few errors; all are logged."""

    def __init__(self, problems: list[str]):
        super().__init__(f"invalid input; the first problem: {problems[0]}")
        self.problems = problems


def file_name_matches(pattern: str) -> Column:
    """Return a predicate for listed files whose name matches the regex `pattern`."""
    return F.col("name").rlike(pattern)


def is_nonempty_file() -> Column:
    """Return a predicate for listed files that are not empty."""
    return F.col("size_bytes") > 0


def read_csv_files(
    listing: Listing,
    schema: Schema,
    columns: Sequence[str] | None = None,
    *,
    tolerant: bool = False,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Parse the listed files once and materialize their records in the shared folder.

    Every file must contain the columns in `schema`. Only `columns` are cast and returned; they may
    include `file` and `position` from `parse_csv_files`. Any error is logged and raises
    `InvalidInput`, which is also raised for an empty listing. If `tolerant`, record-level
    errors do not raise: records with too many fields are skipped and failed casts become null.
    """
    if not listing.count:
        raise InvalidInput([f"{listing.path}: no CSV files"])
    columns = list(schema if columns is None else columns)
    parsed = parse_csv_files(
        listing, schema, [n for n in columns if n in schema], keep_empty_text
    )
    problem = F.when(F.col("fault").isNotNull(), F.struct("file", "position", "fault"))
    records, (error_count, record_error_count) = materialize_with_metrics(
        parsed.select(*columns, "usable", problem.alias("problem")),
        F.count("problem"),
        F.count("problem.position"),
    )
    if error_count:
        path = F.concat(F.lit(f"{listing.folder.root}/"), "problem.file").alias("file")
        problems = records.where(F.col("problem").isNotNull()).select(
            path, "problem.fault"
        )
        log_problems(
            problems, new_temp_path(records.sparkSession, "problems"), "invalid input"
        )
        if not tolerant or error_count > record_error_count:
            first_problems = problems.orderBy("file", "fault").take(MAX_ECHOED_LINES)
            raise InvalidInput([f"{file}: {error}" for file, error in first_problems])
    return records.where("usable").select(columns)


def parse_csv_files(
    listing: Listing,
    schema: Schema,
    columns: Sequence[str],
    keep_empty_text: bool = False,
) -> DataFrame:
    """Parse each record into typed `columns`, plus its `file`, `position` and any error (`fault`).

    `usable` is false for rows that represent a record with too many fields or a file-level error;
    the latter have a null position. Tasks parse file splits, so neither file names nor headers are
    collected to the driver.
    """
    parser = CsvParser(
        listing.folder, list(schema), list(columns), keep_empty_text, PART_BYTES
    )

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from parser.parse(**split)

    last_split_index = F.floor(
        F.greatest(F.col("size_bytes") - 1, F.lit(0)) / PART_BYTES
    )
    split_indices = F.sequence(
        F.lit(0),
        F.when(file_name_matches(COMPRESSED_SUFFIX_PATTERN), 0).otherwise(
            last_split_index
        ),
    )
    splits = listing.files.select("*", F.explode(split_indices).alias("part"))
    num_tasks = listing.tasks(PART_BYTES)
    partitioned_splits = splits.repartition(num_tasks) if num_tasks > 1 else splits
    raw_records = partitioned_splits.mapInArrow(
        parse_splits, from_arrow_schema(parser.schema)
    )

    typed_columns = {f"_{name}": _cast_column(name, schema[name]) for name in columns}
    cast_errors = (
        _cast_error_message(name, F.col(f"_{name}"), schema[name]) for name in columns
    )
    return raw_records.withColumns(typed_columns).select(
        *(F.col(f"_{name}").alias(name) for name in columns),
        "file",
        "position",
        F.col("fault").isNull().alias("usable"),
        F.coalesce("fault", *cast_errors).alias("fault"),
    )


def _cast_column(name: str, kind: str) -> Column:
    raw_value = F.col(name)
    if kind in ("int", "bigint"):
        # DataFrame libraries write integers as `42.0` when the column contains nulls.
        return F.coalesce(
            raw_value.try_cast(kind),
            F.regexp_replace(raw_value, r"\.0*\z", "").try_cast(kind),
        )
    return raw_value.try_cast(kind)


def _cast_error_message(name: str, value: Column, kind: str) -> Column:
    cast_failed = (F.col(name) != "") & value.isNull()
    return F.when(cast_failed, F.concat(F.lit(f"{name} is not a {kind}: "), name))
