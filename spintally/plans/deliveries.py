"""Jobs that process many data drops at once. An invalid drop does not block the others.

`files` has one row per landed file and follows `schemas.LANDING_FILES`.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally import schemas
from spintally.files.hadoop import HadoopFileSystem
from spintally.kpis.genres import genre_kpis
from spintally.kpis.hours import hourly_kpis
from spintally.landing.listing import source_readiness
from spintally.landing.records import (
    get_rejected_listens,
    parse_records,
    parse_fields,
    parse_valid_listens,
)
from spintally.landing.validation import (
    drop_verdicts,
    build_file_report,
    get_invalid_files,
)
from spintally.operators.joins import lookup_join
from spintally.operators.merges import replace_by_key
from spintally.schemas import Schema, select_fields
from spintally.session import run_concurrently
from spintally.sinks.archive import move_files
from spintally.sinks.problem_log import log_problems
from spintally.sinks.table import StoredTable, by_month
from spintally.sources.landing_folder import read_landing_folder
from spintally.sources.tables import read_table, table_path
from spintally.stores import landed_listen_table
from spintally.workspace import materialize

INPUT_FOLDER = "/streams/"
ARCHIVE_FOLDER = "/processed/archived_streams/"

_DROP_KEY = ("drop_id",)

# Columns read by each KPI set. A type mismatch in any of them fails the drop.
_GENRE_INPUT = {
    "streams": select_fields(schemas.LISTENS, "track_id", "listen_time"),
    "songs": select_fields(schemas.SONGS, "track_id", "track_genre", "duration_ms"),
}
_HOURLY_INPUT = {
    "streams": schemas.LISTENS,
    "songs": select_fields(schemas.SONGS, "track_id", "artists"),
    "users": select_fields(schemas.USERS, "user_id", "user_age"),
}

_QUARANTINE_SCHEMA: Schema = {
    "path": "string",
    "modified_at": "timestamp_ntz",
    "record_no": "bigint",
    "reason": "string",
    "raw_line": "string",
}


def register_new_files(spark: SparkSession, landing_folder: str, data_dir: str) -> None:
    """Append unarchived files to `landing_files` in `data_dir`, skipping already registered paths."""
    path = table_path(data_dir, "landing_files")
    new_files = read_landing_folder(spark, landing_folder).filter(
        ~F.col("path").contains(ARCHIVE_FOLDER)
    )
    if HadoopFileSystem(spark, path).exists(path):
        new_files = new_files.join(
            read_table(spark, data_dir, "landing_files"), "path", "left_anti"
        )
    new_files.write.mode("append").parquet(path)


def validate_drops(files: DataFrame, log_folder: str) -> DataFrame:
    """Return whether each drop's KPI run can proceed, and log every invalid file."""
    report = materialize(build_file_report(files))
    log_problems(get_invalid_files(report), log_folder, "invalid file")
    return drop_verdicts(files, report)


def load_genre_kpis_by_drop(files: DataFrame, path: str) -> StoredTable:
    """Upsert daily genre KPIs for each valid drop, and log failed drops to `<path>/failed`."""
    return _load_valid_drops(files, _GENRE_INPUT, genre_kpis, schemas.GENRE_KEY, path)


def load_hourly_kpis_by_drop(files: DataFrame, path: str) -> StoredTable:
    """Upsert hourly KPIs for each valid drop, and log failed drops to `<path>/failed`."""
    return _load_valid_drops(files, _HOURLY_INPUT, hourly_kpis, schemas.HOUR_KEY, path)


def _load_valid_drops(
    files: DataFrame,
    input_schemas: Mapping[str, Schema],
    compute_kpis: Callable[..., DataFrame],
    keys: Sequence[str],
    path: str,
) -> StoredTable:
    """Upsert KPIs per drop, removing failed drops after aggregation to avoid joining file bodies."""

    def find_and_log_failed_drops() -> DataFrame:
        validation_results = drop_verdicts(
            files, build_file_report(files, input_schemas)
        )
        failed_drops = materialize(
            validation_results.filter(~F.col("proceed")).select(*_DROP_KEY, "reason")
        )
        log_problems(failed_drops, f"{path}/failed", "drop failed")
        return failed_drops

    def parse_dataset(dataset: str) -> DataFrame:
        # Materialize so that join planning sees the true size, which the raw files do not reveal.
        return materialize(
            parse_records(files, dataset).select(
                *_DROP_KEY, *parse_fields(input_schemas[dataset])
            )
        )

    spark = files.sparkSession
    failed_drops, *inputs = run_concurrently(
        spark,
        find_and_log_failed_drops,
        *(partial(parse_dataset, dataset) for dataset in input_schemas),
    )
    kpis = compute_kpis(*inputs, scope=_DROP_KEY).join(
        failed_drops, "drop_id", "left_anti"
    )
    table = StoredTable(spark, path, dict(kpis.dtypes), by_month("listen_date"))
    return table.merge(kpis, [*_DROP_KEY, *keys], replace_by_key)


def stack_stream_files(files: DataFrame, path: str) -> StoredTable:
    """Write the valid records from all stream files to a single typed table.

    Rejected files and records are logged to `<path>/left_out`.
    """
    stream_files = files.filter(F.col("dataset") == "streams")
    invalid_files = build_file_report(stream_files).filter(
        ~F.col("missing_columns").eqNullSafe("")
    )
    rejected_df = get_rejected_listens(files).unionByName(
        invalid_files.select(
            "path", F.col("status").alias("reason"), "missing_columns"
        ),
        allowMissingColumns=True,
    )
    table = landed_listen_table(files.sparkSession, path)
    run_concurrently(
        files.sparkSession,
        lambda: log_problems(rejected_df, f"{path}/left_out", "left out"),
        lambda: table.overwrite(parse_valid_listens(files)),
    )
    return table


def quarantine_stream_records(files: DataFrame, path: str) -> StoredTable:
    """Write unparseable stream records to a quarantine table so that producers can fix them."""
    table = StoredTable(
        files.sparkSession, path, _QUARANTINE_SCHEMA, by_month("modified_at")
    )
    return table.overwrite(get_rejected_listens(files))


def archive_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Run `archive_ready_drops` on the current contents of a landing folder.

    Archived files still count as their drop's stream files, so a partially archived drop
    stays ready. File bodies are not read, since renaming does not need them.
    """
    is_archived = F.col("path").contains(ARCHIVE_FOLDER)
    dataset = F.when(is_archived, "streams").otherwise(F.col("dataset"))
    files = read_landing_folder(spark, path).withColumns(
        {"dataset": dataset, "body": F.lit("")}
    )
    return archive_ready_drops(files, path)


def archive_ready_drops(files: DataFrame, landing_folder: str) -> DataFrame:
    """Move the readable stream files of each ready drop under `landing_folder` to its archive.

    Returns each file's `source_path`, final `path`, `moved` flag and `content_bytes` at the final
    path. Rerunning with the same listing completes any remaining moves.
    """
    path = F.col("path")
    readiness = source_readiness(files).select("drop_id", "ready")
    path_prefix = F.concat(F.substring_index(path, INPUT_FOLDER, 1), F.lit("/"))
    is_movable = (
        (F.col("dataset") == "streams")
        & F.col("body").isNotNull()
        & path.contains(INPUT_FOLDER)
        & ~path_prefix.contains(ARCHIVE_FOLDER)
    )
    input_folder_pos = F.instr(path, INPUT_FOLDER)
    archive_path = F.overlay(
        path, F.lit(ARCHIVE_FOLDER), input_folder_pos, len(INPUT_FOLDER)
    )
    moves = lookup_join(
        files.select("drop_id", path, is_movable.alias("movable")), readiness, _DROP_KEY
    ).select(
        path.alias("source"),
        F.when(F.col("ready") & F.col("movable"), archive_path)
        .otherwise(path)
        .alias("target"),
    )
    return move_files(moves, landing_folder, landing_folder).select(
        F.col("source").alias("source_path"),
        F.col("target").alias("path"),
        (F.col("source") != F.col("target")).alias("moved"),
        F.col("size_bytes").alias("content_bytes"),
    )
