"""Idempotent jobs that load exported song KPIs into the keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.kpis.exports import (
    get_failed_exports,
    get_valid_rows,
    get_latest_export,
    get_rejected_rows,
)
from spintally.operators.joins import lookup_join
from spintally.operators.merges import replace_by_key, update_by_key
from spintally.operators.ranking import latest_per_key
from spintally.schemas import SONG_METRICS, SONG_KEY, SONG_KPI_STORE, Schema
from spintally.session import run_concurrently
from spintally.sinks.problem_log import log_problems
from spintally.sinks.table import StoredTable
from spintally.stores import reject_table
from spintally.workspace import materialize

REPLACED_SONG_KPI_SCHEMA: Schema = {**SONG_KPI_STORE, "loaded_from": "timestamp_ntz"}


def upsert_export(
    export: DataFrame, table: StoredTable, empty_keys: bool = False
) -> StoredTable:
    """Upsert the four metrics of each valid row, leaving editor notes and other keys unchanged.

    Invalid rows are skipped and logged under `<table>/skipped`. Valid rows are deduplicated by
    key, keeping the highest `line_id`, or the highest metrics if the export has no such column.
    """
    order_cols = ["line_id"] if "line_id" in export.columns else list(SONG_METRICS)
    valid_rows = get_valid_rows(export, empty_keys)
    rejected_rows = get_rejected_rows(export, empty_keys)
    updates = latest_per_key(valid_rows, SONG_KEY, order_cols).select(
        *SONG_KEY, *SONG_METRICS
    )
    run_concurrently(
        table.spark,
        lambda: log_problems(rejected_rows, f"{table.path}/skipped", "skipped KPI row"),
        lambda: table.merge(updates, SONG_KEY, update_by_key),
    )
    return table


def load_latest_export(exports: DataFrame, table: StoredTable) -> StoredTable:
    """Upsert the latest export in `exports` using `upsert_export`."""
    return upsert_export(get_latest_export(exports), table)


def replace_from_exports(exports: DataFrame, table: StoredTable) -> StoredTable:
    """Load every fully valid export into a song KPI table using delete-then-insert.

    An export with any invalid row is skipped entirely and logged under `<table>/rolled_back`.
    Loading chronologically would leave each key with the rows of its latest export, so only those
    are written, in a single commit regardless of backlog size. A table with
    `REPLACED_SONG_KPI_SCHEMA` also records each row's source export in `loaded_from`.
    """
    failed_exports = materialize(get_failed_exports(exports))
    log_problems(failed_exports, f"{table.path}/rolled_back", "export rolled back")
    valid_exports = lookup_join(
        exports, failed_exports.select("exported_at"), ["exported_at"], "left_anti"
    )
    latest_exports = valid_exports.groupBy(*SONG_KEY).agg(
        F.max("exported_at").alias("exported_at")
    )
    inserts = lookup_join(
        get_valid_rows(valid_exports),
        latest_exports,
        [*SONG_KEY, "exported_at"],
        "left_semi",
        skew_of=exports,
    ).select(
        *SONG_KEY,
        *SONG_METRICS,
        F.lit(None).cast("string").alias("editor_note"),
        F.col("exported_at").alias("loaded_from"),
    )
    return table.merge(inserts.select(*table.schema), SONG_KEY, replace_by_key)


def quarantine_rejects(exports: DataFrame, path: str) -> StoredTable:
    """Write each rejected row of `exports` to quarantine, along with its first invalid field."""
    return reject_table(exports.sparkSession, path).overwrite(
        get_rejected_rows(exports)
    )
