"""Validate and parse untyped song KPI exports before loading them into the keyed table.

An export is the set of rows sharing an `exported_at`. A row is valid if both key fields are
non-empty and all four metrics parse as the table's types; spaces around numbers are ignored. Keys
are compared as exact strings. For exports that distinguish empty strings from null,
`allow_empty_keys` accepts an empty string as a valid key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spintally.functions.parsing import parse
from spintally.operators.filters import filter_not_null
from spintally.operators.ranking import latest_per_key
from spintally.schemas import SONG_METRICS, SONG_KEY, SONG_KPI_STORE, TOP_SONGS

_LOADED_COLUMNS = (*SONG_KEY, *SONG_METRICS)


def get_latest_export(exports: DataFrame) -> DataFrame:
    """Return the rows of the most recent export."""
    # Collecting the timestamp first lets the scan skip the files of all other exports.
    (latest_ts,) = exports.agg(F.max("exported_at").cast("string")).first()
    return exports.filter(
        F.col("exported_at") == F.lit(latest_ts).cast("timestamp_ntz")
    )


def get_valid_rows(exports: DataFrame, allow_empty_keys: bool = False) -> DataFrame:
    """Return valid rows cast to the table's types, dropping song details it does not store."""
    unused_columns = [name for name in TOP_SONGS if name not in _LOADED_COLUMNS]
    typed_columns = {
        name: _parse_field(name, allow_empty_keys) for name in _LOADED_COLUMNS
    }
    return filter_not_null(
        exports.drop(*unused_columns).withColumns(typed_columns), *_LOADED_COLUMNS
    )


def get_rejected_rows(exports: DataFrame, allow_empty_keys: bool = False) -> DataFrame:
    """Return invalid rows unchanged, with their first field error and a `bad_fields` count."""
    errors = F.array_compact(
        F.array(*(_field_error(name, allow_empty_keys) for name in _LOADED_COLUMNS))
    )
    return (
        exports.withColumn("faults", errors)
        .filter(F.size("faults") > 0)
        .select("*", F.col("faults")[0].alias("first"))
        .select(*exports.columns, "first.*", F.size("faults").alias("bad_fields"))
    )


def get_failed_exports(exports: DataFrame) -> DataFrame:
    """Return one row per export containing invalid rows, with `bad_rows` and the first error."""
    error = F.struct("line_id", "bad_column", "bad_value", "reason")
    return (
        get_rejected_rows(exports)
        .groupBy("exported_at")
        .agg(F.count("*").alias("bad_rows"), F.min(error).alias("first"))
        .select("exported_at", "bad_rows", "first.*")
    )


def build_change_log(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the per-key changes that loading all exports in chronological order would make.

    `shrinks` flags loads that overwrite a total with a smaller one, as happens when a run sees only
    late-arriving listens for an earlier day. Each key has at most one row per export.
    """
    updates = latest_per_key(
        get_valid_rows(exports), ["exported_at", *SONG_KEY], ["line_id"]
    )
    history = updates.unionByName(
        stored.select(*_LOADED_COLUMNS), allowMissingColumns=True
    )
    metrics = F.struct(*SONG_METRICS)
    previous = F.col("before")
    key_window = Window.partitionBy(*SONG_KEY).orderBy(F.asc_nulls_first("exported_at"))
    action = F.when(previous.isNull(), "insert").when(previous == metrics, "unchanged")
    with_previous = history.withColumn("before", F.lag(metrics).over(key_window))
    return filter_not_null(with_previous, "exported_at").select(
        "exported_at",
        *SONG_KEY,
        action.otherwise("update").alias("action"),
        previous["total_listens"].alias("old_listens"),
        F.col("total_listens").alias("new_listens"),
        F.coalesce(
            F.col("total_listens") < previous["total_listens"], F.lit(False)
        ).alias("shrinks"),
    )


def _parse_field(name: str, allow_empty_keys: bool) -> Column:
    """Parse a field as its type in the table, returning null if it is missing or malformed."""
    if name in SONG_KEY:
        return F.col(name) if allow_empty_keys else F.nullif(F.col(name), F.lit(""))
    return parse(F.trim(name), SONG_KPI_STORE[name])


def _field_error(name: str, allow_empty_keys: bool) -> Column:
    reason = F.when(F.col(name) != "", "malformed").otherwise("missing")
    error = F.struct(
        F.lit(name).alias("bad_column"),
        F.col(name).alias("bad_value"),
        reason.alias("reason"),
    )
    return F.when(_parse_field(name, allow_empty_keys).isNull(), error)
