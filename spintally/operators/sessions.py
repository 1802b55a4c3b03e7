"""Skew-aware sessionization and track transitions for user listens.

A regular user's listens are sorted in one task, which takes a single shuffle. A hot user's listens
are bucketed into time slots the length of the session timeout. A slot never contains more than one
session, so slots can be processed independently, and there are only 48 a day regardless of volume.

A span is an interval of user activity: `session_start`, `session_end` and a `listens` count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spintally.functions.times import interval_seconds, time_bucket_index
from spintally.operators.filters import filter_not_null
from spintally.operators.skew import split_hot_keys
from spintally.schemas import LISTENS

SESSION_TIMEOUT_SECONDS = 1800

_SESSION_KEY = ("user_id", "session_no")


def build_sessions_with_tracks(listens: DataFrame) -> DataFrame:
    """Build numbered sessions per user, with their `distinct_tracks` and `first_track_id`."""
    regular_df, hot_df = split_hot_keys(
        filter_not_null(listens, "user_id", "listen_time"), ["user_id"]
    )
    listen_time = F.col("listen_time")
    regular_spans = regular_df.withColumns(
        {"session_start": listen_time, "session_end": listen_time, "listens": F.lit(1)}
    )
    slot_sessions = _number_sessions(aggregate_slot_spans(hot_df)).select(
        *_SESSION_KEY, "slot"
    )
    hot_spans = aggregate_slot_spans(hot_df, "track_id").join(
        slot_sessions, ["user_id", "slot"]
    )
    return _aggregate_session_tracks(_number_sessions(regular_spans)).unionByName(
        _aggregate_session_tracks(hot_spans)
    )


def aggregate_slot_spans(listens: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate listens into spans, grouped by user, `slot` and `group_cols`."""
    return (
        filter_not_null(listens, "user_id", "listen_time")
        .groupBy("user_id", _time_slot(), *group_cols)
        .agg(
            F.min("listen_time").alias("session_start"),
            F.max("listen_time").alias("session_end"),
            F.count("*").alias("listens"),
        )
    )


def merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    """Merge the spans of each session into a single span."""
    return (
        _number_sessions(spans)
        .groupBy(*_SESSION_KEY)
        .agg(*_span_aggregates())
        .drop("session_no")
    )


def add_next_play(listens: DataFrame) -> DataFrame:
    """Add the session's `next_track_id` and the `gap` to it, dropping duplicate or incomplete listens.

    Both columns are null for the last play of a session. Timestamp ties are ordered by track ID.
    """
    regular_df, hot_df = split_hot_keys(
        filter_not_null(listens, *LISTENS).select(*LISTENS), ["user_id"]
    )
    window = Window.partitionBy("user_id", "slot").orderBy("listen_time", "track_id")
    next_play_cols = {
        "next_track_id": F.lead("track_id").over(window),
        "gap": F.lead("listen_time").over(window) - F.col("listen_time"),
    }
    gap = F.col("gap")
    next_track = F.col("next_track_id")
    is_duplicate = gap.eqNullSafe(interval_seconds(0)) & (
        next_track == F.col("track_id")
    )
    is_same_session = gap <= interval_seconds(SESSION_TIMEOUT_SECONDS)
    return (
        regular_df.unionByName(_assign_time_slots(hot_df), allowMissingColumns=True)
        .withColumns(next_play_cols)
        .filter(F.col("borrowed").isNull() & ~is_duplicate)
        .select(
            *LISTENS,
            *(
                F.when(is_same_session, F.col(name)).alias(name)
                for name in next_play_cols
            ),
        )
    )


def _time_slot() -> Column:
    return time_bucket_index(F.col("listen_time"), SESSION_TIMEOUT_SECONDS).alias(
        "slot"
    )


def _assign_time_slots(listens: DataFrame) -> DataFrame:
    """Assign distinct listens a `slot`, copying in the next slot's first listen as `borrowed`."""
    lookahead_df = (
        listens.groupBy("user_id", (_time_slot() - 1).alias("slot"))
        .agg(F.min(F.struct("listen_time", "track_id")).alias("first"))
        .select("user_id", "slot", "first.*", F.lit(True).alias("borrowed"))
    )
    return (
        listens.distinct()
        .select("*", _time_slot())
        .unionByName(lookahead_df, allowMissingColumns=True)
    )


def _number_sessions(spans: DataFrame) -> DataFrame:
    """Add a one-based `session_no` per user. Spans may be adjacent, overlapping or nested."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("session_start") - max_previous_end <= interval_seconds(
        SESSION_TIMEOUT_SECONDS
    )
    return (
        spans.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(window).cast("int"))
        .drop("opens")
    )


def _span_aggregates() -> Sequence[Column]:
    """Return the aggregate expressions that merge multiple spans into one."""
    return (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("listens").alias("listens"),
    )


def _aggregate_session_tracks(spans: DataFrame) -> DataFrame:
    """Aggregate spans with a `session_no` and a single `track_id` into one row per session."""
    first_play = F.min(
        F.when(F.col("track_id").isNotNull(), F.struct("session_start", "track_id"))
    )
    return (
        spans.groupBy(*_SESSION_KEY, "track_id")
        .agg(*_span_aggregates())
        .groupBy(*_SESSION_KEY)
        .agg(
            *_span_aggregates(),
            F.count("track_id").alias("distinct_tracks"),
            first_play["track_id"].alias("first_track_id"),
        )
    )
