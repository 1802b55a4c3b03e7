"""Streaming sessionization of listens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.times import SECONDS_PER_DAY, interval_seconds
from spintally.operators.sessions import (
    SESSION_TIMEOUT_SECONDS,
    merge_spans_into_sessions,
    aggregate_slot_spans,
)
from spintally.schemas import Schema
from spintally.sinks.change_table import ChangeTable
from spintally.sinks.table import NULL_PARTITION, Partitioning, StoredTable
from spintally.streaming.runner import process_new_rows
from spintally.workspace import materialize

_SESSIONS: Schema = {
    "user_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "listens": "bigint",
}

# A session up to this duration can only be extended by a listen within a day of its start.
_SHORT_SECONDS = SECONDS_PER_DAY - SESSION_TIMEOUT_SECONDS


def keep_sessions(listens: DataFrame, folder: str) -> StoredTable:
    """Maintain one row per session, extending or merging sessions when late listens arrive.

    Spark's built-in session windows require a watermark and drop late listens, so the table itself
    serves as the state. Sessions are partitioned by start date, except that the few lasting about a
    day or more go in the null partition. A listen can therefore only affect sessions in that
    partition or in partitions within a day of it. Of those, only sessions of the batch's users are
    shuffled, and only changed sessions are written.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    day_partitioning = Partitioning(
        "day", F.when(end - start <= interval_seconds(_SHORT_SECONDS), F.to_date(start))
    )
    key_columns = ["user_id", "session_start"]
    table = ChangeTable(
        listens.sparkSession,
        f"{folder}/sessions",
        _SESSIONS,
        key_columns,
        day_partitioning,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans = materialize(aggregate_slot_spans(batch_df).select(*_SESSIONS))
        shifted_starts = F.array(
            *(
                start + interval_seconds(day_offset * SECONDS_PER_DAY)
                for day_offset in (-1, 0, 1)
            )
        )
        candidate_starts = spans.select(
            F.explode(shifted_starts).alias("session_start")
        )
        candidate_partitions = table.partitions_met_by(
            candidate_starts.withColumn("session_end", start)
        ) | {NULL_PARTITION}
        existing_sessions = table.read(
            candidate_partitions, among=spans.select("user_id").distinct()
        )
        table.revise(
            existing_sessions,
            merge_spans_into_sessions(existing_sessions.unionByName(spans)),
            batch_id,
        )

    process_new_rows(listens, folder, process_batch)
    return table
