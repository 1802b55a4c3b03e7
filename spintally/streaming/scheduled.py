"""Scheduled song charts: one run every 15 minutes, covering only that interval's arrivals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.times import time_bucket_index, time_bucket_start
from spintally.kpis.songs import report_date, get_top_songs
from spintally.operators.filters import filter_not_null
from spintally.operators.ranking import latest_per_key
from spintally.schemas import LISTENS, SONG_KEY, SONG_TOTALS, Schema
from spintally.session import run_concurrently
from spintally.sinks.change_table import ChangeTable
from spintally.sinks.table import Partitioning, StoredTable, by_month
from spintally.streaming.runner import process_new_rows
from spintally.workspace import materialize

RUN_INTERVAL_SECONDS = 15 * 60

_RUN_CHARTS: Schema = {**SONG_TOTALS, "run_start": "timestamp_ntz"}


def keep_run_charts(listens: DataFrame, songs: DataFrame, folder: str) -> StoredTable:
    """Maintain metrics per track and day from the latest run in which the track charted.

    A run covers the listens whose `arrived_at` falls in one 15-minute interval, so a late file
    overwrites a day's metrics even with lower values; `songs.keep_song_totals` accumulates them
    instead. All runs in a batch are ranked together, and a run that spans batches is recomputed
    from its stored listens, so the result does not depend on when the job is started.
    """
    spark = listens.sparkSession
    month_partitioning = by_month("report_date")
    run_start = time_bucket_start(F.col("run"), RUN_INTERVAL_SECONDS).alias("run_start")
    day_partitioning = Partitioning("run_day", F.to_date(run_start), order=["run"])
    listens_table = StoredTable(
        spark, f"{folder}/run_listens", {"run": "bigint", **LISTENS}, day_partitioning
    )
    chart_table = ChangeTable(
        spark,
        f"{folder}/run_charts",
        _RUN_CHARTS,
        ["run_start", *SONG_KEY],
        month_partitioning,
    )
    table = ChangeTable(
        spark, f"{folder}/song_kpis", _RUN_CHARTS, SONG_KEY, month_partitioning
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_keys = batch_df.select("run", report_date()).distinct()
        append_listens = partial(listens_table.append, batch_df, batch_id)
        _, affected_runs = run_concurrently(
            spark, append_listens, partial(materialize, run_keys)
        )
        affected_days, affected_months, run_bounds = run_concurrently(
            spark,
            partial(listens_table.partitions_of, affected_runs),
            partial(table.partitions_of, affected_runs),
            affected_runs.agg(F.min("run"), F.max("run")).first,
        )
        # Only literal bounds are pushed down to the scan, where they skip those days' other runs.
        listens_in_range = listens_table.read(affected_days).filter(
            F.col("run").between(*run_bounds)
        )
        affected_listens = listens_in_range.select("*", report_date()).join(
            affected_runs, affected_runs.columns, "left_semi"
        )
        top_songs = (
            get_top_songs(affected_listens, songs, ["run"])
            .select(*SONG_TOTALS, run_start)
            .distinct()
        )
        chart_table.revise(
            chart_table.read(
                affected_months, affected_runs.select(run_start, "report_date")
            ),
            top_songs,
            batch_id,
        )

        changed_keys = chart_table.changed_keys(affected_months, batch_id).select(
            *SONG_KEY
        )
        latest_metrics = latest_per_key(
            chart_table.read(affected_months, changed_keys), SONG_KEY, ["run_start"]
        )
        table.revise(
            table.read(affected_months, changed_keys), latest_metrics, batch_id
        )

    run_index = time_bucket_index(F.col("arrived_at"), RUN_INTERVAL_SECONDS).alias(
        "run"
    )
    valid_listens = filter_not_null(listens, "track_id", "listen_time").select(
        run_index, *LISTENS
    )
    process_new_rows(valid_listens, folder, process_batch)
    return table
