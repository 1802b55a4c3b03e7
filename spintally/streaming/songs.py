"""Streaming jobs that incrementally update song metrics and charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.kpis import songs as kpis
from spintally.kpis.exports import get_valid_rows, get_rejected_rows
from spintally.operators.filters import filter_not_null
from spintally.operators.merges import replace_by_key, update_by_key
from spintally.operators.ranking import latest_per_key
from spintally.schemas import SONG_KEY, SONG_KPI_STORE, SONG_TOTALS, Schema
from spintally.session import run_concurrently
from spintally.sinks.change_table import ChangeTable
from spintally.sinks.table import StoredTable, by_day, by_month
from spintally.stores import reject_table, song_kpi_table
from spintally.streaming.runner import process_aggregate_updates, process_new_rows

# Sketches take at most 2 kB (a few bytes for most tracks) and have a standard error of 1.6%.
_LISTENER_SKETCH_LG_K = 12

_CHART_ENTRIES: Schema = {
    "report_date": "date",
    "song_id": "bigint",
    "track_id": "string",
    "track_name": "string",
    "track_genre": "string",
    "total_listens": "bigint",
}

# Identifies the export row that last set a key's metrics; null for the table's initial rows.
_EXPORT_LINEAGE: Schema = {"exported_at": "timestamp_ntz", "line_id": "bigint"}


def keep_song_totals(listens: DataFrame, folder: str) -> StoredTable:
    """Maintain the four song metrics per track and day over all listens.

    The streaming state holds running sums and a HyperLogLog sketch of listeners, so a late file
    updates a day's totals without rereading or rewriting earlier rows.
    """
    spark = listens.sparkSession
    path = f"{folder}/totals"
    table = ChangeTable(spark, path, SONG_TOTALS, SONG_KEY, by_day("report_date"))
    approx_unique_users = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", _LISTENER_SKETCH_LG_K)
    )
    totals = kpis.group_by_track_and_day(filter_not_null(listens, "listen_time")).agg(
        kpis.listen_count(),
        kpis.clock_seconds(),
        approx_unique_users.alias("unique_users"),
    )
    process_aggregate_updates(kpis.with_time_metrics(totals), folder, table.upsert)
    return table


def keep_top_songs(listens: DataFrame, songs: DataFrame, folder: str) -> StoredTable:
    """Maintain the daily top songs over all listens, removing songs that no longer rank.

    The streaming state holds one count per track and day. Counts only increase, so a song can enter
    its genre's top three only in a batch that updates its count. Each batch therefore ranks only
    the updated counts against the stored top songs per genre.
    """
    spark = listens.sparkSession
    month_partitioning = by_month("report_date")
    genre_top_table = StoredTable(
        spark, f"{folder}/genre_leaders", _CHART_ENTRIES, month_partitioning
    )
    chart_table = StoredTable(
        spark,
        f"{folder}/chart",
        {**_CHART_ENTRIES, "chart_rank": "int"},
        month_partitioning,
    )

    def upsert_and_rerank(
        existing: DataFrame, updates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return kpis.rank_top_songs_by_genre(replace_by_key(existing, updates, keys))

    def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
        candidates = kpis.rank_top_songs_by_genre(
            kpis.join_listings(updated_counts, songs)
        ).select(*_CHART_ENTRIES)
        genre_top_table.merge(
            candidates, ["report_date", "song_id"], upsert_and_rerank, batch_id
        )
        affected_months = chart_table.partitions_of(updated_counts)
        chart_table.replace(
            kpis.rank_top_songs_by_day(genre_top_table.read(affected_months)),
            affected_months,
            batch_id,
        )

    counts = kpis.group_by_track_and_day(filter_not_null(listens, "listen_time")).agg(
        kpis.listen_count()
    )
    process_aggregate_updates(counts, folder, process_batch)
    return chart_table


def keep_exports_loaded(
    exports: DataFrame, initial: DataFrame, folder: str
) -> StoredTable:
    """Upsert incoming exports into a song KPI table seeded with `initial`.

    Each key records its source export row, so an older export never overwrites a newer one.
    Invalid rows are written to `<folder>/rejects` with the rejection reason.
    """
    spark = exports.sparkSession
    table = song_kpi_table(
        spark, f"{folder}/song_kpis", {**SONG_KPI_STORE, **_EXPORT_LINEAGE}
    )
    quarantine_table = reject_table(spark, f"{folder}/rejects")
    if table.is_empty:
        table.overwrite(
            initial.withColumns(dict.fromkeys(_EXPORT_LINEAGE, F.lit(None)))
        )

    def update_if_newer(
        existing: DataFrame, updates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return update_by_key(existing, updates, keys, newer_by=list(_EXPORT_LINEAGE))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = latest_per_key(
            get_valid_rows(batch_df), SONG_KEY, list(_EXPORT_LINEAGE)
        )
        run_concurrently(
            spark,
            lambda: quarantine_table.append(get_rejected_rows(batch_df), batch_id),
            lambda: table.merge(updates, SONG_KEY, update_if_newer, batch_id),
        )

    process_new_rows(exports, folder, process_batch)
    return table
