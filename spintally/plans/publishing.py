"""Jobs that publish full datasets for downstream consumers."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.times import listen_date
from spintally.kpis.enriched import ENRICHED_LISTENS_SCHEMA, enrich_listens
from spintally.schemas import SONGS
from spintally.session import configured
from spintally.sinks.csv_export import export_csv, read_export
from spintally.sinks.table import StoredTable, by_day
from spintally.workspace import COMPRESSION_SETTINGS

# A task that writes to more date partitions than this produces files too small to read efficiently.
_MAX_DAYS_PER_TASK = 64


def publish_enriched_listens(
    listens: DataFrame, songs: DataFrame, users: DataFrame, path: str
) -> StoredTable:
    """Overwrite the enriched listens table, partitioned by day.

    The joined rows are wide, so they are only reshuffled by day when the history is long.
    """
    spark = listens.sparkSession
    order_cols = ("track_id", "listen_time", "user_id")
    needs_rebalance = _estimate_effective_days(listens) > _MAX_DAYS_PER_TASK
    partitioning = replace(
        by_day("listen_date"), order=order_cols, rebalance=needs_rebalance
    )
    table = StoredTable(spark, path, ENRICHED_LISTENS_SCHEMA, partitioning)
    with configured(spark, COMPRESSION_SETTINGS):
        return table.overwrite(enrich_listens(listens, songs, users))


def publish_catalogue(songs: DataFrame, folder: str) -> DataFrame:
    """Overwrite the catalogue's CSV export and return the data read back from it."""
    export_csv(songs.select(*SONGS), folder)
    return read_export(songs.sparkSession, folder, SONGS)


def _estimate_effective_days(listens: DataFrame) -> float:
    """Return the effective number of days (inverse Simpson index), which discounts sparse dates."""
    count = F.col("count").cast("double")
    daily_counts = listens.groupBy(listen_date()).count()
    return daily_counts.agg(F.sum(count) ** 2 / F.sum(count**2)).first()[0] or 0
