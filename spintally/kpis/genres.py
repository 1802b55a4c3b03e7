"""Daily KPIs per genre.

A listen is counted once per catalogue row for its track, and the join on `track_id` is null-safe.
`scope` lists additional key columns, present in all inputs, used to aggregate each delivery
separately.

The computation has three stages, which streaming jobs reuse: track counts, genre sums, and KPIs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spintally.functions.times import listen_date
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import join_on
from spintally.operators.ranking import most_frequent_with_count
from spintally.schemas import GENRE_KEY, GENRE_KPIS, Schema, select_fields

TRACK_COUNTS_SCHEMA: Schema = {
    "listen_date": "date",
    "track_id": "string",
    "listens": "bigint",
}

GENRE_SUMS_SCHEMA: Schema = {
    **select_fields(GENRE_KPIS, *GENRE_KEY, "listen_count"),
    "timed_listens": "bigint",
    "played_ms": "double",
    "most_popular_track_id": "string",
    "top_listens": "bigint",
}


def genre_kpis(
    listens: DataFrame, songs: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each genre's daily listen count, listen share, mean track duration and top track."""
    sums = compute_genre_sums(count_daily_track_listens(listens, scope), songs, scope)
    return compute_genre_kpis_from_sums(sums, scope)


def count_daily_track_listens(
    listens: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count listens per day and track.

    These counts are the only listen data the KPIs need, and are additive across batches.
    """
    return (
        filter_not_null(listens, "listen_time")
        .groupBy(*scope, listen_date(), "track_id")
        .agg(F.count("*").alias("listens"))
    )


def compute_genre_sums(
    track_counts: DataFrame,
    songs: DataFrame,
    scope: Sequence[str] = (),
    total: str = "listens",
) -> DataFrame:
    """Aggregate the output of `count_daily_track_listens` into `GENRE_SUMS_SCHEMA` rows.

    Tracks missing from the catalogue are counted under the null genre. If `track_counts` covers
    a single batch, `total` names the column that holds each count's running total.
    """
    listings = songs.groupBy(*scope, "track_id", "track_genre").agg(
        F.count("*").alias("listings"),
        F.count("duration_ms").alias("timed_listings"),
        F.sum(F.col("duration_ms").cast("double")).alias("listed_ms"),
    )
    listens = F.col("listens")
    listing_count = F.coalesce("listings", F.lit(1))
    joined = join_on(
        track_counts, listings, [*scope, "track_id"], "left", match_nulls=True
    )
    track_sums = joined.withColumns(
        {
            "listen_count": listens * listing_count,
            "timed_listens": listens * F.col("timed_listings"),
            "played_ms": listens * F.col("listed_ms"),
            "most_popular_track_id": F.col("track_id"),
            "top_listens": F.col(total) * listing_count,
        }
    )
    return fold_genre_sums(track_sums, scope)


def fold_genre_sums(sums: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates into one `GENRE_SUMS_SCHEMA` row per day and genre."""
    track_col = "most_popular_track_id"
    count_col = "top_listens"
    return sums.groupBy(*scope, *GENRE_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("listen_count", "timed_listens", "played_ms")
        ),
        *most_frequent_with_count(
            F.col(track_col), F.col(count_col), track_col, count_col
        ),
    )


def compute_genre_kpis_from_sums(
    sums: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the genre KPIs from `GENRE_SUMS_SCHEMA` rows that cover whole days.

    Listens of tracks with no catalogue row or no genre produce no output row but are included in
    `total_listens`, so a day's `popularity_index` values may sum to less than 1.
    """
    daily_total = F.sum("listen_count").over(Window.partitionBy(*scope, "listen_date"))
    kpis = sums.withColumn("total_listens", daily_total).withColumns(
        {
            "popularity_index": F.col("listen_count") / F.col("total_listens"),
            "average_duration": F.try_divide("played_ms", "timed_listens") / 1000,
        }
    )
    return filter_not_null(kpis, "track_genre", "most_popular_track_id").select(
        *scope, *GENRE_KPIS
    )
