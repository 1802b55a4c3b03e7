"""Listening behaviour reports: skip rates, track co-occurrence and track transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.dimensions import get_track_durations
from spintally.functions.times import listen_date
from spintally.operators.cooccurrence import find_top_cooccurring_items
from spintally.operators.filters import filter_not_null
from spintally.operators.graphs import page_rank
from spintally.operators.joins import lookup_join
from spintally.operators.sessions import add_next_play
from spintally.schemas import LISTENS

SKIP_THRESHOLD_MS = 30_000


def skip_rates(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute how often each track is skipped within 30 seconds or played to completion.

    Only plays followed by another in the same session can be classified. `completions` is null
    when the track's duration is unknown.
    """
    gap_ms = F.col("gap_ms")
    plays = add_next_play(listens).select(
        "track_id", (F.col("gap") * 1000).cast("bigint").alias("gap_ms")
    )
    followed_plays = F.count(gap_ms)
    skips = F.count_if(gap_ms < SKIP_THRESHOLD_MS)
    completions = F.when(
        F.count("duration_ms") > 0, F.count_if(gap_ms >= F.col("duration_ms"))
    )
    return (
        lookup_join(
            plays, get_track_durations(songs), ["track_id"], "left", skew_of=listens
        )
        .groupBy("track_id")
        .agg(
            F.count("*").alias("plays"),
            followed_plays.alias("followed_plays"),
            skips.alias("skips"),
            F.try_divide(skips, followed_plays).alias("skip_rate"),
            completions.alias("completions"),
        )
    )


def co_listened_tracks(listens: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each track's most similar tracks, based on co-occurrence per user and day."""
    basket_cols = ["user_id", "listen_date"]
    basket_items = filter_not_null(listens, *LISTENS).select(
        "user_id", listen_date(), F.col("track_id").alias("item")
    )
    return find_top_cooccurring_items(basket_items, basket_cols, top_n).toDF(
        "track_id", "position", "partner_id", "shared_baskets", "similarity"
    )


def track_flow_rank(listens: DataFrame) -> DataFrame:
    """Rank tracks by weighted PageRank, using in-session transitions to other tracks as edges."""
    track = F.col("track_id")
    next_track = F.col("next_track_id")
    edges = add_next_play(listens).select(
        track.alias("source"),
        F.coalesce(next_track, track).alias("target"),
        F.when(next_track != track, 1).otherwise(0).alias("weight"),
    )
    sources = filter_not_null(listens, *LISTENS).select(track.alias("source"))
    return page_rank(edges, skew_of=sources).withColumnRenamed("node", "track_id")
