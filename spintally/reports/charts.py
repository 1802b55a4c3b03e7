"""Top-N charts of genres, artists and tracks, excluding listens with a null time or track id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spintally.dimensions import deduplicate_users, get_track_artists, get_track_genres
from spintally.functions.times import listen_date, week_start
from spintally.kpis.genres import count_daily_track_listens
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import lookup_join
from spintally.operators.ranking import top_n_by_row_number, top_n_by_rank
from spintally.workspace import materialize

TREND_DAYS = 7

_COUNTRY_WEEK_KEY = ["country", "week_start"]


def top_genres(listens: DataFrame, songs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most played genres per day. A listen counts towards every genre of its track."""
    chart = _build_daily_chart(
        listens, get_track_genres(songs), "track_genre", top_n, "genre_rank"
    )
    return chart.withColumnRenamed("listen_date", "report_date")


def top_artists(listens: DataFrame, songs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most played artists per day. A listen counts towards every credited artist."""
    return _build_daily_chart(
        listens, get_track_artists(songs), "artist", top_n, "chart_rank"
    )


def _build_daily_chart(
    listens: DataFrame,
    track_labels: DataFrame,
    label_col: str,
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Rank labels from per-track counts, then count unique listeners for the top labels only."""
    group_cols = ["listen_date", label_col]
    totals = (
        count_daily_track_listens(listens)
        .join(track_labels, "track_id")
        .groupBy(*group_cols)
        .agg(F.sum("listens").alias("listens"), F.count("*").alias("tracks"))
    )
    chart = materialize(
        top_n_by_rank(totals, ["listen_date"], "listens", top_n, rank_col)
    )
    top_label_tracks = track_labels.join(
        chart.select(label_col).distinct(), label_col, "left_semi"
    )
    plays = filter_not_null(listens, "listen_time").select(
        listen_date(), "track_id", "user_id"
    )
    listener_counts = (
        lookup_join(plays, top_label_tracks, ["track_id"])
        .groupBy(*group_cols)
        .agg(F.count_distinct("user_id").alias("unique_listeners"))
    )
    return chart.join(listener_counts, group_cols).select(
        *group_cols, "listens", "unique_listeners", "tracks", rank_col
    )


def country_weekly_chart(
    listens: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return weekly top tracks per country, with `previous_position` even if outside the top N.

    To avoid sorting a full week, a track's previous position is computed as one plus the number
    of tracks ranked ahead of it, which can be counted within their existing partitions.
    """
    user_countries = filter_not_null(deduplicate_users(users), "country").select(
        "user_id", "country"
    )
    plays = filter_not_null(listens, "user_id", "track_id", "listen_time").select(
        "user_id", "track_id", week_start(F.col("listen_time")).alias("week_start")
    )
    weekly_counts = materialize(
        lookup_join(plays, user_countries, ["user_id"])
        .groupBy(*_COUNTRY_WEEK_KEY, "track_id")
        .agg(F.count("*").alias("listens"))
    )
    chart = top_n_by_row_number(
        weekly_counts, _COUNTRY_WEEK_KEY, [F.desc("listens"), "track_id"], top_n
    )

    previous_week = weekly_counts.select(
        "country",
        F.date_add("week_start", 7).alias("week_start"),
        "track_id",
        _chart_sort_key().alias("standing"),
    )
    entries = materialize(
        chart.join(previous_week, [*_COUNTRY_WEEK_KEY, "track_id"], "left")
    )
    previous_sort_keys = previous_week.select(
        *_COUNTRY_WEEK_KEY, F.col("standing").alias("rival")
    )
    previous_positions = (
        lookup_join(
            previous_sort_keys, filter_not_null(entries, "standing"), _COUNTRY_WEEK_KEY
        )
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*_COUNTRY_WEEK_KEY, "position")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return entries.drop("standing").join(
        previous_positions, [*_COUNTRY_WEEK_KEY, "position"], "left"
    )


def _chart_sort_key() -> Column:
    """Return a sort key that orders tracks by listens descending, then track id ascending."""
    return F.struct((-F.col("listens")).alias("fewer_listens"), "track_id")


def trending_tracks(listens: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's fastest-growing tracks relative to their previous seven days.

    The score is daily listens / (trailing daily mean + 1). The add-one smoothing keeps a track's
    first few listens from outranking real growth.
    """
    trailing_window = (
        Window.partitionBy("track_id")
        .orderBy(F.unix_date("listen_date"))
        .rangeBetween(-TREND_DAYS, -1)
    )
    score = TREND_DAYS * F.col("listens") / (F.col("prior_listens") + TREND_DAYS)
    scored_tracks = (
        count_daily_track_listens(filter_not_null(listens, "track_id"))
        .withColumn(
            "prior_listens",
            F.coalesce(F.sum("listens").over(trailing_window), F.lit(0)),
        )
        .withColumn("trend_score", score)
    )
    order_cols = [F.desc("trend_score"), F.desc("listens"), "track_id"]
    return top_n_by_row_number(
        scored_tracks, ["listen_date"], order_cols, top_n
    ).select(
        "listen_date", "position", "track_id", "listens", "prior_listens", "trend_score"
    )
