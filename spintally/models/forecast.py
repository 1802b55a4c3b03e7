"""Forecast each genre's hourly listens for the coming week from daily and weekly seasonality.

    forecast = the genre's weekly level x the day's share of a week x the hour's share of a day

The level is an exponentially weighted average of weekly listens. Seasonal shares are pooled across
genres, with separate hourly profiles for weekdays and weekends, and each genre's own profile is
shrunk towards the pooled one according to its volume. Pooling is why this outperforms the seasonal
naive baseline of repeating last week, whose individual hourly counts are mostly noise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spintally.dimensions import get_track_genres
from spintally.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    time_bucket_start,
    timestamp_literal,
)
from spintally.operators.joins import lookup_join

HOURS_PER_WEEK = 168
HISTORY_WEEKS = 4

# Weight of each week relative to the following week when estimating a genre's level.
WEEKLY_DECAY = 0.4

# Expected listens in an hour at which the genre-specific and pooled estimates get equal weight.
SHRINKAGE_LISTENS = 2_000


def forecast_genre_listens(
    listens: DataFrame, songs: DataFrame, as_of: str, history_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Return `forecast_listens` and `last_week_listens` per genre for the 168 hours from `as_of`.

    Level and seasonality are estimated from the last `history_weeks`. Older listens only affect
    which genres appear in the output.
    """
    first_hour = time_bucket_index(timestamp_literal(as_of), SECONDS_PER_HOUR)
    hour_start = time_bucket_start(first_hour + F.col("hour_of_week"), SECONDS_PER_HOUR)
    hourly_counts = _aggregate_by_hour_of_week(
        listens, songs, as_of, history_weeks
    ).withColumn("hour_start", hour_start)

    observed = F.col("listens")
    pooled = F.col("pooled")
    all_genres_total = F.sum(observed).over(Window.partitionBy("hour_of_week"))
    hour = F.hour("hour_start")
    weekday = F.weekday("hour_start")
    is_weekend = weekday >= 5
    day_share = F.try_divide(
        _sum_over_genre_window(pooled, weekday), _sum_over_genre_window(pooled)
    )
    hour_share = F.try_divide(
        _sum_over_genre_window(pooled, is_weekend, hour),
        _sum_over_genre_window(pooled, is_weekend),
    )
    seasonality = (
        hourly_counts.withColumn("pooled", all_genres_total)
        .repartition("track_genre")
        .withColumn("rhythm", F.coalesce(day_share * hour_share, F.lit(0.0)))
    )

    expected = _sum_over_genre_window(observed) * _sum_over_genre_window(
        F.col("rhythm"), hour
    )
    genre_hour_factor = (_sum_over_genre_window(observed, hour) + SHRINKAGE_LISTENS) / (
        expected + SHRINKAGE_LISTENS
    )
    total_weight = sum(WEEKLY_DECAY**weeks_ago for weeks_ago in range(history_weeks))
    level = _sum_over_genre_window(F.col("weighted_listens")) / total_weight
    forecast = (level * F.col("rhythm") * genre_hour_factor).alias("forecast_listens")
    return seasonality.select(
        "track_genre", "hour_start", "last_week_listens", forecast
    )


def _sum_over_genre_window(value: Column, *partition_cols: Column) -> Column:
    """Sum `value` over a window partitioned by genre and `partition_cols`."""
    return F.sum(value).over(Window.partitionBy("track_genre", *partition_cols))


def _aggregate_by_hour_of_week(
    listens: DataFrame, songs: DataFrame, as_of: str, history_weeks: int
) -> DataFrame:
    """Aggregate recent listens into one row per `hour_of_week` for every genre with any history."""
    hour = time_bucket_index(F.col("listen_time"), SECONDS_PER_HOUR)
    hours_ago = time_bucket_index(timestamp_literal(as_of), SECONDS_PER_HOUR) - hour
    history = listens.filter(F.col("listen_time") < timestamp_literal(as_of)).select(
        "track_id",
        F.pmod(-hours_ago, F.lit(HOURS_PER_WEEK)).alias("hour_of_week"),
        F.least(F.floor((hours_ago - 1) / HOURS_PER_WEEK), F.lit(history_weeks)).alias(
            "weeks_ago"
        ),
    )
    counts = (
        lookup_join(history, get_track_genres(songs), ["track_id"])
        .groupBy("track_genre", "hour_of_week", "weeks_ago")
        .count()
    )
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias(
        "hour_of_week"
    )
    observed_genres = counts.filter(F.col("count") > 0).select("track_genre").distinct()
    weeks_ago = F.col("weeks_ago")
    recent_count = F.when(weeks_ago < history_weeks, F.col("count")).otherwise(0)
    return (
        counts.unionByName(
            observed_genres.select("*", all_hours), allowMissingColumns=True
        )
        .groupBy("track_genre", "hour_of_week")
        .agg(
            F.sum(recent_count).alias("listens"),
            F.sum(recent_count * F.pow(F.lit(WEEKLY_DECAY), weeks_ago)).alias(
                "weighted_listens"
            ),
            F.sum(F.when(weeks_ago == 0, F.col("count")).otherwise(0)).alias(
                "last_week_listens"
            ),
        )
    )
