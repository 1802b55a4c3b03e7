"""Audience reports: exact listener counts by segment and over time, and per-user profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spintally.dimensions import deduplicate_users, get_first_listings, get_track_genres
from spintally.functions.times import listen_date, week_start
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import lookup_join
from spintally.operators.ranking import most_frequent

WEEK_DAYS = 7
MONTH_DAYS = 28


def genre_country_age_cube(
    listens: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Count listens and exact unique listeners by genre, country and age group, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for country and 1 for age
    group. Each user has one country and one age group, so listener counts are additive across
    both. Only genre needs two grouping sets, whereas a plain cube would shuffle every listener
    eight times.
    """
    genres = get_first_listings(songs, "track_genre")
    user_counts = (
        lookup_join(listens.select("user_id", "track_id"), genres, ["track_id"], "left")
        .groupingSets(
            [["user_id", "track_genre"], ["user_id"]], "user_id", "track_genre"
        )
        .agg(
            F.count("*").alias("listens"), F.grouping("track_genre").alias("all_genres")
        )
    )
    grouping_id = (
        4 * F.col("all_genres") + 2 * F.grouping("country") + F.grouping("age_group")
    )
    genre_cols = ["all_genres", "track_genre"]
    segments = (["country", "age_group"], ["country"], ["age_group"], [])
    return (
        user_counts.join(deduplicate_users(users), "user_id", "left")
        .groupingSets(
            [genre_cols + segment for segment in segments],
            *genre_cols,
            "country",
            "age_group"
        )
        .agg(
            grouping_id.alias("rolled_up"),
            F.sum("listens").alias("listens"),
            F.count("user_id").alias("unique_listeners"),
        )
        .select(
            "rolled_up",
            "track_genre",
            "country",
            "age_group",
            "listens",
            "unique_listeners",
        )
    )


def rolling_active_listeners(listens: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active listeners, new listeners and stickiness.

    Each active day starts an interval that lasts until the user's next active day, capped at 28
    days. Intervals are counted by start date and length, so only the aggregated counts, not the
    per-user rows, are exploded across the following dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("listen_date")
    days_until_next = F.datediff(F.lead("listen_date").over(user_window), "listen_date")
    interval_counts = (
        filter_not_null(listens, "user_id", "listen_time")
        .select("user_id", listen_date())
        .distinct()
        .select(
            "listen_date",
            F.least(days_until_next, F.lit(MONTH_DAYS)).alias("stands_for"),
            F.lag("listen_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("listen_date", "stands_for", "is_first")
        .count()
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    days_ago = F.col("days_ago")
    return (
        interval_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
        )
        .groupBy(F.date_add("listen_date", days_ago).alias("listen_date"))
        .agg(
            count_users_if(days_ago == 0).alias("listeners_1d"),
            count_users_if(days_ago < WEEK_DAYS).alias("listeners_7d"),
            F.sum("count").alias("listeners_28d"),
            count_users_if((days_ago == 0) & F.col("is_first")).alias("new_listeners"),
        )
        .filter(F.col("listeners_1d") > 0)
        .withColumn("stickiness", F.col("listeners_1d") / F.col("listeners_28d"))
    )


def cohort_retention(listens: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort active in that week and each later week."""
    cohorts = filter_not_null(deduplicate_users(users), "created_at").select(
        "user_id", week_start(F.col("created_at")).alias("cohort_week")
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    week_offset = (
        (F.datediff("week", "cohort_week") / WEEK_DAYS).cast("int").alias("week_offset")
    )
    active_counts = (
        filter_not_null(listens, "user_id", "listen_time")
        .select("user_id", week_start(F.col("listen_time")).alias("week"))
        .distinct()
        .join(cohorts, "user_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"))
    )
    retention = (F.col("active_users") / F.col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users", retention
    )


def listener_profiles(
    listens: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Build one profile for each user id found in `listens`, `users` or both."""
    identified_listens = filter_not_null(listens, "user_id")
    registered_users = deduplicate_users(users).select(
        "user_id", F.lit(True).alias("registered")
    )
    count_cols = ["listens", "distinct_tracks", "active_days", "longest_streak"]
    return (
        _aggregate_preferences(identified_listens, songs)
        .join(_aggregate_activity(identified_listens), "user_id", "left")
        .join(registered_users, "user_id", "full_outer")
        .fillna({"registered": False, **dict.fromkeys(count_cols, 0)})
        .select("user_id", "registered", *count_cols, "last_listen", "top_genre")
    )


def _aggregate_preferences(listens: DataFrame, songs: DataFrame) -> DataFrame:
    user_counts = listens.groupBy("user_id").agg(
        F.count("*").alias("listens"),
        F.count_distinct("track_id").alias("distinct_tracks"),
    )
    top_genres = (
        lookup_join(
            listens.select("user_id", "track_id"), get_track_genres(songs), ["track_id"]
        )
        .groupBy("user_id", "track_genre")
        .count()
        .groupBy("user_id")
        .agg(most_frequent(F.col("track_genre"), F.col("count")).alias("top_genre"))
    )
    return user_counts.join(top_genres, "user_id", "left")


def _aggregate_activity(listens: DataFrame) -> DataFrame:
    """Compute each user's active days, longest streak and last listen time.

    Streaks use gaps and islands: date minus row number is constant across consecutive days.
    """
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("listen_date")
    )
    last_listen = F.max("listen_time")
    return (
        filter_not_null(listens, "listen_time")
        .groupBy("user_id", listen_date())
        .agg(last_listen.alias("listen_time"))
        .withColumn("streak", F.date_sub("listen_date", row_number))
        .groupBy("user_id", "streak")
        .agg(F.count("*").alias("days"), last_listen.alias("listen_time"))
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            last_listen.alias("last_listen"),
        )
    )
