"""Daily KPIs per song, and the daily song chart.

Two metrics have misleading names that are kept for downstream compatibility:
`total_listening_time` is the sum of listen start times in epoch seconds, and
`avg_listening_time_per_user` is their mean per listen. For actual listening time, see
`compute_listening_seconds`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spintally.dimensions import get_track_durations
from spintally.functions.times import SECONDS_PER_DAY, epoch_seconds
from spintally.operators.filters import filter_not_null
from spintally.operators.joins import join_on, lookup_join
from spintally.operators.ranking import top_n_by_rank
from spintally.schemas import SONG_METRICS, SONG_KEY, TOP_SONGS
from spintally.workspace import materialize

SONGS_PER_GENRE = 3
SONGS_PER_DAY = 5

SONG_DETAIL_COLUMNS = ("track_id", "track_name", "artists", "track_genre")


def report_date() -> Column:
    """Derive `report_date` from `listen_time`; null if `listen_time` is null."""
    return F.to_date("listen_time").alias("report_date")


def group_by_track_and_day(listens: DataFrame, *scope: str) -> GroupedData:
    """Group listens by `track_id` and `report_date`, excluding null track IDs."""
    return filter_not_null(listens, "track_id").groupBy(
        *scope, "track_id", report_date()
    )


def listen_count() -> Column:
    """Return an aggregate that counts rows, including duplicates, as `total_listens`."""
    return F.count("*").alias("total_listens")


def clock_seconds() -> Column:
    """Return an aggregate that sums start times, in seconds since midnight, as `clock_seconds`."""
    seconds_since_midnight = F.pmod(
        epoch_seconds(F.col("listen_time")), F.lit(SECONDS_PER_DAY)
    )
    return F.sum(seconds_since_midnight).alias("clock_seconds")


def with_time_metrics(totals: DataFrame) -> DataFrame:
    """Add `total_listening_time` and `avg_listening_time_per_user`, derived from `clock_seconds`.

    A sum of epoch seconds overflows 64 bits at five billion listens. Adding the date offset as a
    decimal after aggregating keeps the aggregation in fast integer arithmetic and the total exact
    at any scale.
    """
    midnight_epoch = F.unix_date("report_date").cast("decimal(10,0)") * SECONDS_PER_DAY
    total = (midnight_epoch * F.col("total_listens") + F.col("clock_seconds")).cast(
        "decimal(38,0)"
    )
    mean = total.cast("double") / F.col("total_listens")
    return totals.withColumns(
        {"total_listening_time": total, "avg_listening_time_per_user": mean}
    )


def cast_listening_time_to_bigint(totals: DataFrame) -> DataFrame:
    """Cast `total_listening_time` to bigint; values that overflow become null."""
    total = F.col("total_listening_time").try_cast("bigint")
    return totals.withColumn("total_listening_time", total)


def compute_track_day_totals(listens: DataFrame, *, exact: bool = False) -> DataFrame:
    """Compute the four song metrics per track and day.

    Approximating `unique_users` needs one shuffle of fixed-size sketches; the exact count
    first shuffles every distinct (track, day, user) combination.
    """
    unique_users = (
        F.count_distinct("user_id") if exact else F.approx_count_distinct("user_id")
    )
    agg_exprs = [listen_count(), unique_users.alias("unique_users"), clock_seconds()]
    return with_time_metrics(group_by_track_and_day(listens).agg(*agg_exprs))


def join_listings(totals: DataFrame, songs: DataFrame) -> DataFrame:
    """Join `totals` to every catalogue row for the track, adding `song_id` and song details.

    Joining after the aggregation avoids skew from heavily played tracks.
    """
    return totals.join(songs.withColumnRenamed("id", "song_id"), "track_id")


def rank_top_songs_by_genre(
    song_totals: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the three most played songs per day and genre with `song_rank`, including ties."""
    partition_cols = [*scope, "report_date", "track_genre"]
    return top_n_by_rank(
        song_totals, partition_cols, "total_listens", SONGS_PER_GENRE, "song_rank"
    )


def rank_top_songs_by_day(
    top_by_genre: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the daily top five from `rank_top_songs_by_genre` with `chart_rank`, including ties."""
    return top_n_by_rank(
        top_by_genre,
        [*scope, "report_date"],
        "total_listens",
        SONGS_PER_DAY,
        "chart_rank",
    )


def compute_song_daily_kpis(
    listens: DataFrame, songs: DataFrame, *, exact: bool = False
) -> DataFrame:
    """Compute KPIs per catalogue row and day. Tracks missing from the catalogue are dropped."""
    song_totals = join_listings(compute_track_day_totals(listens, exact=exact), songs)
    return song_totals.select(
        "song_id", "report_date", *SONG_DETAIL_COLUMNS, *SONG_METRICS
    )


def top_songs_per_genre(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the top songs per day and genre, treating a null genre as its own group."""
    top_by_genre = rank_top_songs_by_genre(
        join_listings(group_by_track_and_day(listens).agg(listen_count()), songs)
    )
    detail_cols = ["track_genre", "track_id", "track_name", "artists"]
    return top_by_genre.select(
        "report_date", "song_id", *detail_cols, "total_listens", "song_rank"
    )


def get_top_songs(
    listens: DataFrame, songs: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each day's five most played songs, at most three per genre, plus any ties.

    A track with two catalogue rows is ranked twice. `scope` lists additional columns that
    partition the ranking into separate charts.

    Ranking needs only listen counts. A second scan then counts distinct listeners for the few
    top tracks, which is exact and costs no more than approximating them for the whole catalogue.
    """
    join_keys = [*scope, *SONG_KEY]
    track_totals = group_by_track_and_day(listens, *scope).agg(
        listen_count(), clock_seconds()
    )
    song_totals = join_listings(track_totals, songs.select(*SONG_DETAIL_COLUMNS))
    chart = materialize(
        rank_top_songs_by_day(rank_top_songs_by_genre(song_totals, scope), scope)
    )
    track_listens = filter_not_null(listens, "track_id").select(
        *scope, "track_id", report_date(), "user_id"
    )
    listener_counts = (
        lookup_join(
            track_listens,
            chart.select(*join_keys),
            join_keys,
            "left_semi",
            match_nulls=True,
        )
        .groupBy(*join_keys)
        .agg(F.count_distinct("user_id").alias("unique_users"))
    )
    chart_with_listeners = join_on(chart, listener_counts, join_keys, match_nulls=True)
    return with_time_metrics(chart_with_listeners).select(*scope, *TOP_SONGS)


def compute_listening_seconds(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute listening time per track and day, assuming every listen plays the full track."""
    track_counts = group_by_track_and_day(filter_not_null(listens, "listen_time")).agg(
        F.count("*").alias("listens"),
        F.count("user_id").alias("user_listens"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    duration_seconds = F.col("duration_ms") / 1000
    return track_counts.join(get_track_durations(songs), "track_id").select(
        "track_id",
        "report_date",
        "listens",
        "unique_users",
        (F.col("listens") * duration_seconds).alias("listening_seconds"),
        F.try_divide(F.col("user_listens") * duration_seconds, "unique_users").alias(
            "seconds_per_user"
        ),
    )
