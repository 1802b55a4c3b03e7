"""Queries that run the charts, audience reports, audits and estimates against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spintally.operators.sessions import build_sessions_with_tracks
from spintally.reports import audience, behaviour, catalogue, charts, quality, sketches
from spintally.sources.tables import read_table, read_tables
from spintally.workspace import new_temp_path


def top_genres_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played genres of each day."""
    return charts.top_genres(*read_tables(spark, data_dir, "streams", "songs"))


def artist_daily_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists per day."""
    return charts.top_artists(*read_tables(spark, data_dir, "streams", "songs"))


def country_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's weekly top ten tracks, with their positions in the previous week."""
    return charts.country_weekly_chart(
        *read_tables(spark, data_dir, "streams", "users")
    )


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten fastest-growing tracks relative to their previous seven days."""
    return charts.trending_tracks(read_table(spark, data_dir, "streams"))


def genre_country_age_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens and unique listeners by genre, country and age group, with all subtotals."""
    tables = read_tables(spark, data_dir, "streams", "songs", "users")
    return audience.genre_country_age_cube(*tables)


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners."""
    return audience.rolling_active_listeners(read_table(spark, data_dir, "streams"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention by sign-up cohort."""
    return audience.cohort_retention(*read_tables(spark, data_dir, "streams", "users"))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listens, distinct tracks, active days, longest streak and top genre."""
    return audience.listener_profiles(
        *read_tables(spark, data_dir, "streams", "songs", "users")
    )


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's listens, splitting on inactivity gaps of over 30 minutes."""
    return build_sessions_with_tracks(read_table(spark, data_dir, "streams"))


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each track is skipped or played to completion."""
    return behaviour.skip_rates(*read_tables(spark, data_dir, "streams", "songs"))


def co_listened_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's five most similar tracks, based on co-occurrence per user and day."""
    return behaviour.co_listened_tracks(read_table(spark, data_dir, "streams"))


def track_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tracks by weighted PageRank over in-session track transitions."""
    return behaviour.track_flow_rank(read_table(spark, data_dir, "streams"))


def genre_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audio features by genre and hour of day, weighted by listen count."""
    return catalogue.genre_audio_profile(
        *read_tables(spark, data_dir, "streams", "songs")
    )


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components by shared credits."""
    return catalogue.collaboration_groups(read_table(spark, data_dir, "songs"))


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the listens that the KPI joins drop or fan out."""
    return quality.join_coverage(
        *read_tables(spark, data_dir, "streams", "songs", "users")
    )


def track_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played track ids missing from the catalogue, with their repaired ids."""
    return quality.track_id_repairs(*read_tables(spark, data_dir, "streams", "songs"))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate track and user ids, and the columns with conflicting values."""
    return quality.key_conflicts(*read_tables(spark, data_dir, "songs", "users"))


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, late and future-dated rows per upload."""
    return quality.upload_quality(read_table(spark, data_dir, "streams"))


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time unique listeners per genre."""
    listens, songs = read_tables(spark, data_dir, "streams", "songs")
    sketch_table = sketches.store_genre_sketches(
        listens, songs, new_temp_path(spark, "genre-reach")
    )
    return sketches.genre_reach(sketch_table.read())


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tracks that account for a large share of each week's listens."""
    return sketches.heavy_tracks(read_table(spark, data_dir, "streams"))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of listen arrival delay per arrival date."""
    return sketches.arrival_delays(read_table(spark, data_dir, "streams"))


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of listeners shared by each pair of genres."""
    return sketches.genre_audience_overlap(
        *read_tables(spark, data_dir, "streams", "songs")
    )
