"""KPI report queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spintally.kpis import exports, genres, hours, songs
from spintally.sources.tables import read_tables


def top_songs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five songs, at most three per genre, with exact listener counts."""
    chart = songs.get_top_songs(*read_tables(spark, data_dir, "streams", "songs"))
    return songs.cast_listening_time_to_bigint(chart)


def top_songs_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played songs per genre and day."""
    return songs.top_songs_per_genre(*read_tables(spark, data_dir, "streams", "songs"))


def song_daily_kpis_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs per catalogue song, with exact listener counts."""
    kpis = songs.compute_song_daily_kpis(
        *read_tables(spark, data_dir, "streams", "songs"), exact=True
    )
    return songs.cast_listening_time_to_bigint(kpis)


def song_daily_kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs per catalogue song, with approximate listener counts."""
    kpis = songs.compute_song_daily_kpis(
        *read_tables(spark, data_dir, "streams", "songs")
    )
    return songs.cast_listening_time_to_bigint(kpis)


def song_listening_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening time per track and day, based on track durations."""
    return songs.compute_listening_seconds(
        *read_tables(spark, data_dir, "streams", "songs")
    )


def genre_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's daily listen count, listen share, mean track duration and top track."""
    return genres.genre_kpis(*read_tables(spark, data_dir, "streams", "songs"))


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly listeners, top artist, listens per user, track diversity and top age group."""
    return hours.hourly_kpis(*read_tables(spark, data_dir, "streams", "songs", "users"))


def hourly_age_group_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly listen counts by age group, including empty groups."""
    return hours.count_streams_by_age_group(
        *read_tables(spark, data_dir, "streams", "songs", "users")
    )


def song_kpi_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-key changes that loading pending exports would make to the song KPI table."""
    return exports.build_change_log(
        *read_tables(spark, data_dir, "kpi_exports", "song_kpi_store")
    )
