"""Run the models on a data directory. Forward-looking models use only listens before `as_of`."""

from pyspark.sql import DataFrame, SparkSession

from spintally.models import artificial, churn, forecast, recommendations, sound
from spintally.sources.tables import read_table, read_tables

AS_OF = "2024-03-25"


def similar_songs_by_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five tracks with similar audio features for each track."""
    return sound.find_similar_tracks(read_table(spark, data_dir, "songs"))


def song_audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalogue into twelve clusters by audio features."""
    return sound.cluster_tracks_by_audio(read_table(spark, data_dir, "songs"))


def genre_from_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from audio features for each unlabelled or held-out track."""
    return sound.predict_genres_from_audio(read_table(spark, data_dir, "songs"))


def track_recommendations(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Recommend ten tracks per listener, excluding tracks they have already played."""
    return recommendations.recommend_tracks(
        read_table(spark, data_dir, "streams"), as_of
    )


def listener_churn_scores(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Predict each listener's probability of being inactive in the coming week."""
    return churn.predict_churn(*read_tables(spark, data_dir, "streams", "users"), as_of)


def hourly_listen_forecast(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Forecast each genre's hourly listens for the coming week."""
    return forecast.forecast_genre_listens(
        *read_tables(spark, data_dir, "streams", "songs"), as_of
    )


def artificial_listening_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for automated or looped listening."""
    tables = read_tables(spark, data_dir, "streams", "songs", "users")
    return artificial.score_artificial_listening(*tables)
