"""Song and user dimension views with a well-defined grain.

Both inputs contain duplicate keys. Deduplicating them first prevents accidental join fan-out of
listens and keeps heavily duplicated keys from skewing any join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.labels import age_group, country_name, credited_artists
from spintally.operators.filters import filter_not_null


def get_first_listings(songs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per track, with the given columns from its lowest-id listing."""
    return (
        filter_not_null(songs, "track_id")
        .groupBy("track_id")
        .agg(*(F.min_by(name, "id").alias(name) for name in columns))
    )


def get_track_durations(songs: DataFrame) -> DataFrame:
    """Return each track's `duration_ms` from its first listing with a positive duration."""
    return get_first_listings(songs.filter(F.col("duration_ms") > 0), "duration_ms")


def get_track_genres(songs: DataFrame) -> DataFrame:
    """Return the distinct non-null (`track_id`, `track_genre`) pairs."""
    return (
        filter_not_null(songs, "track_id", "track_genre")
        .select("track_id", "track_genre")
        .distinct()
    )


def get_track_artists(songs: DataFrame) -> DataFrame:
    """Return the distinct (`track_id`, `artist`) pairs across all listings."""
    artist = F.explode(credited_artists(F.col("artists"))).alias("artist")
    return filter_not_null(songs, "track_id").select("track_id", artist).distinct()


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Return one row per user, with `country`, `age_group` and `created_at`.

    No column identifies a user's latest record, so duplicates are resolved independently of row
    order: the first country by code point, the maximum age and the earliest sign-up.
    """
    return (
        filter_not_null(users, "user_id")
        .groupBy("user_id")
        .agg(
            F.min(country_name(F.col("user_country"))).alias("country"),
            age_group(F.max("user_age")).alias("age_group"),
            F.min("created_at").alias("created_at"),
        )
    )
