"""Listens enriched with song and user details, used as the base for ad-hoc reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.labels import age_group
from spintally.functions.times import listen_date, listen_hour
from spintally.operators.joins import colocate_join, lookup_join
from spintally.operators.skew import HotKeyDetector
from spintally.schemas import LISTENS, Schema

ENRICHED_LISTENS_SCHEMA: Schema = {
    **LISTENS,
    "listen_date": "date",
    "listen_hour": "int",
    "song_id": "bigint",
    "artists": "string",
    "track_genre": "string",
    "duration_seconds": "double",
    "user_country": "string",
    "age_group": "string",
    "session_id": "string",
}


def enrich_listens(listens: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per combination of listen, matching track listing and matching user record.

    These are the rows that the hourly KPIs count. `session_id` is just the user id and listen time
    to the second; for sessionization see `operators.sessions`. Rows are distributed evenly across
    partitions and colocated by track, except for hot keys.
    """
    song_details = songs.select(
        "track_id",
        F.col("id").alias("song_id"),
        "artists",
        "track_genre",
        (F.col("duration_ms") / 1000).alias("duration_seconds"),
    )
    user_details = users.select(
        "user_id", "user_country", age_group(F.col("user_age")).alias("age_group")
    )
    hot_keys = HotKeyDetector(listens, ["user_id"], ["track_id"])
    with_users = lookup_join(
        listens.select(*LISTENS),
        user_details,
        ["user_id"],
        match_nulls=True,
        skew_of=hot_keys,
    )
    joined = colocate_join(with_users, song_details, ["track_id"], hot_keys)
    truncated_time = F.substring_index(F.col("listen_time").cast("string"), ".", 1)
    session_id = F.concat(F.col("user_id").cast("string"), F.lit("-"), truncated_time)
    enriched = joined.select(
        "*", listen_date(), listen_hour(), session_id.alias("session_id")
    )
    return enriched.select(*ENRICHED_LISTENS_SCHEMA)
