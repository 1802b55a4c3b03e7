"""Schemas for the input datasets and the stored KPI tables.

A schema is an ordered mapping from column name to Spark type. Timestamps are timezone-naive
and represent UTC, so results do not depend on the session time zone.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

LISTENS: Schema = {
    "user_id": "bigint",
    "track_id": "string",
    "listen_time": "timestamp_ntz",
}

UPLOADED_LISTENS: Schema = {
    **LISTENS,
    "upload_id": "bigint",
    "arrived_at": "timestamp_ntz",
}

SONGS: Schema = {
    "id": "bigint",
    "track_id": "string",
    "artists": "string",
    "album_name": "string",
    "track_name": "string",
    "popularity": "bigint",
    "duration_ms": "bigint",
    "explicit": "boolean",
    "danceability": "double",
    "energy": "double",
    "key": "bigint",
    "loudness": "double",
    "mode": "bigint",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "time_signature": "bigint",
    "track_genre": "string",
}

USERS: Schema = {
    "user_id": "bigint",
    "user_name": "string",
    "user_age": "int",
    "user_country": "string",
    "created_at": "date",
}

# Required header columns for incoming CSV files, keyed by dataset.
REQUIRED_COLUMNS: Mapping[str, Schema] = {
    "songs": SONGS,
    "users": USERS,
    "streams": LISTENS,
}

LANDING_FILES: Schema = {
    "path": "string",
    "drop_id": "bigint",
    "dataset": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
    "body": "string",
}

SONG_KEY = ("track_id", "report_date")

SONG_METRICS: Schema = {
    "total_listens": "bigint",
    "unique_users": "bigint",
    "total_listening_time": "bigint",
    "avg_listening_time_per_user": "double",
}

# Schema written by streaming jobs. A sum of epoch seconds overflows bigint at five billion listens.
SONG_TOTALS: Schema = {
    "track_id": "string",
    "report_date": "date",
    **SONG_METRICS,
    "total_listening_time": "decimal(38,0)",
}

TOP_SONGS: Schema = {
    "report_date": "date",
    "track_id": "string",
    "track_name": "string",
    "artists": "string",
    "track_genre": "string",
    **SONG_METRICS,
}

KPI_EXPORTS: Schema = {
    "line_id": "bigint",
    "exported_at": "timestamp_ntz",
    **dict.fromkeys(TOP_SONGS, "string"),
}

KPI_REJECTS: Schema = {
    "line_id": "bigint",
    "exported_at": "timestamp_ntz",
    "bad_column": "string",
    "bad_value": "string",
    "reason": "string",
    "bad_fields": "int",
}

SONG_KPI_STORE: Schema = {
    "track_id": "string",
    "report_date": "string",
    "total_listens": "bigint",
    "unique_users": "bigint",
    "total_listening_time": "decimal(38,10)",
    "avg_listening_time_per_user": "decimal(38,10)",
    "editor_note": "string",
}

GENRE_KEY = ("listen_date", "track_genre")

GENRE_KPIS: Schema = {
    "listen_date": "date",
    "track_genre": "string",
    "listen_count": "bigint",
    "total_listens": "bigint",
    "popularity_index": "double",
    "average_duration": "double",
    "most_popular_track_id": "string",
}

HOUR_KEY = ("listen_date", "listen_hour")

HOURLY_KPIS: Schema = {
    "listen_date": "date",
    "listen_hour": "int",
    "unique_listeners": "bigint",
    "top_artist": "string",
    "listen_counts": "bigint",
    "avg_sessions_per_user": "double",
    "diversity_index": "double",
    "most_engaged_age_group": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema containing only the given columns."""
    return {name: schema[name] for name in names}
