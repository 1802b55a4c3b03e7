"""DuckDB reference queries that compute the expected output of the batch jobs for tests."""

from spintally.kpis.sql import (
    GENRE_KPIS_TEMPLATE,
    HOURLY_KPIS_TEMPLATE,
    TRACK_DAY_TOTALS,
    TYPED_EXPORTS,
)
from spintally.landing.sql import (
    DROP_VALIDATION_RESULTS,
    RECORDS,
    field_sql,
    is_malformed_sql,
)

# The song KPI table after upserting `{updates}` in (exported_at, line_id) order.
UPSERTED_TEMPLATE = """
SELECT track_id, report_date, total_listens, unique_users, total_listening_time,
       avg_listening_time_per_user, max(editor_note) OVER same_key AS editor_note
FROM (SELECT * FROM song_kpi_store UNION ALL BY NAME ({updates}))
WINDOW same_key AS (PARTITION BY track_id, report_date)
QUALIFY row_number() OVER (same_key ORDER BY exported_at DESC NULLS LAST, line_id DESC) = 1
"""

LATEST_EXPORT_LOADED = UPSERTED_TEMPLATE.format(updates=f"""
    SELECT * FROM ({TYPED_EXPORTS})
    WHERE good AND exported_at = (SELECT max(exported_at) FROM kpi_exports)
    """)

EXPORTS_REPLACED = f"""
WITH sound AS (
    SELECT * EXCLUDE (line_id, exported_at, good), exported_at AS loaded_from
    FROM ({TYPED_EXPORTS}) QUALIFY bool_and(good) OVER (PARTITION BY exported_at)
)
SELECT * FROM (SELECT * FROM song_kpi_store UNION ALL BY NAME SELECT * FROM sound)
QUALIFY loaded_from IS NOT DISTINCT FROM max(loaded_from) OVER (PARTITION BY track_id, report_date)
"""

UPLOADS_ADDED = f"""
WITH added AS (
    SELECT track_id, report_date::TEXT AS report_date, total_listens, total_listening_time,
           true AS touched
    FROM ({TRACK_DAY_TOTALS}) WHERE report_date IS NOT NULL
)
SELECT track_id, report_date, sum(total_listens)::BIGINT AS total_listens,
       sum(total_listening_time) AS total_listening_time,
       if(bool_or(touched), sum(total_listening_time)::DOUBLE / nullif(sum(total_listens), 0),
          max(avg_listening_time_per_user)::DOUBLE) AS avg_listening_time_per_user,
       max(editor_note) AS editor_note
FROM (SELECT * FROM song_kpi_store UNION ALL BY NAME SELECT * FROM added) GROUP BY ALL
"""

BACKFILLED_DAILY_SONGS = """
SELECT *, sum(listens_added) OVER (PARTITION BY report_date) > 0 AS rewritten
FROM (
    SELECT track_id, listen_time::DATE AS report_date, count(*) AS total_listens,
           count(DISTINCT user_id) AS unique_users,
           count(*) FILTER (arrived_at >= '2024-03-31') AS listens_added
    FROM streams WHERE track_id IS NOT NULL AND listen_time IS NOT NULL GROUP BY ALL
)
"""

PUBLISHED_CATALOGUE = """
SELECT * REPLACE (
    nullif(track_id, '') AS track_id, nullif(artists, '') AS artists,
    nullif(album_name, '') AS album_name, nullif(track_name, '') AS track_name,
    nullif(track_genre, '') AS track_genre
) FROM songs
"""

_PER_DROP = {"scope": "drop_id,", "same_scope": "AND l.drop_id = d.drop_id"}


def _build_valid_drop_ctes(invalid_predicate: str) -> str:
    """Build the three input CTEs from valid drops with no record matching `invalid_predicate`."""
    return f"""
    WITH records AS ({RECORDS}), passing AS (
        SELECT * FROM records
        WHERE drop_id IN (SELECT drop_id FROM ({DROP_VALIDATION_RESULTS}) WHERE proceed)
          AND drop_id NOT IN (SELECT drop_id FROM records WHERE {invalid_predicate})
    ), streams AS (
        SELECT drop_id, {field_sql("user_id", "bigint")} AS user_id, {field_sql("track_id")} AS track_id,
               {field_sql("listen_time", "timestamp")} AS listen_time
        FROM passing WHERE dataset = 'streams'
    ), songs AS (
        SELECT drop_id, {field_sql("track_id")} AS track_id, {field_sql("artists")} AS artists,
               {field_sql("track_genre")} AS track_genre,
               {field_sql("duration_ms", "bigint")} AS duration_ms
        FROM passing WHERE dataset = 'songs'
    ), users AS (
        SELECT drop_id, {field_sql("user_id", "bigint")} AS user_id,
               {field_sql("user_age", "int")} AS user_age
        FROM passing WHERE dataset = 'users'
    )
    """


_BAD_TIME = f"dataset = 'streams' AND {is_malformed_sql('listen_time', 'timestamp')}"
_BAD_DURATION = f"dataset = 'songs' AND {is_malformed_sql('duration_ms', 'bigint')}"
_BAD_USER = f"dataset <> 'songs' AND {is_malformed_sql('user_id', 'bigint')}"
_BAD_AGE = f"dataset = 'users' AND {is_malformed_sql('user_age', 'int')}"

GENRE_KPIS_BY_DROP = f"""
{_build_valid_drop_ctes(f"{_BAD_TIME} OR {_BAD_DURATION}")}
SELECT * FROM ({GENRE_KPIS_TEMPLATE.format(**_PER_DROP)})
"""

HOURLY_KPIS_BY_DROP = f"""
{_build_valid_drop_ctes(f"{_BAD_TIME} OR {_BAD_USER} OR {_BAD_AGE}")}
SELECT * FROM ({HOURLY_KPIS_TEMPLATE.format(**_PER_DROP)})
"""
