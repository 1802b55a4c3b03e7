"""Batch DuckDB SQL equivalents of the streaming jobs' output tables, used as test references."""

from spintally.kpis.sql import (
    RANKED_SONGS_BY_DAY,
    SONG_METRICS,
    TRACK_DAY_TOTALS,
    TYPED_EXPORTS,
)
from spintally.landing.sql import CHECKED_LISTENS, FILE_REPORT
from spintally.plans.sql import UPSERTED_TEMPLATE
from spintally.reports.sql import GENRE_LISTENS, LISTENING_SESSIONS

RUN_CHARTS = f"""
WITH totals AS (
    SELECT track_id, listen_time::DATE AS report_date, {SONG_METRICS},
           time_bucket(INTERVAL 15 MINUTE, arrived_at) AS run_start
    FROM streams WHERE listen_time IS NOT NULL GROUP BY ALL
), leaders AS (
    SELECT totals.* FROM totals JOIN songs USING (track_id)
    QUALIFY rank() OVER (
        PARTITION BY run_start, report_date, track_genre ORDER BY total_listens DESC) <= 3
), charted AS (
    SELECT * FROM leaders
    QUALIFY rank() OVER (PARTITION BY run_start, report_date ORDER BY total_listens DESC) <= 5
)
SELECT * FROM charted
QUALIFY row_number() OVER (PARTITION BY track_id, report_date ORDER BY run_start DESC) = 1
"""

SONG_TOTALS = f"SELECT * FROM ({TRACK_DAY_TOTALS}) WHERE report_date IS NOT NULL"

CURRENT_CHART = f"""
SELECT report_date, song_id, track_id, track_name, track_genre, total_listens, chart_rank
FROM ({RANKED_SONGS_BY_DAY}) WHERE report_date IS NOT NULL
"""

ALL_EXPORTS_LOADED = UPSERTED_TEMPLATE.format(
    updates=f"SELECT * FROM ({TYPED_EXPORTS}) WHERE good"
)

DISTINCT_LISTENS = "SELECT DISTINCT user_id, track_id, listen_time FROM streams"

GENRE_WINDOWS = f"""
SELECT window_start, track_genre, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS listens
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, listen_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start, track_genre
    FROM ({GENRE_LISTENS}) WHERE listen_time IS NOT NULL
) GROUP BY ALL
"""

SESSION_SPANS = (
    f"SELECT user_id, session_start, session_end, listens FROM ({LISTENING_SESSIONS})"
)

HOURLY_LATENESS_COUNTS = """
SELECT listen_time::DATE AS listen_date, hour(listen_time)::INT AS listen_hour,
       count(*) FILTER (NOT late) AS on_time_listens, count(*) FILTER (late) AS late_listens,
       max(arrived_at) AS last_arrival
FROM (
    SELECT *, arrived_at > date_trunc('hour', listen_time) + INTERVAL 25 HOUR AS late FROM streams
)
WHERE listen_time IS NOT NULL GROUP BY ALL
"""

PROCESSED_FILES = f"""
SELECT path, status = 'ok' AND count(reason) = 0 AS accepted,
       if(accepted, count(record_no), 0) AS rows_loaded,
       if(accepted, min(listen_time), NULL) AS first_listen,
       if(accepted, max(listen_time), NULL) AS last_listen
FROM ({FILE_REPORT}) LEFT JOIN ({CHECKED_LISTENS}) USING (path)
WHERE dataset = 'streams' GROUP BY path, status
"""
