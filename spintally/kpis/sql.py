"""Independent reference implementation of the KPIs in DuckDB SQL, used to test the Spark jobs."""

_AGE_GROUP = """
CASE WHEN user_age <= 0 THEN NULL
     WHEN user_age <= 25 THEN '18-25' WHEN user_age <= 35 THEN '26-35'
     WHEN user_age <= 45 THEN '36-45' WHEN user_age <= 55 THEN '46-55'
     WHEN user_age <= 65 THEN '56-65' WHEN user_age <= 100 THEN '66+' END
"""

USERS_WITH_AGE_GROUP = f"SELECT *, {_AGE_GROUP} AS age_group FROM users"

SONG_METRICS = """
count(*) AS total_listens,
count(DISTINCT user_id) AS unique_users,
sum(floor(epoch(listen_time))::BIGINT)::BIGINT AS total_listening_time,
avg(floor(epoch(listen_time))::BIGINT) AS avg_listening_time_per_user
"""

TRACK_DAY_TOTALS = f"""
SELECT track_id, listen_time::DATE AS report_date, {SONG_METRICS}
FROM streams WHERE track_id IS NOT NULL GROUP BY ALL
"""

SONG_DAILY_KPIS = f"""
SELECT id AS song_id, report_date, track_id, track_name, artists, track_genre,
       total_listens, unique_users, total_listening_time, avg_listening_time_per_user
FROM ({TRACK_DAY_TOTALS}) JOIN songs USING (track_id)
"""

_RANKED_SONGS_BY_GENRE = f"""
SELECT *,
       rank() OVER (PARTITION BY report_date, track_genre ORDER BY total_listens DESC)::INT
           AS song_rank
FROM ({SONG_DAILY_KPIS}) QUALIFY song_rank <= 3
"""

TOP_SONGS_PER_GENRE = f"""
SELECT report_date, song_id, track_genre, track_id, track_name, artists, total_listens, song_rank
FROM ({_RANKED_SONGS_BY_GENRE})
"""

RANKED_SONGS_BY_DAY = f"""
SELECT *, rank() OVER (PARTITION BY report_date ORDER BY total_listens DESC)::INT AS chart_rank
FROM ({_RANKED_SONGS_BY_GENRE}) QUALIFY chart_rank <= 5
"""

TOP_SONGS = (
    f"SELECT * EXCLUDE (song_id, song_rank, chart_rank) FROM ({RANKED_SONGS_BY_DAY})"
)

TRACK_DURATIONS = """
SELECT track_id, arg_min(duration_ms, id) AS duration_ms
FROM songs WHERE duration_ms > 0 GROUP BY ALL
"""

LISTENING_SECONDS = f"""
SELECT track_id, listen_time::DATE AS report_date, count(*) AS listens,
       count(DISTINCT user_id) AS unique_users,
       sum(duration_ms) / 1000 AS listening_seconds,
       sum(duration_ms) FILTER (user_id IS NOT NULL) / 1000 / count(DISTINCT user_id)
           AS seconds_per_user
FROM streams JOIN ({TRACK_DURATIONS}) USING (track_id)
WHERE listen_time IS NOT NULL GROUP BY ALL
"""

# Fill in `{scope}` and `{same_scope}` to compute the genre and hourly KPIs per delivery.
GENRE_KPIS_TEMPLATE = """
WITH joined AS (
    SELECT l.*, listen_time::DATE AS listen_date, track_genre, duration_ms
    FROM streams l LEFT JOIN songs d ON l.track_id IS NOT DISTINCT FROM d.track_id {same_scope}
    WHERE listen_time IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY {scope} listen_date) AS total_listens,
           count(*) OVER (PARTITION BY {scope} listen_date, track_genre, track_id) AS track_listens
    FROM joined
)
SELECT {scope} listen_date, track_genre, count(*) AS listen_count, total_listens,
       count(*) / total_listens AS popularity_index, avg(duration_ms) / 1000 AS average_duration,
       first(track_id ORDER BY track_listens DESC, track_id) FILTER (track_id IS NOT NULL)
           AS most_popular_track_id
FROM counted WHERE track_genre IS NOT NULL
GROUP BY {scope} listen_date, track_genre, total_listens HAVING count(track_id) > 0
"""

_HOURLY_ROWS_TEMPLATE = f"""
WITH listed AS (
    SELECT l.*, listen_time::DATE AS listen_date, hour(listen_time)::INT AS listen_hour, artists
    FROM streams l JOIN songs d ON l.track_id IS NOT DISTINCT FROM d.track_id {{same_scope}}
    WHERE listen_time IS NOT NULL
), joined AS (
    SELECT l.* FROM listed l JOIN users d ON l.user_id IS NOT DISTINCT FROM d.user_id {{same_scope}}
), aged AS (
    SELECT l.*, {_AGE_GROUP} AS age_group
    FROM joined l JOIN users d ON l.user_id IS NOT DISTINCT FROM d.user_id {{same_scope}}
)
"""

HOURLY_KPIS_TEMPLATE = _HOURLY_ROWS_TEMPLATE + """, hours AS (
    SELECT {scope} listen_date, listen_hour, count(DISTINCT user_id) AS unique_listeners,
           count(user_id) / count(DISTINCT user_id) AS avg_sessions_per_user,
           count(DISTINCT track_id) / nullif(count(track_id), 0) AS diversity_index
    FROM joined GROUP BY ALL HAVING count(user_id) > 0
), top_artists AS (
    SELECT {scope} listen_date, listen_hour, first(artists ORDER BY n DESC, artists) AS top_artist,
           max(n) AS listen_counts
    FROM (SELECT {scope} listen_date, listen_hour, artists, count(*) AS n FROM joined GROUP BY ALL)
    WHERE artists IS NOT NULL GROUP BY ALL
), top_ages AS (
    SELECT {scope} listen_date, listen_hour, first(age_group ORDER BY n DESC, age_group) AS top_age
    FROM (SELECT {scope} listen_date, listen_hour, age_group, count(*) AS n FROM aged GROUP BY ALL)
    WHERE age_group IS NOT NULL GROUP BY ALL
)
SELECT {scope} listen_date, listen_hour, unique_listeners, top_artist, listen_counts,
       avg_sessions_per_user, diversity_index, coalesce(top_age, '18-25') AS most_engaged_age_group
FROM hours JOIN top_artists USING ({scope} listen_date, listen_hour)
LEFT JOIN top_ages USING ({scope} listen_date, listen_hour)
"""

GENRE_KPIS = GENRE_KPIS_TEMPLATE.format(scope="", same_scope="")

HOURLY_KPIS = HOURLY_KPIS_TEMPLATE.format(scope="", same_scope="")

AGE_GROUP_STREAMS = f"""
{_HOURLY_ROWS_TEMPLATE.format(scope="", same_scope="")}, counts AS (
    SELECT listen_date, listen_hour, label, count(*) FILTER (age_group = label) AS stream_count
    FROM (SELECT *, unnest(['18-25', '26-35', '36-45', '46-55', '56-65', '66+']) AS label FROM aged)
    GROUP BY ALL
)
SELECT listen_date, listen_hour, label AS age_group, stream_count,
       stream_count / nullif(sum(stream_count) OVER (PARTITION BY listen_date, listen_hour), 0)
           AS share
FROM counts
"""

ENRICHED_LISTENS = f"""
SELECT l.user_id, l.track_id, listen_time, listen_time::DATE AS listen_date,
       hour(listen_time)::INT AS listen_hour, id AS song_id, artists, track_genre,
       duration_ms / 1000 AS duration_seconds, user_country, {_AGE_GROUP} AS age_group,
       l.user_id || '-' || strftime(listen_time, '%Y-%m-%d %H:%M:%S') AS session_id
FROM streams l JOIN songs s ON l.track_id IS NOT DISTINCT FROM s.track_id
JOIN users u ON l.user_id IS NOT DISTINCT FROM u.user_id
"""

INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strict_cast(expr: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts `expr` if it fully matches `pattern` and returns null otherwise."""
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


TYPED_EXPORTS = f"""
SELECT *, track_id || report_date || total_listens || unique_users || total_listening_time
          || avg_listening_time_per_user IS NOT NULL AS good
FROM (
    SELECT line_id, exported_at,
           nullif(track_id, '') AS track_id, nullif(report_date, '') AS report_date,
           {strict_cast("trim(total_listens, ' ')", INTEGER_PATTERN, "BIGINT")} AS total_listens,
           {strict_cast("trim(unique_users, ' ')", INTEGER_PATTERN, "BIGINT")} AS unique_users,
           {strict_cast("trim(total_listening_time, ' ')", NUMBER_PATTERN, "DECIMAL(38,10)")}
               AS total_listening_time,
           {strict_cast("trim(avg_listening_time_per_user, ' ')", NUMBER_PATTERN, "DECIMAL(38,10)")}
               AS avg_listening_time_per_user
    FROM kpi_exports
)
"""

REJECTED_ROWS = f"""
WITH fields AS (
    SELECT line_id, e.exported_at, unnest(range(6)) AS place,
           unnest(['track_id', 'report_date', 'total_listens', 'unique_users',
                   'total_listening_time', 'avg_listening_time_per_user']) AS bad_column,
           unnest([e.track_id, e.report_date, e.total_listens, e.unique_users,
                   e.total_listening_time, e.avg_listening_time_per_user]) AS bad_value,
           unnest([t.track_id IS NULL, t.report_date IS NULL, t.total_listens IS NULL,
                   t.unique_users IS NULL, t.total_listening_time IS NULL,
                   t.avg_listening_time_per_user IS NULL]) AS bad
    FROM kpi_exports e JOIN ({TYPED_EXPORTS}) t USING (line_id)
)
SELECT line_id, exported_at, bad_column, bad_value,
       if(coalesce(bad_value, '') = '', 'missing', 'malformed') AS reason,
       (count(*) OVER (PARTITION BY line_id))::INT AS bad_fields
FROM fields WHERE bad QUALIFY place = min(place) OVER (PARTITION BY line_id)
"""

CHANGE_LOG = f"""
WITH history AS (
    SELECT * FROM ({TYPED_EXPORTS}) WHERE good
    QUALIFY line_id = max(line_id) OVER (PARTITION BY exported_at, track_id, report_date)
    UNION ALL BY NAME
    SELECT * FROM song_kpi_store
), with_figures AS (
    SELECT *, [total_listens, unique_users, total_listening_time, avg_listening_time_per_user]::TEXT
               AS figures
    FROM history
)
SELECT exported_at, track_id, report_date,
       CASE WHEN row_number() OVER in_time = 1 THEN 'insert'
            WHEN lag(figures) OVER in_time = figures THEN 'unchanged' ELSE 'update' END AS action,
       lag(total_listens) OVER in_time AS old_listens, total_listens AS new_listens,
       coalesce(new_listens < old_listens, false) AS shrinks
FROM with_figures
WINDOW in_time AS (PARTITION BY track_id, report_date ORDER BY exported_at NULLS FIRST)
QUALIFY exported_at IS NOT NULL
"""
