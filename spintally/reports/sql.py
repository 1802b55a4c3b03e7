"""Straightforward DuckDB SQL reference queries used to test the Spark report jobs."""

from spintally.kpis.sql import TRACK_DURATIONS, USERS_WITH_AGE_GROUP
from spintally.schemas import SONGS, USERS

GENRE_LISTENS = """
SELECT * FROM streams
JOIN (SELECT DISTINCT track_id, track_genre FROM songs WHERE track_genre IS NOT NULL)
USING (track_id)
"""

_CREDITS = """
SELECT DISTINCT id, track_id, artist
FROM (SELECT *, trim(unnest(string_split(artists, ';')), ' ') AS artist FROM songs)
WHERE artist <> ''
"""

_FIRST_LISTINGS = (
    "SELECT * FROM songs QUALIFY id = min(id) OVER (PARTITION BY track_id)"
)

_ACCOUNTS = f"""
SELECT user_id, min(nullif(lower(trim(user_country, ' ')), '')) AS country,
       first(age_group ORDER BY user_age DESC NULLS LAST) AS age_group,
       date_trunc('week', min(created_at))::DATE AS cohort_week
FROM ({USERS_WITH_AGE_GROUP}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_GENRES = f"""
SELECT listen_time::DATE AS report_date, track_genre, count(*) AS listens,
       count(DISTINCT user_id) AS unique_listeners, count(DISTINCT track_id) AS tracks,
       rank() OVER (PARTITION BY report_date ORDER BY listens DESC)::INT AS genre_rank
FROM ({GENRE_LISTENS}) WHERE listen_time IS NOT NULL GROUP BY 1, 2 QUALIFY genre_rank <= 5
"""

TOP_ARTISTS = f"""
SELECT listen_time::DATE AS listen_date, artist, count(*) AS listens,
       count(DISTINCT user_id) AS unique_listeners, count(DISTINCT track_id) AS tracks,
       rank() OVER (PARTITION BY listen_date ORDER BY listens DESC)::INT AS chart_rank
FROM streams JOIN (SELECT DISTINCT track_id, artist FROM ({_CREDITS})) USING (track_id)
WHERE listen_time IS NOT NULL GROUP BY 1, 2 QUALIFY chart_rank <= 10
"""

COUNTRY_WEEKLY_CHART = f"""
WITH ordered AS (
    SELECT country, date_trunc('week', listen_time)::DATE AS week_start,
           row_number() OVER (
               PARTITION BY country, week_start ORDER BY count(*) DESC, track_id
           )::INT AS position,
           track_id, count(*) AS listens
    FROM streams JOIN ({_ACCOUNTS}) USING (user_id)
    WHERE country IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
    GROUP BY country, week_start, track_id
)
SELECT this.*, earlier.position AS previous_position
FROM ordered this LEFT JOIN ordered earlier
  ON (this.country, this.track_id) = (earlier.country, earlier.track_id)
 AND this.week_start = earlier.week_start + 7
WHERE this.position <= 10
"""

TRENDING_TRACKS = """
WITH days AS (
    SELECT listen_time::DATE AS listen_date, track_id, count(*) AS listens
    FROM streams WHERE track_id IS NOT NULL AND listen_time IS NOT NULL GROUP BY ALL
), scored AS (
    SELECT d.*, coalesce(sum(e.listens), 0)::BIGINT AS prior_listens,
           7 * d.listens / (prior_listens + 7) AS trend_score
    FROM days d LEFT JOIN days e
      ON d.track_id = e.track_id AND e.listen_date BETWEEN d.listen_date - 7 AND d.listen_date - 1
    GROUP BY d.listen_date, d.track_id, d.listens
)
SELECT listen_date,
       row_number() OVER (
           PARTITION BY listen_date ORDER BY trend_score DESC, listens DESC, track_id
       )::INT AS position,
       track_id, listens, prior_listens, trend_score
FROM scored QUALIFY position <= 10
"""

GENRE_COUNTRY_AGE_CUBE = f"""
SELECT grouping(track_genre, country, age_group)::INT AS rolled_up, track_genre, country, age_group,
       count(*) AS listens, count(DISTINCT user_id) AS unique_listeners
FROM streams LEFT JOIN ({_FIRST_LISTINGS}) USING (track_id) LEFT JOIN ({_ACCOUNTS}) USING (user_id)
GROUP BY CUBE (track_genre, country, age_group) HAVING listens > 0
"""

ROLLING_ACTIVE_LISTENERS = """
WITH active AS (
    SELECT DISTINCT user_id, listen_time::DATE AS day,
           min(listen_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM streams WHERE user_id IS NOT NULL AND listen_time IS NOT NULL
)
SELECT listen_date, count(DISTINCT user_id) FILTER (day = listen_date) AS listeners_1d,
       count(DISTINCT user_id) FILTER (day > listen_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d,
       count(DISTINCT user_id) FILTER (first_day = listen_date) AS new_listeners,
       listeners_1d / listeners_28d AS stickiness
FROM (SELECT DISTINCT day AS listen_date FROM active)
JOIN active ON day BETWEEN listen_date - 27 AND listen_date GROUP BY listen_date
"""

COHORT_RETENTION = f"""
SELECT cohort_week, ((listen_time::DATE - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM streams
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM ({_ACCOUNTS}))
USING (user_id)
WHERE listen_time >= cohort_week GROUP BY 1, 2, 3
"""

LISTENER_PROFILES = f"""
WITH volumes AS (
    SELECT user_id, count(*) AS listens, count(DISTINCT track_id) AS distinct_tracks,
           count(DISTINCT listen_time::DATE) AS active_days, max(listen_time) AS last_listen
    FROM streams GROUP BY ALL
), days AS (
    SELECT DISTINCT user_id, listen_time::DATE AS day,
           dense_rank() OVER (PARTITION BY user_id ORDER BY listen_time::DATE) AS ordinal
    FROM streams
), streaks AS (
    SELECT user_id, max(b.day - a.day + 1) AS longest_streak
    FROM days a JOIN days b USING (user_id) WHERE b.day - a.day = b.ordinal - a.ordinal GROUP BY ALL
), favourites AS (
    SELECT user_id, first(track_genre ORDER BY n DESC, track_genre) AS top_genre
    FROM (SELECT user_id, track_genre, count(*) AS n FROM ({GENRE_LISTENS}) GROUP BY ALL)
    GROUP BY ALL
), everyone AS (
    SELECT user_id, count(known) > 0 AS registered
    FROM (SELECT user_id, 1 AS known FROM users UNION ALL SELECT user_id, NULL FROM streams)
    WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, registered, coalesce(listens, 0) AS listens,
       coalesce(distinct_tracks, 0) AS distinct_tracks, coalesce(active_days, 0) AS active_days,
       coalesce(longest_streak, 0) AS longest_streak, last_listen, top_genre
FROM everyone LEFT JOIN volumes USING (user_id) LEFT JOIN streaks USING (user_id)
LEFT JOIN favourites USING (user_id)
"""

LISTENING_SESSIONS = """
WITH gaps AS (
    SELECT *, epoch_us(listen_time) - epoch_us(lag(listen_time) OVER in_time) AS gap_us
    FROM streams WHERE user_id IS NOT NULL AND listen_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY listen_time)
), numbered AS (
    SELECT *, (1 + count(*) FILTER (gap_us > 1800e6) OVER in_time)::INT AS session_no
    FROM gaps WINDOW in_time AS (PARTITION BY user_id ORDER BY listen_time)
)
SELECT user_id, session_no, min(listen_time) AS session_start, max(listen_time) AS session_end,
       count(*) AS listens, count(DISTINCT track_id) AS distinct_tracks,
       first(track_id ORDER BY listen_time, track_id) FILTER (track_id IS NOT NULL)
           AS first_track_id
FROM numbered GROUP BY ALL
"""

_PLAYS_WITH_NEXT_TRACK = """
SELECT *, lead(track_id) OVER in_time AS next_track_id,
       epoch_us(lead(listen_time) OVER in_time) - epoch_us(listen_time) AS gap_us,
       gap_us <= 1800e6 AS followed
FROM (SELECT DISTINCT user_id, track_id, listen_time FROM streams)
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
WINDOW in_time AS (PARTITION BY user_id ORDER BY listen_time, track_id)
"""

SKIP_RATES = f"""
SELECT track_id, count(*) AS plays, count(*) FILTER (followed) AS followed_plays,
       count(*) FILTER (gap_us < 30e6) AS skips, skips / nullif(followed_plays, 0) AS skip_rate,
       if(duration_ms IS NULL, NULL, count(*) FILTER (followed AND gap_us / 1000 >= duration_ms))
           AS completions
FROM ({_PLAYS_WITH_NEXT_TRACK}) LEFT JOIN ({TRACK_DURATIONS}) USING (track_id) GROUP BY track_id, duration_ms
"""

CO_LISTENED_TRACKS = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS baskets
    FROM (SELECT DISTINCT user_id, listen_time::DATE AS day, track_id FROM streams)
    WHERE user_id IS NOT NULL AND day IS NOT NULL
), pairs AS (
    SELECT a.track_id, b.track_id AS partner_id, count(*) AS shared_baskets,
           shared_baskets / (a.baskets + b.baskets - shared_baskets) AS similarity
    FROM entries a JOIN entries b USING (user_id, day) WHERE a.track_id <> b.track_id
    GROUP BY a.track_id, b.track_id, a.baskets, b.baskets HAVING shared_baskets >= 2
)
SELECT track_id,
       row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, partner_id)::INT
           AS position,
       partner_id, shared_baskets, similarity
FROM pairs QUALIFY position <= 5
"""

TRACK_FLOW_RANK = f"""
WITH RECURSIVE plays AS MATERIALIZED ({_PLAYS_WITH_NEXT_TRACK}), steps AS MATERIALIZED (
    SELECT track_id, next_track_id FROM plays WHERE followed AND track_id <> next_track_id
), nodes AS MATERIALIZED (
    SELECT track_id, (SELECT count(*) FROM steps WHERE next_track_id = t.track_id) AS in_weight,
           (SELECT count(*) FROM steps WHERE track_id = t.track_id) AS out_weight,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT track_id FROM plays) t
), ranks AS (
    SELECT 0 AS iteration, track_id, in_weight, out_weight, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, track_id, in_weight, out_weight, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(out_weight = 0, score, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT next_track_id, sum(score / out_weight) AS inflow
        FROM ranks JOIN steps USING (track_id) GROUP BY ALL
    ) ON track_id = next_track_id
    WHERE iteration < 20
)
SELECT track_id, in_weight, out_weight, score FROM ranks WHERE iteration = 20
"""

GENRE_AUDIO_PROFILE = f"""
SELECT track_genre, hour(listen_time)::INT AS listen_hour, count(*) AS listens,
       avg(energy) FILTER (isfinite(energy)) AS avg_energy,
       avg(danceability) FILTER (isfinite(danceability)) AS avg_danceability,
       avg(valence) FILTER (isfinite(valence)) AS avg_valence,
       median(tempo) FILTER (isfinite(tempo) AND tempo > 0) AS median_tempo,
       avg(explicit::INT) AS explicit_share
FROM streams JOIN ({_FIRST_LISTINGS}) USING (track_id)
WHERE listen_time IS NOT NULL AND track_genre IS NOT NULL GROUP BY ALL
"""

COLLABORATION_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.artist, b.artist AS partner FROM ({_CREDITS}) a JOIN ({_CREDITS}) b USING (id)
), reached AS (
    SELECT artist, artist AS origin FROM links GROUP BY artist HAVING artist = min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (artist) WHERE origin < partner
)
SELECT artist, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, collaborators
FROM (SELECT artist, min(origin) AS group_name FROM reached GROUP BY ALL)
JOIN (SELECT artist, count(*) - 1 AS collaborators FROM links GROUP BY ALL) USING (artist)
"""

JOIN_COVERAGE = """
WITH matched AS (
    SELECT *,
           (SELECT count(*) FROM songs WHERE track_id IS NOT DISTINCT FROM l.track_id) AS listings,
           (SELECT count(*) FROM users WHERE user_id IS NOT DISTINCT FROM l.user_id) AS records
    FROM streams l
)
SELECT listen_time::DATE AS listen_date, count(*) AS listens,
       count(*) FILTER (track_id IS NULL) AS null_track,
       count(track_id) FILTER (listings = 0) AS unknown_track,
       count(track_id) FILTER (listings > 1) AS repeated_track,
       count(*) FILTER (user_id IS NULL) AS null_user,
       count(user_id) FILTER (records = 0) AS unknown_user,
       count(user_id) FILTER (records > 1) AS repeated_user,
       sum(listings * records)::BIGINT AS joined_rows
FROM matched GROUP BY ALL
"""

_NORMALIZED_TRACK_ID = "lower(regexp_extract(trim(track_id, ' '), '[^:]*$')) AS bare_id"

TRACK_ID_REPAIRS = f"""
SELECT played.track_id, listens,
       if(count(DISTINCT listed.track_id) = 1, min(listed.track_id), NULL) AS repaired_id
FROM (
    SELECT track_id, {_NORMALIZED_TRACK_ID}, count(*) AS listens
    FROM streams ANTI JOIN songs USING (track_id) WHERE track_id IS NOT NULL GROUP BY ALL
) played LEFT JOIN (SELECT track_id, {_NORMALIZED_TRACK_ID} FROM songs) listed USING (bare_id)
GROUP BY ALL
"""


def _build_duplicate_keys_sql(table: str, key: str, columns: set[str]) -> str:
    value_cols = sorted(columns - {key})
    diff_exprs = ", ".join(
        f"""if(count(DISTINCT ["{c}"]) > 1, '{c}', NULL)""" for c in value_cols
    )
    return f"""
    SELECT '{table}' AS dataset, {key}::TEXT AS key_value, count(*) AS row_count,
           count(DISTINCT ({", ".join(f'"{name}"' for name in value_cols)})) AS version_count,
           concat_ws(',', {diff_exprs}) AS differing_columns
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING row_count > 1
    """


KEY_CONFLICTS = f"""
{_build_duplicate_keys_sql("songs", "track_id", set(SONGS) - {"id"})}
UNION ALL
{_build_duplicate_keys_sql("users", "user_id", set(USERS))}
"""

UPLOAD_QUALITY = """
WITH uploaded AS (
    SELECT *, (user_id, track_id, listen_time) AS listen,
           min(arrived_at) OVER (PARTITION BY upload_id) AS first_arrival
    FROM streams
), sightings AS (
    SELECT *, rank() OVER (PARTITION BY listen ORDER BY first_arrival, upload_id) AS sighting
    FROM uploaded
)
SELECT upload_id, first_arrival, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL OR track_id IS NULL OR listen_time IS NULL)
           AS incomplete_rows,
       count(*) - count(DISTINCT listen) AS repeated_rows,
       count(*) FILTER (sighting > 1) AS seen_before_rows,
       count(*) FILTER (arrived_at > listen_time + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (listen_time > arrived_at) AS future_rows,
       seen_before_rows = row_count AS resent
FROM sightings GROUP BY upload_id, first_arrival
"""

# Exact baselines for the sketch-based estimates.
EXACT_GENRE_REACH = f"""
WITH plays AS (
    SELECT *, listen_time::DATE AS day,
           min(listen_time::DATE) OVER (PARTITION BY track_genre) AS first
    FROM ({GENRE_LISTENS}) WHERE user_id IS NOT NULL AND listen_time IS NOT NULL
)
SELECT track_genre, period, period_start, count(*) AS listens, count(DISTINCT user_id) AS listeners
FROM (
    SELECT *, unnest(['day', 'week', 'all']) AS period,
           unnest([day, date_trunc('week', day)::DATE, first]) AS period_start
    FROM plays
) GROUP BY ALL
"""

EXACT_WEEKLY_TRACK_LISTENS = """
SELECT date_trunc('week', listen_time)::DATE AS week_start, track_id, count(*) AS listens,
       sum(count(*)) OVER (PARTITION BY week_start)::BIGINT AS week_listens
FROM streams WHERE track_id IS NOT NULL AND listen_time IS NOT NULL GROUP BY 1, 2
"""

SORTED_ARRIVAL_DELAYS = """
SELECT arrived_at::DATE AS arrival_date,
       list_sort(list((floor(epoch(arrived_at)) - floor(epoch(listen_time)))::BIGINT)) AS delays
FROM streams WHERE listen_time IS NOT NULL GROUP BY ALL
"""

GENRE_AUDIENCES = f"""
SELECT track_genre, list(DISTINCT user_id) AS audience
FROM ({GENRE_LISTENS}) WHERE user_id IS NOT NULL GROUP BY ALL
"""
