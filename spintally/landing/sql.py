"""DuckDB SQL reference implementations of the landing file reports, used to test the Spark jobs."""

from spintally.kpis.sql import INTEGER_PATTERN, NUMBER_PATTERN, strict_cast
from spintally.schemas import LISTENS, SONGS, USERS

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "boolean": "(?i)true|false",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + "[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def field_sql(name: str, data_type: str = "string") -> str:
    """Return SQL that casts a `RECORDS` field to `data_type`, or to null if empty or invalid."""
    raw_expr = f"nullif(fields[list_position(header, '{name}')], '')"
    if data_type == "string":
        return raw_expr
    cast_expr = strict_cast(raw_expr, _TYPE_PATTERNS[data_type], data_type)
    return (
        f"if(isfinite({cast_expr}), {cast_expr}, NULL)"
        if data_type == "double"
        else cast_expr
    )


def is_malformed_sql(name: str, data_type: str) -> str:
    """Return SQL that checks whether a `RECORDS` field is non-empty but not a valid `data_type`."""
    return f"({field_sql(name)} IS NOT NULL AND {field_sql(name, data_type)} IS NULL)"


SOURCE_READINESS = """
SELECT drop_id,
       count(*) FILTER (size_bytes > 0 AND dataset = 'songs') AS song_files,
       count(*) FILTER (size_bytes > 0 AND dataset = 'users') AS user_files,
       count(*) FILTER (size_bytes > 0 AND dataset = 'streams') AS stream_files,
       coalesce(sum(size_bytes) FILTER (size_bytes > 0 AND dataset = 'streams'), 0)::BIGINT
           AS stream_bytes,
       song_files > 0 AND user_files > 0 AND stream_files > 0 AS ready
FROM landing_files GROUP BY drop_id
"""

LATEST_CSV_FILES = """
SELECT drop_id, dataset, path, modified_at, size_bytes,
       count(*) OVER (PARTITION BY drop_id, dataset) AS candidates
FROM landing_files WHERE size_bytes > 0 AND ends_with(path, '.csv')
QUALIFY row_number() OVER (PARTITION BY drop_id, dataset ORDER BY modified_at DESC, path) = 1
"""

_PARSED_FILES = rf"""
SELECT path, drop_id, dataset, body IS NULL AS unreadable,
       [line FOR line IN regexp_split_to_array(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n')
        IF line <> ''] AS lines,
       [[if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
        FOR line IN lines] AS cells,
       cells[1] AS header,
       CASE dataset WHEN 'songs' THEN {sorted(SONGS)} WHEN 'users' THEN {sorted(USERS)}
                    WHEN 'streams' THEN {sorted(LISTENS)} END AS required
FROM landing_files WHERE ends_with(path, '.csv')
"""

_ALL_RECORDS = f"""
SELECT path, drop_id, dataset, header, required, unnest(range(1, len(lines))) AS record_no,
       unnest(lines[2:]) AS raw_line, unnest(cells[2:]) AS fields
FROM ({_PARSED_FILES})
"""

RECORDS = f"SELECT * FROM ({_ALL_RECORDS}) WHERE list_has_all(header, required)"

FILE_REPORT = f"""
SELECT path, drop_id, dataset, greatest(len(lines) - 1, 0) AS record_count,
       CASE WHEN header IS NOT NULL THEN coalesce(array_to_string(
           [name FOR name IN required IF NOT list_contains(header, name)], ','), '')
       END AS missing_columns,
       CASE WHEN unreadable THEN 'unreadable' WHEN header IS NULL THEN 'empty'
            WHEN NOT list_has_all(header, required) THEN 'missing_columns'
            WHEN list_max([len(line) FOR line IN cells]) > len(header) THEN 'too_many_fields'
            ELSE 'ok' END AS status
FROM ({_PARSED_FILES}) WHERE required IS NOT NULL
"""

DROP_VALIDATION_RESULTS = f"""
SELECT drop_id,
       coalesce(bool_and(status = 'ok') FILTER (dataset = 'songs'), false) AS songs_valid,
       coalesce(bool_and(status = 'ok') FILTER (dataset = 'users'), false) AS users_valid,
       coalesce(bool_and(status = 'ok') FILTER (dataset = 'streams'), false) AS streams_valid,
       songs_valid AND users_valid AND streams_valid AS proceed
FROM (SELECT DISTINCT drop_id FROM landing_files) LEFT JOIN ({FILE_REPORT}) USING (drop_id)
GROUP BY drop_id
"""

CHECKED_LISTENS = f"""
SELECT path, record_no, raw_line, {field_sql("user_id", "bigint")} AS user_id,
       {field_sql("track_id")} AS track_id, {field_sql("listen_time", "timestamp")} AS listen_time,
       CASE WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN {is_malformed_sql("user_id", "bigint")} THEN 'bad_user_id'
            WHEN {is_malformed_sql("listen_time", "timestamp")} THEN 'bad_listen_time' END AS reason
FROM ({RECORDS}) WHERE dataset = 'streams'
"""

TYPED_LISTENS = (
    f"SELECT * EXCLUDE (raw_line, reason) FROM ({CHECKED_LISTENS}) WHERE reason IS NULL"
)

REJECTED_LISTENS = f"""
SELECT path, record_no, reason, raw_line FROM ({CHECKED_LISTENS}) WHERE reason IS NOT NULL
"""

TYPED_SONGS = f"""
SELECT path, record_no,
       {", ".join(f'{field_sql(name, data_type)} AS "{name}"' for name, data_type in SONGS.items())},
       {" + ".join(f"{is_malformed_sql(name, data_type)}::INT" for name, data_type in SONGS.items())} AS bad_values
FROM ({RECORDS}) WHERE dataset = 'songs'
"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({strict_cast('cell', _TYPE_PATTERNS[data_type], data_type)}) = count(cell) THEN '{data_type}'"
    for data_type in ("bigint", "double", "boolean", "date", "timestamp")
)

TYPE_DRIFT = f"""
WITH names AS (
    SELECT path, dataset, generate_subscripts(header, 1)::INT AS position,
           unnest(header) AS column_name
    FROM ({_PARSED_FILES})
), cells AS (
    SELECT path, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS cell
    FROM ({_ALL_RECORDS})
), inferred AS (
    SELECT path, dataset, position, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty' {_TYPE_INFERENCE_CASES} ELSE 'string' END
               AS inferred_type
    FROM names LEFT JOIN cells USING (path, position) GROUP BY ALL
), usual AS (
    SELECT dataset, column_name, first(inferred_type ORDER BY n DESC, inferred_type) AS usual_type
    FROM (SELECT dataset, column_name, inferred_type, count(*) AS n FROM inferred GROUP BY ALL)
    WHERE inferred_type <> 'empty' GROUP BY ALL
)
SELECT path, position, column_name, inferred_type, usual_type,
       inferred_type <> 'empty' AND inferred_type <> usual_type AS drifts
FROM inferred LEFT JOIN usual USING (dataset, column_name)
"""
