"""Small test tables with nulls, duplicates, ties, hot keys and other edge cases.

All names, text and corrupted files are synthetic.
"""

import csv
import io
import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from spintally.schemas import LISTENS, REQUIRED_COLUMNS, SONGS, USERS
from spintally.sources.tables import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(38,10)": pa.decimal128(38, 10),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_TRACK, HOT_USER = "hit", 1

# The last two sort differently by code point than by UTF-16 code unit.
_TRACKS = [
    HOT_TRACK,
    "Hit",
    "hit ",
    "track:t1",
    *(f"t{n}" for n in range(16)),
    "～",
    "🎵",
]
_ARTIST_CREDITS = [
    None,
    "Ann",
    "ann",
    "Ann;Bo",
    " Bo ; Cy;",
    "Cy;Di;Cy",
    ";",
    "Éd;E\u0301d",
    "Ann;Fa;Gu",
]
_NAMES = [
    None,
    "NA",
    "null",
    'He said "hi", ok',
    "back\\slash\\",
    " padded ",
    "a\nb",
    "a\r\nb",
]
_GENRES = [None, "pop", "Pop", "rock", "r,n,b", "jazz"]
_AGES = [None, -1, 0, 1, 25, 26, 35, 36, 55, 65, 66, 100, 101]

# Boundary cases: the Unix epoch, a leap day, a DST transition, a Monday, midnight and the last day.
_SESSION_STARTS = [
    datetime(1969, 12, 31, 23, 30, 0, 500_000),
    datetime(2024, 2, 26, 0, 0),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 4, 12, 0),
    datetime(2024, 3, 10, 2, 0),
    datetime(2024, 3, 10, 23, 0),
    datetime(2024, 3, 17, 9, 0),
    datetime(2024, 3, 24, 23, 30),
    datetime(2024, 3, 30, 23, 45),
]
_SESSION_OFFSET_SECONDS = [0, 0, 29.999999, 30, 210, 1800, 3600, 5400.000001, 7300]
_ARRIVAL_DELAY_HOURS = [-2, 0, 0, 0.2, 24, 25, 26, 500]

_COUNTS = ["7", "12", " 12 ", "+3", "-4", "007"]
_TIMES = ["1.5", "1.70553600E9", " 2 ", ".5", "5.", "0.00000000005", "-1e-20"]
_BAD_FIELDS = [None, "", " ", "12.0x", "NaN", "1e40", "9" * 29, "١٢", "1_000"]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = Random(11)
    songs = _generate_songs(rng)
    users = _generate_users(rng)
    listens = _generate_listens(rng)
    days = [None, date(2024, 2, 1), date(2024, 2, 26), date(2024, 2, 26)]
    return {
        "streams": listens,
        "songs": songs,
        "users": users,
        "landing_files": _generate_landing_files(rng, songs, users, listens),
        "kpi_exports": _generate_exports(rng),
        "song_kpi_store": _generate_song_store(),
        "genre_kpi_store": [
            (day, genre, 3, None, 0.5, None, "old") for day in days for genre in _GENRES
        ],
        "hourly_kpi_store": [
            (day, hour, 2, "old", 1, 1.0, None, "66+")
            for day in days
            for hour in (None, 0, 17)
        ],
    }


def write_table(
    data_dir: Path, name: str, rows: Sequence[tuple], part_name: str = "all"
) -> None:
    """Write rows as one Parquet part file of the named table under `data_dir`."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{part_name}.parquet"
    )


def to_csv_text(header: Sequence[str], rows: Sequence[Sequence], **dialect) -> str:
    """Serialize a header and rows to CSV text with the standard library writer."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def make_song(song_id: int, track_id: str | None, **values) -> tuple:
    """Build a row of the songs table, defaulting unspecified columns to null."""
    return tuple(
        (dict.fromkeys(SONGS) | {"id": song_id, "track_id": track_id} | values).values()
    )


def _generate_songs(rng: Random) -> list[tuple]:
    def generate_audio_feature() -> float | None:
        is_edge_case = rng.random() < 0.03
        return (
            rng.choice([None, math.nan, math.inf, 0.0])
            if is_edge_case
            else rng.randint(1, 30) / 4
        )

    track_ids = [
        None,
        None,
        HOT_TRACK,
        HOT_TRACK,
        *_TRACKS[4:],
        *_TRACKS[4:10],
        "silent",
    ]
    songs = [
        make_song(
            100 - index,
            track_id,
            artists=rng.choice(_ARTIST_CREDITS),
            track_name=rng.choice(_NAMES),
            track_genre=rng.choice(_GENRES),
            duration_ms=rng.choice([None, 0, 30_000, 180_000, 3_600_000]),
            explicit=rng.choice([None, True, False]),
            **{
                column: generate_audio_feature()
                for column, dtype in SONGS.items()
                if dtype == "double"
            },
        )
        for index, track_id in enumerate(track_ids)
    ]
    return songs + [(200 + index, *row[1:]) for index, row in enumerate(songs[2:14:5])]


def _generate_users(rng: Random) -> list[tuple]:
    countries = [None, "", "  ", "Peru", " PERU ", "Chad"]
    signup_dates = [
        None,
        date(2023, 12, 31),
        date(2024, 2, 26),
        date(2024, 3, 3),
        date(2024, 3, 20),
    ]
    users = [
        (
            user_id,
            "Kim",
            rng.choice(_AGES),
            rng.choice(countries),
            rng.choice(signup_dates),
        )
        for user_id in [None, None, HOT_USER, *range(1, 13), 2, 3, 3, 99]
    ]
    return users + users[6:8]


def _generate_listens(rng: Random) -> list[tuple]:
    listens = []
    for _ in range(500):
        session_start = rng.choice(_SESSION_STARTS)
        listen_time = session_start + timedelta(
            seconds=rng.choice(_SESSION_OFFSET_SECONDS)
        )
        listens.append(
            (
                rng.choice([None, *range(2, 15), *[HOT_USER] * 7]),
                rng.choice([None, *_TRACKS, *[HOT_TRACK] * 10]),
                None if rng.random() < 0.03 else listen_time,
                rng.randint(1, 6),
                session_start + timedelta(hours=rng.choice(_ARRIVAL_DELAY_HOURS)),
            )
        )
    sparse_start = datetime(2024, 3, 2, 5)
    for hours, (user_id, track_id) in enumerate(
        [(None, "t1"), (4, None), *enumerate(_TRACKS[:14])]
    ):
        listens.append(
            (user_id, track_id, sparse_start + timedelta(hours=hours), 7, sparse_start)
        )
    redelivered = [(*row[:3], 8, datetime(2024, 3, 31, 6)) for row in listens[:4]]
    return listens + listens[:20] + redelivered


def _generate_landing_files(
    rng: Random, songs: list, users: list, listens: list
) -> list[tuple]:
    rows_by_dataset = {
        "songs": [row for row in songs if "\n" not in (row[4] or "")],
        "users": users,
        "streams": [
            (*row[:2], row[2] and row[2].replace(microsecond=0)) for row in listens
        ],
    }

    def generate_valid_csv(dataset: str) -> str:
        header = [*REQUIRED_COLUMNS[dataset], "extra"]
        column_order = rng.sample(range(len(header)), len(header))
        records = [
            [(*row, "x")[i] for i in column_order]
            for row in rng.sample(rows_by_dataset[dataset], 20)
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        columns = [header[i] for i in column_order]
        return to_csv_text(
            columns, records, quoting=quoting, lineterminator=line_ending
        )

    header = ",".join(LISTENS)
    edge_case_files = [
        (
            "streams",
            "sub folder/b [1].csv",
            f"\ufeff\r\n{header}\n\n+1,hit,2024-02-29T23:59:59\n2",
        ),
        ("streams", "streams/again.csv", f'{header},user_id\n"","a,""b""",,x\n'),
        ("streams", "header.csv", header),
        ("streams", "upper.CSV", "junk"),
        ("streams", "_SUCCESS", ""),
        ("streams", "lost.csv", None),
        ("streams", "empty.csv", ""),
        ("streams", "blank.csv", "\ufeff\n\r\n"),
        (
            "streams",
            "padded.csv",
            "user_id, track_id,LISTEN_TIME,\n1,a,2024-01-01,true\n",
        ),
        ("streams", "semicolons.csv", "user_id;track_id;listen_time\n1;a;\n"),
        ("streams", "wide.csv", f"{header}\n1,a,,\nx,a,x,x\n1,a,\n"),
        ("streams", "ids.csv", f"{header}\n 1,a,\n1.0,a,\n{2**63},a,\n{-(2**63)},a,\n"),
        (
            "streams",
            "times.csv",
            f"{header}\n1,a,2023-02-29 00:00:00\n1,a,2024-01-01 24:00:00\n",
        ),
        ("streams", "leap.csv", f"{header}\n1,a,2016-12-31 23:59:60\n1,a,2024-01-01\n"),
        (
            "songs",
            "values.csv",
            f"{','.join(SONGS)}\nx,t1,,,,1e3,1.5,yes,NaN,1e999,,-.5E1\n",
        ),
        ("users", "ages.csv", f"{','.join(USERS)}\n1,Kim,old,Peru,2024-02-30\n"),
        ("notes", "other.csv", "a,b\n1,2.5\n"),
    ]
    files = [(drop_id, *file) for drop_id, file in enumerate(edge_case_files)]
    files += [
        (drop_id, dataset, "a.csv", generate_valid_csv(dataset))
        for drop_id in range(len(files))
        for dataset in rows_by_dataset
    ]
    files += [
        (50, "streams", "a.csv", generate_valid_csv("streams")),
        (50, "songs", "a.csv", ""),
    ]
    files += [(51, "users", "a.tmp", "x")]
    return [
        (
            f"drop-{drop_id}/{dataset}/{name}",
            drop_id,
            dataset,
            9 if body is None else len(body.encode()),
            datetime(2024, 3, 1, rng.randint(0, 1)),
            body,
        )
        for drop_id, dataset, name, body in files
    ]


def _generate_exports(rng: Random) -> list[tuple]:
    rows = []
    for line_number in rng.sample(range(200), 200):
        export_index = line_number % 5
        fields = [
            rng.choice(
                ["2024-02-26", "2024-02-26 00:00:00", "2024-02-01", " ", "someday"]
            ),
            rng.choice(_TRACKS[:5]),
            *rng.choices(_COUNTS, k=2),
            *rng.choices(_TIMES, k=2),
        ]
        for _ in range(2):
            if export_index in (1, 4) and rng.random() < 0.3:
                fields[rng.randrange(6)] = rng.choice([*_BAD_FIELDS, "12.0"])
        rows.append(
            (
                line_number,
                datetime(2024, 3, 10, export_index),
                *fields[:2],
                None,
                "",
                "x",
                *fields[2:],
            )
        )
    unchanged = ("2024-02-01", "t9", None, None, None, "12", "07", "15e-1", "2.00")
    return [*rows, (200, datetime(2024, 3, 10), *unchanged)]


def _generate_song_store() -> list[tuple]:
    metrics = [
        (12, 7, Decimal("1.5"), Decimal(2), None),
        (None, None, None, None, "a note"),
    ]
    days = ("2024-02-01", "2024-02-26")
    keys = [(track_id, day) for track_id in (HOT_TRACK, "t9", "t1") for day in days]
    rows = [(*key, *metrics[index % 2]) for index, key in enumerate(keys)]
    return [
        *rows,
        (HOT_TRACK, "2024-03-04", 5, 1, Decimal("0.0000000001"), Decimal(0), "kept"),
    ]
