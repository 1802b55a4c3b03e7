"""A minimal CSV dataset of three listens and its expected KPI rows."""

from datetime import date
from pathlib import Path

from spintally.plans.inputs import InputFolders
from spintally.schemas import LISTENS, SONGS, USERS
from tests.folders import write_files
from tests.odd_rows import to_csv_text, make_song

DAY = date(1970, 1, 1)

STREAM_FILES = {
    "1.csv": to_csv_text(LISTENS, [(1, "a", "1970-01-01 00:00:10"), (1, "a", None)]),
    "2.csv": to_csv_text(
        ["listen_time", "user_id", "track_id"], [("1970-01-01T00:00:20", 2, "a")]
    ),
}

SONG_ROW = ("a", "1970-01-01", 2, 2, 30, 15)
GENRE_ROW = (DAY, "pop", 2, 2, 1.0, 60.0, "a")
HOUR_ROW = (DAY, 0, 2, "Ann", 2, 1.0, 0.5, "26-35")


def write_sources(base_dir: Path, title: str = "two\nlines") -> InputFolders:
    """Write the streams, songs and users CSVs under `base_dir`, with one song named `title`."""
    song = make_song(
        1, "a", artists="Ann", track_name=title, track_genre="pop", duration_ms=60_000
    )
    users = [(user_id, "Kim", 30, "Peru", "1970-01-01") for user_id in (1, 2)]
    return InputFolders(
        streams=write_files(base_dir / "streams", STREAM_FILES),
        songs=write_files(
            base_dir / "songs", {"songs.csv": to_csv_text(SONGS, [song])}
        ),
        users=write_files(base_dir / "users", {"users.csv": to_csv_text(USERS, users)}),
    )
