"""Compare reports on ten synthetic listens with hand-calculated expected rows."""

from datetime import date, datetime, timedelta

import pytest

from spintally.registry import named_queries
from tests.compare import assert_rows_equal
from tests.odd_rows import make_song, write_table
from tests.side_by_side import run_cases_concurrently

MON = date(2024, 3, 4)
TUE = date(2024, 3, 5)
NEXT_MON = date(2024, 3, 11)


def make_timestamp(day: date, seconds: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, 9) + timedelta(seconds=seconds)


TABLES = {
    "songs": [
        make_song(
            1,
            "a",
            artists="Ann; Bo",
            track_genre="pop",
            duration_ms=20_000,
            tempo=100.0,
        ),
        make_song(
            2, "a", artists="Ann", track_genre="rock", duration_ms=20_000, tempo=100.0
        ),
        make_song(
            3,
            "b",
            artists="Bo;Cy",
            track_genre="pop",
            tempo=140.0,
            energy=0.5,
            explicit=True,
        ),
        make_song(4, "silent", artists="Di"),
    ],
    "users": [
        (1, "Kim", 30, " Peru", MON),
        (1, "Kim", 40, "PERU", TUE),
        (2, "Lou", None, "Peru", TUE),
        (3, "Max", 20, "Chad", MON),
    ],
    "streams": [
        (1, "a", make_timestamp(MON), 1, make_timestamp(MON, 1_000)),
        (1, "a", make_timestamp(MON), 1, make_timestamp(MON, 1_000)),
        (1, "b", make_timestamp(MON, 29), 1, make_timestamp(MON, 1_000)),
        (1, "a", make_timestamp(MON, 1_829), 1, make_timestamp(MON, 1_000)),
        (1, "b", make_timestamp(TUE), 2, make_timestamp(NEXT_MON, 9)),
        (2, "b", make_timestamp(NEXT_MON), 2, make_timestamp(NEXT_MON, 9)),
        (9, "unlisted", make_timestamp(NEXT_MON), 2, make_timestamp(NEXT_MON, 9)),
        (None, None, None, 2, make_timestamp(NEXT_MON, 9)),
        (1, "a", make_timestamp(MON), 2, make_timestamp(NEXT_MON, 9)),
        (2, "b", make_timestamp(NEXT_MON), 3, make_timestamp(NEXT_MON, 9)),
    ],
}

EXPECTED = {
    "top_genres_daily": [
        (MON, "pop", 5, 1, 2, 1),
        (MON, "rock", 4, 1, 1, 2),
        (TUE, "pop", 1, 1, 1, 1),
        (NEXT_MON, "pop", 2, 1, 1, 1),
    ],
    "artist_daily_chart": [
        (MON, "Bo", 5, 1, 2, 1),
        (MON, "Ann", 4, 1, 1, 2),
        (MON, "Cy", 1, 1, 1, 3),
        *((TUE, artist, 1, 1, 1, 1) for artist in ("Bo", "Cy")),
        *((NEXT_MON, artist, 2, 1, 1, 1) for artist in ("Bo", "Cy")),
    ],
    "country_weekly_chart": [
        ("peru", MON, 1, "a", 4, None),
        ("peru", MON, 2, "b", 2, None),
        ("peru", NEXT_MON, 1, "b", 2, 2),
    ],
    "trending_songs": [
        (MON, 1, "a", 4, 0, 4.0),
        (MON, 2, "b", 1, 0, 1.0),
        (TUE, 1, "b", 1, 1, 7 / 8),
        (NEXT_MON, 1, "b", 2, 2, 14 / 9),
        (NEXT_MON, 2, "unlisted", 1, 0, 1.0),
    ],
    "genre_country_age_cube": [
        *((0, "pop", "peru", "36-45", 6, 1), (0, "pop", "peru", None, 2, 1)),
        *((2, "pop", None, "36-45", 6, 1), (2, "pop", None, None, 2, 1)),
        *((4, None, "peru", "36-45", 6, 1), (4, None, "peru", None, 2, 1)),
        *((6, None, None, "36-45", 6, 1), (6, None, None, None, 4, 2)),
        (1, "pop", "peru", None, 8, 2),
        (3, "pop", None, None, 8, 2),
        (5, None, "peru", None, 8, 2),
        (7, None, None, None, 10, 3),
        *((grouping_id, None, None, None, 2, 1) for grouping_id in range(6)),
    ],
    "rolling_active_listeners": [
        (MON, 1, 1, 1, 1, 1.0),
        (TUE, 1, 1, 1, 0, 1.0),
        (NEXT_MON, 2, 3, 3, 2, 2 / 3),
    ],
    "signup_cohort_retention": [(MON, 0, 3, 1, 1 / 3), (MON, 1, 3, 1, 1 / 3)],
    "user_listening_profile": [
        (1, True, 6, 2, 2, 2, make_timestamp(TUE), "pop"),
        (2, True, 2, 1, 1, 1, make_timestamp(NEXT_MON), "pop"),
        (3, True, 0, 0, 0, 0, None, None),
        (9, False, 1, 1, 1, 1, make_timestamp(NEXT_MON), None),
    ],
    "listening_sessions": [
        (1, 1, make_timestamp(MON), make_timestamp(MON, 1_829), 5, 2, "a"),
        (1, 2, make_timestamp(TUE), make_timestamp(TUE), 1, 1, "b"),
        (2, 1, make_timestamp(NEXT_MON), make_timestamp(NEXT_MON), 2, 1, "b"),
        (9, 1, make_timestamp(NEXT_MON), make_timestamp(NEXT_MON), 1, 1, "unlisted"),
    ],
    "track_skip_rates": [
        ("a", 2, 1, 1, 1.0, 1),
        ("b", 3, 1, 0, 0.0, None),
        ("unlisted", 1, 0, 0, None, None),
    ],
    "genre_audio_profile": [("pop", 9, 8, 0.5, None, None, 120.0, 1.0)],
    "artist_collaboration_groups": [
        ("Ann", "Ann", 3, 1),
        ("Bo", "Ann", 3, 2),
        ("Cy", "Ann", 3, 1),
        ("Di", "Di", 1, 0),
    ],
    "join_coverage_audit": [
        (MON, 5, 0, 0, 4, 0, 0, 5, 18),
        (TUE, 1, 0, 0, 0, 0, 0, 1, 2),
        (NEXT_MON, 3, 0, 1, 0, 0, 1, 0, 2),
        (None, 1, 1, 0, 0, 1, 0, 0, 0),
    ],
    "dimension_key_conflicts": [
        ("songs", "a", 2, 2, "artists,track_genre"),
        ("users", "1", 2, 2, "created_at,user_age,user_country"),
    ],
    "upload_quality_report": [
        (1, make_timestamp(MON, 1_000), 4, 0, 1, 0, 0, 1, False),
        (2, make_timestamp(NEXT_MON, 9), 5, 1, 0, 1, 2, 0, False),
        (3, make_timestamp(NEXT_MON, 9), 1, 0, 0, 1, 0, 0, True),
    ],
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in TABLES.items():
        write_table(data_dir, name, rows)
    return run_cases_concurrently(
        request, lambda name: named_queries()[name](spark, str(data_dir)).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])
