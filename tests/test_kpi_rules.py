"""Tests for non-obvious rules of the core KPIs, using cases small enough to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spintally.kpis.genres import genre_kpis
from spintally.kpis.hours import hourly_kpis
from spintally.kpis.songs import get_top_songs, with_time_metrics
from spintally.schemas import LISTENS, SONGS, to_ddl
from tests.compare import assert_rows_equal
from tests.odd_rows import make_song

DAY = date(1970, 1, 2)
MIDNIGHT_EPOCH_SECONDS = 86_400


def make_timestamp(hour: int, second: int = 0) -> datetime:
    return datetime(1970, 1, 2, hour, 0, second)


@pytest.fixture
def frames(spark):
    def build_dataframes(listens, songs, users=None):
        dfs = [spark.createDataFrame(listens, to_ddl(LISTENS))]
        dfs.append(spark.createDataFrame(songs, to_ddl(SONGS)))
        if users is not None:
            dfs.append(spark.createDataFrame(users, "user_id bigint, user_age int"))
        return dfs

    return build_dataframes


def test_time_metrics_are_sum_and_mean_of_epoch_seconds(frames):
    listens = [
        (1, "a", make_timestamp(0, 1)),
        (1, "a", make_timestamp(0, 2)),
        (None, "a", make_timestamp(0, 6)),
        (2, "a", None),
    ]
    top_songs_df = get_top_songs(*frames(listens, [make_song(1, "a")])).drop(
        "track_name", "artists", "track_genre"
    )
    assert_rows_equal(
        top_songs_df,
        [
            (
                DAY,
                "a",
                3,
                1,
                3 * MIDNIGHT_EPOCH_SECONDS + 9,
                MIDNIGHT_EPOCH_SECONDS + 3.0,
            ),
            (None, "a", 1, 1, None, None),
        ],
    )


def test_total_time_stays_exact_beyond_64_bits(spark):
    totals_df = spark.range(1).select(
        F.lit(date(2024, 1, 1)).alias("report_date"),
        F.lit(10**11).alias("total_listens"),
        F.lit(7).alias("clock_seconds"),
    )
    assert (
        with_time_metrics(totals_df).first().total_listening_time
        == 1_704_067_200 * 10**11 + 7
    )


def test_top_songs_selects_three_per_genre_then_five_overall_with_ties(frames):
    play_counts = {
        "p1": 9,
        "p2": 8,
        "p3": 7,
        "p4": 6,
        "r1": 3,
        "r2": 2,
        "j1": 2,
        "j2": 1,
    }
    listens = [
        (1, track, make_timestamp(0))
        for track, count in play_counts.items()
        for _ in range(count)
    ]
    songs = [
        make_song(i, track, track_genre=track[0]) for i, track in enumerate(play_counts)
    ]
    top_track_ids = {
        row.track_id for row in get_top_songs(*frames(listens, songs)).collect()
    }
    assert top_track_ids == {"p1", "p2", "p3", "r1", "r2", "j1"}


def test_genre_share_counts_unmatched_tracks_and_every_listing(frames):
    listens = [(1, track, make_timestamp(0)) for track in ["b", "a", "unlisted", None]]
    songs = [
        make_song(1, "b", track_genre="pop", duration_ms=1_000),
        make_song(2, "a", track_genre="pop"),
        make_song(3, "a", track_genre="rock", duration_ms=4_000),
        make_song(4, None, track_genre="jazz"),
    ]
    assert_rows_equal(
        genre_kpis(*frames(listens, songs)),
        [(DAY, "pop", 2, 5, 0.4, 1.0, "a"), (DAY, "rock", 1, 5, 0.2, 4.0, "a")],
    )


def test_duplicated_user_counts_four_times_in_age_groups(frames):
    listens = [(1, "a", make_timestamp(3)), *[(2, "a", make_timestamp(3))] * 3]
    users = [(1, 70), (1, 70), (2, 30)]
    kpis_df = hourly_kpis(*frames(listens, [make_song(1, "a", artists="Ann")], users))
    assert_rows_equal(kpis_df, [(DAY, 3, 2, "Ann", 5, 2.5, 0.2, "66+")])


def test_hourly_kpis_require_users_and_artists_but_not_valid_ages(frames):
    listens = [
        (None, "a", make_timestamp(1)),
        (1, "nameless", make_timestamp(2)),
        (1, "b", make_timestamp(3)),
        (1, "a", make_timestamp(3)),
    ]
    songs = [
        make_song(1, "a", artists="Ann"),
        make_song(2, "b", artists="Bo"),
        make_song(3, "nameless"),
    ]
    kpis_df = hourly_kpis(*frames(listens, songs, [(1, 101), (None, 40)]))
    assert_rows_equal(kpis_df, [(DAY, 3, 1, "Ann", 1, 2.0, 1.0, "18-25")])
