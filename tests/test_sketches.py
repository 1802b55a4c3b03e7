"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from spintally.reports import queries, sketches
from spintally.reports import sql as exact
from tests.compare import connect_duckdb


@pytest.fixture(params=["odd_data", "large_sample_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_genre_reach_is_within_error_bounds(spark, data):
    expected = {
        row[:3]: row[3:]
        for row in connect_duckdb(data).sql(exact.EXACT_GENRE_REACH).fetchall()
    }
    actual = {
        row[:3]: row[3:] for row in queries.approx_genre_reach(spark, data).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (listens, listeners) in expected.items():
        assert actual[key] == (listens, pytest.approx(listeners, rel=0.05, abs=2))


def test_heavy_hitter_tracks_are_within_error_bounds(spark, data):
    actual = {
        row[:2]: row[2:] for row in queries.approx_heavy_tracks(spark, data).collect()
    }
    exact_counts = connect_duckdb(data).sql(exact.EXACT_WEEKLY_TRACK_LISTENS).fetchall()
    assert actual.keys() <= {row[:2] for row in exact_counts}
    for week, track, listens, total in exact_counts:
        if (week, track) in actual:
            assert listens >= 0.003 * total
            assert actual[week, track] == (
                pytest.approx(listens, abs=0.001 * total),
                total,
            )
        else:
            assert listens < 0.005 * total


def test_arrival_delay_quantiles_are_within_error_bounds(spark, data):
    delays_by_date = dict(
        connect_duckdb(data).sql(exact.SORTED_ARRIVAL_DELAYS).fetchall()
    )
    actual = queries.approx_arrival_delay_quantiles(spark, data).collect()
    assert len(actual) == len(delays_by_date)
    for row in actual:
        delays = delays_by_date[row.arrival_date]
        assert (row.listens, row.min_delay, row.max_delay) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        rank_tolerance = 0.002 * len(delays) + 1
        for name, quantile in sketches.DELAY_QUANTILES.items():
            min_rank = bisect_left(delays, row[name]) + 1
            max_rank = bisect_right(delays, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(delays)
                <= max_rank + rank_tolerance
            )


def test_genre_audience_overlap_is_within_error_bounds(spark, data):
    rows = connect_duckdb(data).sql(exact.GENRE_AUDIENCES).fetchall()
    audiences = {genre: set(users) for genre, users in rows}
    actual = queries.approx_genre_audience_overlap(spark, data).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for genre_a, genre_b, shared_listeners, jaccard in actual:
        intersection_size = len(audiences[genre_a] & audiences[genre_b])
        union_size = len(audiences[genre_a] | audiences[genre_b])
        assert shared_listeners == pytest.approx(
            intersection_size, abs=max(2, 0.05 * union_size)
        )
        assert jaccard == pytest.approx(intersection_size / union_size, abs=0.05)
