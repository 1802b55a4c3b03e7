"""Tests that recommendation shuffle volume per listen does not grow with input size."""

from spintally.models import recommendations
from tests.compare import assert_rows_equal


def test_num_blocks_is_capped_at_core_count_until_blocks_exceed_max_size():
    block_counts = [
        recommendations.choose_num_blocks(n, 12) for n in (10, 10**6, 10**8, 10**9)
    ]
    assert block_counts == [1, 5, 12, 100]


def test_segment_scores_include_only_top_n_candidates(spark):
    items = [item for item in range(6) for _ in range(item + 1)]
    interactions = [(user, item, 0) for user, item in enumerate(items)]
    interactions_df = spark.createDataFrame(
        interactions, "user_id long, item long, segment int"
    )
    tracks_df = spark.createDataFrame(enumerate("abcdef"), "item long, track_id string")
    scores_df = recommendations.score_tracks_by_segment(
        interactions_df, tracks_df, places=1
    )
    assert_rows_equal(scores_df.select("track_id"), [("e",), ("f",)])
