"""Tests for PageRank on raw edges that are not pre-aggregated or materialized."""

from spintally.operators import graphs
from tests.compare import assert_rows_equal
from tests.huge import treated_as_huge
from tests.stored_files import count_rows_with_columns, list_intermediate_files


def test_duplicate_hub_edges_are_summed_without_materialization(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 12)
    edges = (
        [("a", "b", 1)] * 15
        + [("a", "c", 1)] * 5
        + [("a", "a", 0)] * 9
        + [("b", "a", 1)]
    )
    edges_df = spark.createDataFrame(edges, "source string, target string, weight int")
    files_before = list_intermediate_files(spark)
    with treated_as_huge(spark):
        ranks_df = graphs.page_rank(edges_df, iterations=1, damping=1, skew_of=edges_df)
    assert_rows_equal(
        ranks_df, [("a", 1, 20, 16 / 36), ("b", 15, 1, 13 / 36), ("c", 5, 0, 7 / 36)]
    )
    assert (
        count_rows_with_columns(
            list_intermediate_files(spark) - files_before, "source", "target"
        )
        == 0
    )
