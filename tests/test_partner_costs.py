"""Tests for the intermediate files written by the co-occurrence search."""

import pyarrow.parquet as pq

from spintally.operators.cooccurrence import find_top_cooccurring_items
from tests.stored_files import count_rows_with_columns, list_intermediate_files


def test_basket_items_are_stored_once_and_sorted_by_item_within_files(spark):
    basket_items_df = spark.range(200).selectExpr(
        "id % 7 AS basket", "string(id % 9) AS item"
    )
    files_before = list_intermediate_files(spark)
    assert find_top_cooccurring_items(basket_items_df, ["basket"], 2).count() == 18
    basket_files = {
        file
        for file in list_intermediate_files(spark) - files_before
        if count_rows_with_columns({file}, "basket", "item")
    }
    assert count_rows_with_columns(basket_files) == 63
    for file in basket_files:
        items = pq.read_table(file)["item"].to_pylist()
        assert items == sorted(items)
