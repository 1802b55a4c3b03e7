"""Exact top-k item similarity by basket co-occurrence, for baskets of any size.

A small basket contributes a bounded number of pair counts per item, aggregated before the
shuffle. A large basket is never exploded into pairs. It only increments those counts, and
`large_baskets` finds the few pairs that can reach the top k through large baskets alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.operators.filters import deduplicate_and_sort, filter_not_null
from spintally.operators.joins import lookup_join
from spintally.operators.large_baskets import (
    MIN_SHARED_BASKETS,
    find_most_similar_pairs,
    shared_baskets,
)
from spintally.operators.ranking import top_n_by_row_number
from spintally.operators.skew import HotKeyDetector
from spintally.session import get_shuffle_partitions
from spintally.workspace import use_compression_and_small_tasks, materialize

# This threshold only affects performance, not the result.
LARGE_BASKET = 300


def find_top_cooccurring_items(
    basket_items: DataFrame, basket_keys: Sequence[str], places: int
) -> DataFrame:
    """Return each `item` with `position`, `partner`, `shared` count and Jaccard `similarity`.

    `basket_items` has an `item` column and the `basket_keys` columns. Partners must share at least
    two baskets; ties go to the smallest partner.
    """
    with use_compression_and_small_tasks(basket_items.sparkSession):
        entries = _build_basket_entries(basket_items, basket_keys)
        items = materialize(_encode_items(entries))
        pairs = _build_candidate_pairs(entries, items, basket_keys, places)
        union_size = F.col("both_baskets") - F.col("shared")
        scored = pairs.select("code", "other", "shared", union_size.alias("either"))
        similarity = F.col("shared") / F.col("either")
        top_pairs = materialize(
            top_n_by_row_number(scored, ["code"], [similarity.desc(), "other"], places)
        )

    item_codes = items.select("item", "code")
    hot_keys = HotKeyDetector(top_pairs, ["code"], ["other"])
    decoded = lookup_join(top_pairs, item_codes, ["code"], skew_of=hot_keys)
    decoded = lookup_join(
        decoded, item_codes.toDF("partner", "other"), ["other"], skew_of=hot_keys
    )
    return decoded.select(
        "item", "position", "partner", "shared", similarity.alias("similarity")
    )


def _build_candidate_pairs(
    entries: DataFrame, items: DataFrame, basket_keys: Sequence[str], places: int
) -> DataFrame:
    """Return the top-k candidate pairs (`code`, `other`), with `shared` and `both_baskets`."""
    encoded = lookup_join(entries, items, ["item"])
    has_min_support = F.col("shared") >= MIN_SHARED_BASKETS
    both_in_large = _is_in_large_basket("code") & _is_in_large_basket("other")
    small_basket_counts = _count_pairs(
        encoded.filter(F.col("large_basket").isNull()), basket_keys
    )
    pair_counts = materialize(
        small_basket_counts.filter(has_min_support | both_in_large)
    )
    pairs = _symmetrise_pairs(
        _add_basket_counts(pair_counts.filter(~both_in_large), items)
    )
    if not items.filter(_is_in_large_basket("code")).isEmpty():
        large_entries = filter_not_null(encoded, "large_basket").select(
            "code", "baskets", "large_basket"
        )
        merged = _merge_large_basket_pairs(
            pair_counts.filter(both_in_large), materialize(large_entries), places
        )
        pairs = pairs.unionByName(
            _add_basket_counts(materialize(merged.filter(has_min_support)), items)
        )
    return pairs


def _add_basket_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add `both_baskets`, the sum of the two items' `baskets` counts."""
    hot_keys = HotKeyDetector(pairs, ["code"], ["other"])
    basket_counts = items.select("code", "baskets")
    with_item_count = lookup_join(pairs, basket_counts, ["code"], skew_of=hot_keys)
    with_both_counts = lookup_join(
        with_item_count,
        basket_counts.toDF("other", "other_baskets"),
        ["other"],
        skew_of=hot_keys,
    )
    total = F.col("baskets") + F.col("other_baskets")
    return with_both_counts.select(*pairs.columns, total.alias("both_baskets"))


def _build_basket_entries(
    basket_items: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate each basket's items and add a `large_basket` id, null for small baskets."""
    entries = materialize(
        deduplicate_and_sort(basket_items.select("item", *basket_keys))
    )
    large_baskets = (
        entries.groupBy(*basket_keys).count().filter(F.col("count") > LARGE_BASKET)
    )
    large_basket_ids = large_baskets.select(
        *basket_keys, F.monotonically_increasing_id().alias("large_basket")
    )
    return lookup_join(entries, materialize(large_basket_ids), basket_keys, "left")


def _encode_items(entries: DataFrame) -> DataFrame:
    """Return each `item` that meets minimum support, with its `baskets` count and integer `code`.

    Codes preserve item order. The lowest bit flags items that appear in a large basket.
    """
    code = 2 * F.monotonically_increasing_id() + F.col("in_large").cast("int")
    return (
        entries.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            (F.count("large_basket") > 0).alias("in_large"),
        )
        .filter(F.col("baskets") >= MIN_SHARED_BASKETS)
        .orderBy("item")
        .select("item", "baskets", code.alias("code"))
    )


def _is_in_large_basket(code_col: str) -> Column:
    return F.col(code_col).bitwiseAND(1) == 1


def _count_pairs(entries: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    """Count `shared` baskets for each pair with `code` < `other`. Basket size must be bounded."""
    later_codes = F.slice("codes", F.col("place") + 2, F.size("codes"))
    return (
        entries.repartition(get_shuffle_partitions(entries.sparkSession), *basket_keys)
        .groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .select("codes", F.posexplode("codes").alias("place", "code"))
        .select("code", later_codes.alias("others"))
        .sortWithinPartitions("code")
        .select("code", F.explode("others").alias("other"))
        .groupBy("code", "other")
        .agg(F.count("*").alias("shared"))
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "code", "other", "other", "code")
    return pairs.select(
        both_directions.alias("code", "other"), *pairs.drop("code", "other").columns
    )


def _merge_large_basket_pairs(
    pair_counts: DataFrame, large_entries: DataFrame, places: int
) -> DataFrame:
    """Add large-basket counts to `pair_counts`, plus the top pairs found only in large baskets."""
    large_counts = shared_baskets(pair_counts.select("code", "other"), large_entries)
    total_counts = (
        pair_counts.unionByName(large_counts)
        .groupBy("code", "other")
        .agg(F.sum("shared").alias("shared"))
    )
    # Large baskets alone undercount a pair only if it is also in `pair_counts`, so max is exact.
    combined = _symmetrise_pairs(total_counts).unionByName(
        find_most_similar_pairs(large_entries, places)
    )
    return combined.groupBy("code", "other").agg(F.max("shared").alias("shared"))
