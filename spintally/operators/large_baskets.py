"""Item co-occurrence in baskets that are too large to explode into pairs.

Each entry records that item `code` is in a `large_basket`; `baskets` is its total basket count.
Items with the same set of large baskets have the same *signature*. The sets are intersected as
bitsets, with 64 baskets per word.
"""

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.operators.joins import lookup_join
from spintally.operators.ranking import top_n_by_row_number
from spintally.session import get_shuffle_partitions
from spintally.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SHARED_BASKETS = 2

# These sizes only affect performance, not the result. Block sizes are in bitset words.
FEW_BASKETS = 8
ASKING_BLOCK = 4_000
RIVAL_BLOCK = 200_000
_FIRST_RIVALS = 64
_PAIRS_PER_BATCH = 2**20

_WORD_BITS = 64
_PAIR_SCHEMA = "asker bigint, other bigint, shared bigint, closeness double"


def shared_baskets(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return partial `shared` counts that sum to the large baskets `code` and `other` share."""
    words = materialize(_words(entries).drop("baskets"))
    with_item_bits = lookup_join(pairs, words, ["code"])
    with_both_bits = lookup_join(
        with_item_bits, words.toDF("other", "word", "other_bits"), ["other", "word"]
    )
    shared = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
    return with_both_bits.select("code", "other", shared.cast("bigint").alias("shared"))


def find_most_similar_pairs(entries: DataFrame, places: int) -> DataFrame:
    """Find at least the `places` most similar `other` items per `code` by `shared` large baskets.

    Among items with the same signature, only those with the lowest basket counts can be a top
    match, so only they are candidates. Those that also have equal basket counts have the same
    matches, so one query item represents them all. One extra match is fetched because an item may
    match itself.

    Items in few large baskets are joined on subsets of those baskets, in linear time. Only items
    in many need pairwise comparison, which stops once no remaining candidate can be similar enough.
    """
    signature = F.struct(
        *(F.bit_xor(F.xxhash64("large_basket", F.lit(seed))) for seed in (1, 2))
    )
    by_item = entries.groupBy("code", "baskets")
    items = by_item.agg(signature.alias("signature"), F.count("*").alias("size"))
    items = materialize(items.filter(F.col("size") >= MIN_SHARED_BASKETS))
    candidates = top_n_by_row_number(
        items, ["signature"], ["baskets", "code"], places + 1
    )
    equivalent_items = items.groupBy("signature", "baskets", "size")
    queries = materialize(equivalent_items.agg(F.min("code").alias("asker")))

    query_entries = materialize(
        entries.join(queries.select("asker", "size").toDF("code", "size"), "code")
    )
    candidate_entries = materialize(
        entries.join(candidates.select("code", "size"), "code")
    )
    has_few_baskets = F.col("size") <= FEW_BASKETS
    matches = (
        _match_by_subsets(
            query_entries.filter(has_few_baskets),
            candidate_entries.filter(has_few_baskets),
            places + 1,
        )
        .unionByName(
            _match_by_block_comparison(
                query_entries.filter(has_few_baskets),
                candidate_entries.filter(~has_few_baskets),
                places + 1,
            )
        )
        .unionByName(
            _match_by_block_comparison(
                query_entries.filter(~has_few_baskets), candidate_entries, places + 1
            )
        )
    )
    top_matches = materialize(
        top_n_by_row_number(
            matches, ["asker"], [F.desc("closeness"), "other"], places + 1
        )
    )
    item_matches = lookup_join(
        items, queries.join(top_matches, "asker"), ["signature", "baskets"]
    )
    return item_matches.filter(F.col("code") != F.col("other")).select(
        "code", "other", "shared"
    )


def _words(entries: DataFrame) -> DataFrame:
    bit_mask = F.expr(f"shiftleft(1L, CAST(large_basket % {_WORD_BITS} AS INT))")
    word_index = F.expr(f"large_basket DIV {_WORD_BITS}").alias("word")
    return entries.groupBy("code", "baskets", word_index).agg(
        F.bit_or(bit_mask).alias("bits")
    )


def _match_by_subsets(
    queries: DataFrame, candidates: DataFrame, places: int
) -> DataFrame:
    """Match queries to candidates by joining on subsets of their large baskets.

    A top match must have one of the lowest basket counts among candidates with the shared subset.
    """

    def explode_subsets(entries: DataFrame) -> DataFrame:
        basket_ids = F.sort_array(F.collect_list("large_basket")).alias("held")
        masks = F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, size(held)) - 1")))
        with_masks = (
            entries.groupBy("code", "baskets")
            .agg(basket_ids)
            .withColumn("choice", masks)
        )
        subset = F.filter("held", lambda _, i: F.bit_get("choice", i) == 1).alias(
            "subset"
        )
        return with_masks.filter(F.bit_count("choice") >= MIN_SHARED_BASKETS).select(
            "code", "baskets", subset
        )

    top_candidates = top_n_by_row_number(
        explode_subsets(candidates), ["subset"], ["baskets", "code"], places
    )
    top_candidates = materialize(
        top_candidates.drop("position").toDF("other", "other_baskets", "subset")
    )
    total = (F.col("baskets") + F.col("other_baskets")).alias("total")
    by_pair = lookup_join(explode_subsets(queries), top_candidates, ["subset"]).groupBy(
        "code", "other", total
    )
    pair_counts = by_pair.agg(F.max(F.size("subset")).cast("bigint").alias("shared"))
    return pair_counts.selectExpr(
        "code AS asker", "other", "shared", "shared / total AS closeness"
    )


def _match_by_block_comparison(
    queries: DataFrame, candidates: DataFrame, places: int
) -> DataFrame:
    """Compare each query block with each candidate block on the bitset words they share."""

    def assign_blocks(entries: DataFrame, block_size: int, block_col: str) -> DataFrame:
        words = _words(entries)
        num_blocks = max(math.ceil(words.count() / block_size), 1)
        return words.withColumn(
            block_col, F.pmod(F.xxhash64("code"), F.lit(num_blocks))
        )

    def replicate_to_blocks(
        words: DataFrame, other_words: DataFrame, block_col: str
    ) -> DataFrame:
        return words.join(other_words.select("word", block_col).distinct(), "word")

    queries = assign_blocks(queries, ASKING_BLOCK, "row").withColumn(
        "asks", F.lit(True)
    )
    candidates = assign_blocks(candidates, RIVAL_BLOCK, "column").withColumn(
        "asks", F.lit(False)
    )
    tiles = replicate_to_blocks(queries, candidates, "column").unionByName(
        replicate_to_blocks(candidates, queries, "row")
    )
    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "row", "column"
    )
    return partitioned.groupBy("row", "column").applyInArrow(
        lambda tile: _find_top_k_in_tile(tile, places), _PAIR_SCHEMA
    )


class _Items(NamedTuple):
    """Items sorted by `baskets` and `codes`, with an inverted index from word to items and bits."""

    codes: np.ndarray
    baskets: np.ndarray
    large_baskets: np.ndarray
    words: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, table: pa.Table) -> "_Items":
        table = table.sort_by([("baskets", "ascending"), ("code", "ascending")])
        codes, baskets, words, bits = (
            table[name].to_numpy() for name in ("code", "baskets", "word", "bits")
        )
        is_first, bits = np.diff(codes, prepend=-1) != 0, bits.view(np.uint64)
        item_indices = np.cumsum(is_first) - 1
        word_order = np.argsort(words, kind="stable")
        unique_words, offsets = np.unique(words[word_order], return_index=True)
        postings = (
            (item_indices[rows], bits[rows])
            for rows in np.split(word_order, offsets[1:])
        )
        large_baskets = np.bincount(item_indices, np.bitwise_count(bits))
        return cls(
            codes[is_first],
            baskets[is_first],
            large_baskets,
            dict(zip(unique_words.tolist(), postings)),
        )

    def bits(self, word: int, item_indices: np.ndarray) -> np.ndarray:
        """Return the given bitset word for each item, or 0 if the item has no bits in it."""
        posting_items, bits = self.words[word]
        positions = np.searchsorted(posting_items, item_indices).clip(
            max=len(posting_items) - 1
        )
        return bits[positions] * (posting_items[positions] == item_indices)


def _find_top_k_in_tile(tile: pa.Table, places: int) -> pa.Table:
    """Scan candidates in order, pruning a query once no later candidate can enter its top k.

    `closeness` (shared baskets over the sum of both basket counts) ranks pairs the same as Jaccard.
    """
    is_query = tile["asks"].to_numpy()
    queries = _Items.of(tile.filter(is_query))
    candidates = _Items.of(tile.filter(~is_query))
    scores = np.zeros((len(queries.codes), places))
    match_codes, shared = np.zeros((2, *scores.shape), np.int64)
    top_k = scores, match_codes, shared
    active = np.flatnonzero(queries.large_baskets >= MIN_SHARED_BASKETS)
    start = 0
    while len(active) and start < len(candidates.codes):
        batch_size = min(start + _FIRST_RIVALS, _PAIRS_PER_BATCH // len(active) + 1)
        batch = start + np.argsort(candidates.codes[start : start + batch_size])
        batch_shared = _count_shared_baskets(queries, active, candidates, batch)
        batch_bound = batch_shared.max(axis=1) / (
            queries.baskets[active] + candidates.baskets[start]
        )
        can_improve = batch_bound >= scores[active, -1]
        rows = active[can_improve]
        basket_totals = queries.baskets[rows, None] + candidates.baskets[batch]
        batch_top_k = _select_top_k(
            batch_shared[can_improve], basket_totals, candidates.codes[batch], places
        )
        merged = [
            np.hstack([current[rows], new]) for current, new in zip(top_k, batch_top_k)
        ]
        order = np.lexsort((merged[1], -merged[0]))[:, :places]
        for current, values in zip(top_k, merged):
            current[rows] = np.take_along_axis(values, order, axis=1)

        start = start + len(batch)
        max_shared = queries.large_baskets[active]
        upper_bound = max_shared / (
            queries.baskets[active]
            + np.maximum(candidates.baskets[start - 1], max_shared)
        )
        active = active[upper_bound >= scores[active, -1]]
    is_match = scores > 0
    columns = (
        queries.codes[np.nonzero(is_match)[0]],
        match_codes[is_match],
        shared[is_match],
        scores[is_match],
    )
    return pa.table(list(columns), ["asker", "other", "shared", "closeness"])


def _count_shared_baskets(
    queries: _Items,
    query_indices: np.ndarray,
    candidates: _Items,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    words = queries.words.keys() & candidates.words.keys()
    shared = np.zeros(
        (len(query_indices), len(candidate_indices)),
        np.min_scalar_type(len(words) * _WORD_BITS),
    )
    for word in words:
        shared += np.bitwise_count(
            queries.bits(word, query_indices)[:, None]
            & candidates.bits(word, candidate_indices)
        )
    return shared


def _select_top_k(
    shared: np.ndarray, basket_totals: np.ndarray, codes: np.ndarray, places: int
) -> list[np.ndarray]:
    """Return the score, code and shared count of each row's top matches; ties go to the first."""
    scores = shared * (shared >= MIN_SHARED_BASKETS) / basket_totals
    rows, matches = np.arange(len(shared)), []
    for _ in range(places):
        best = scores.argmax(axis=1)
        matches.append((scores[rows, best], codes[best], shared[rows, best]))
        scores[rows, best] = 0
    return [np.column_stack(values) for values in zip(*matches)]
