"""Tests for weighted shard distribution, row movement on resharding and slot assignment."""

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from spintally.llm import queries
from spintally.llm.sharding import rendezvous_shard, build_shard_manifest, write_shards
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df

NUM_KEYS = 20_000


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distribution_matches_weights_and_rows_only_move_to_or_from_changed_shard(
    spark,
):
    weight_configs = [[1, 2, 5], [1, 2, 5, 2], [1, 0, 5], [3, 2, 5]]
    shards_df = spark.range(NUM_KEYS).select(
        *(rendezvous_shard(F.col("id"), weights) for weights in weight_configs)
    )
    before, *resharded = zip(*shards_df.collect())
    for shards, weights in zip([before, *resharded], weight_configs):
        fractions = [Counter(shards)[shard] / NUM_KEYS for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.015
        )
    moves = [
        {pair for pair in zip(before, after) if pair[0] != pair[1]}
        for after in resharded
    ]
    assert moves == [{(0, 3), (1, 3), (2, 3)}, {(1, 0), (1, 2)}, {(1, 0), (2, 0)}]


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.lit(1), weights)


def test_assigns_slots_to_edge_case_and_heavily_duplicated_rows(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *[(1, "copy")] * 3_000,
        *((n, "é" * n) for n in range(200)),
    ]
    manifest_df = build_shard_manifest(create_documents_df(spark, docs), [1] * 4)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [(doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded]
    assert_rows_equal(manifest_df.drop("shard", "slot"), expected)
    assert_contiguous_slots(manifest_df.collect())
    assert manifest_df.select("doc_id", "shard").distinct().count() == len(dict(docs))
    assert build_shard_manifest(create_documents_df(spark, []), [1]).isEmpty()


def test_written_shards_match_manifest_regardless_of_order_and_partitioning(
    spark, tmp_path
):
    docs = [(n, str(n)) for n in range(100)]
    manifest_df = build_shard_manifest(create_documents_df(spark, docs), [1, 2])
    assert_rows_equal(
        build_shard_manifest(create_documents_df(spark, docs[::-1], 1), [1, 2]),
        collect_sorted_rows(manifest_df),
    )
    write_shards(create_documents_df(spark, docs), [1, 2], f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard")
    assert_rows_equal(
        written_df, collect_sorted_rows(manifest_df.select("doc_id", "shard"))
    )


def test_document_shards_on_sample_data(spark, sample_data):
    rows = queries.document_shards(spark, sample_data).collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
