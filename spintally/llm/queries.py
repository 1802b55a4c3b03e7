"""Queries that run each operator with production settings on the full tables of a data directory.

Texts and lists are reduced to digests, so the results are compact enough to keep for every run.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.llm.corpus import in_fold, read_corpus_table
from spintally.llm.decontamination import measure_contamination
from spintally.llm.language_model import score_documents, train_language_model
from spintally.llm.licenses import scan_licenses
from spintally.llm.nearest import build_vector_index, find_neighbours_at_recall
from spintally.llm.packing import pack_sequences
from spintally.llm.repeats import remove_duplicate_substrings
from spintally.llm.secret_scan import PATTERN_KINDS, scan_secrets
from spintally.llm.sharding import rendezvous_shard, build_shard_manifest
from spintally.llm.simhash import find_near_duplicate_groups
from spintally.llm.tokens import tokenize_into_pieces
from spintally.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)

NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
TOXICITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return measure_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bytes that substring deduplication removes and retains in each document."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license mentions and notices, with its top containment score."""
    mentions = F.col("mentions")
    notices = F.col("notices")

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size("mentions").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions["label"]).alias("base_labels"),
        format_labels(F.concat(mentions["label"], notices["label"])).alias("labels"),
        F.zeroifnull(F.array_max(notices["containment"])).alias("score"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        _digest(format_spans(filter_spans(*PATTERN_KINDS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    return build_shard_manifest(
        _read_documents(spark, data_dir), [1] * NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(F.col("doc_id"), [1] * (NUM_SHARDS + 1)).alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels of `held_out` documents are not used in training."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of every twentieth `vec_id`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_neighbours_at_recall(
        build_vector_index(embeddings), queries, NUM_NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability. `held_out` documents are not used in training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_TEST_FOLD)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in the training sequences."""
    return build_sequence_layout(_read_documents(spark, data_dir))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` with the labels in `data_dir`, excluding the test fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~in_fold(TOXICITY_TEST_FOLD)))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` and split the token ids into pieces that each fit in a sequence.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the pieces from `tokenize_documents`, replacing their token ids with a checksum."""
    pieces = tokenize_documents(docs, tokenizer_dir)
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")


def _digest(texts: Column) -> Column:
    return F.sha2(F.array_join(texts, ","), 256)
