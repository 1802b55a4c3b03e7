"""Score documents with a language model trained on the corpus itself.

Each text is tokenized into whitespace-separated words plus an end token, and tokens are identified
by 64-bit hashes. The most frequent tokens get dedicated *symbols*; the rest are bucketed into
shared symbols by prefix. `maxent` predicts each symbol from the preceding ones, and corpus counts
determine the probability of each token within a shared symbol.

Training uses iterative parameter mixing (McDonald et al., "Distributed training strategies for
the structured perceptron", 2010): each task runs gradient descent on its own documents, Spark
averages the weight deltas, and the next round continues from that average on new documents.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.llm import arrays, maxent
from spintally.llm.blocks import cogroup_blocks, map_batches
from spintally.llm.corpus import (
    doc_id,
    map_texts,
    rebatch_by_text_size,
    text_bytes,
    text_slices,
)
from spintally.llm.maxent import MaxentModel
from spintally.llm.steps import store
from spintally.llm.words import WHITESPACE_TRANSLATION, split_words
from spintally.operators.joins import lookup_join

# Maximum number of tokens whose counts are broadcast. The rest are looked up with a join.
HEAD_TOKENS = 2**19

_PSEUDO_COUNT = 0.5
_STEM_BYTES = 3
_END_TOKEN = 0
_LEARNING_RATE = 0.2
_COUNT_BATCH_BYTES = 8 * 2**20
_WEIGHTS_PER_BLOCK = 2**13
_TASKS_PER_RELAY = 512
_BINS_PER_DOUBLING = 16

_TOKEN_COUNT_SCHEMA = pa.schema(
    {"token": pa.int64(), "symbol": pa.int64(), "count": pa.int64()}
)
_WEIGHT_DELTA_SCHEMA = pa.schema(
    {"block": pa.int64(), "tokens": pa.int64(), "change": pa.binary()}
)
_PARTIAL_SCORE_TYPE = (
    "struct<n_tokens:bigint,head_sum:double,gain:double,tail:array<bigint>>"
)


class TokenBatch(NamedTuple):
    """Token `hashes` and `symbols` for a batch of texts; text `i` starts at `bounds[i]`."""

    hashes: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray


class HeadVocabulary(NamedTuple):
    """Hash table of frequent tokens' counts and symbols. Collisions keep the more frequent one."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    width: int

    def read(self, texts: pa.Array) -> tuple[TokenBatch, np.ndarray]:
        """Tokenize `texts` and return the tokens with their counts (0 if not in the table)."""
        tokens = _tokenize(texts, self.width)
        slots = tokens.hashes & len(self.hashes) - 1
        counts = self.counts.take(slots) * (self.hashes.take(slots) == tokens.hashes)
        symbols = np.where(counts > 0, self.symbols.take(slots), tokens.symbols)
        return tokens._replace(symbols=symbols), counts


class LanguageModel(NamedTuple):
    """A trained model with its token `counts`, their `total`, distinct `types`, smoothed `mass`."""

    counts: DataFrame
    total: int
    types: int
    mass: float
    head: HeadVocabulary
    context: MaxentModel


def train_language_model(
    docs: DataFrame,
    num_rounds: int = 2,
    width: int = 32,
    rows_per_feature: int = 2**15,
    head_tokens: int = HEAD_TOKENS,
) -> LanguageModel:
    """Count and train on all tokens in `docs`, splitting the documents across `num_rounds` rounds.

    The model has `width` classes of `width` symbols each; `width` must be even. Only the head token
    counts and the weights are collected and broadcast, and the arguments bound the size of both.
    Null text is treated as empty, and duplicate rows are counted each time. If `docs` is empty, all
    symbols are equally likely.
    """
    texts = docs.select(F.xxhash64(doc_id()).alias("lot"), text_bytes().alias("text"))
    counts = map_batches(partial(_count_tokens, width), texts, _TOKEN_COUNT_SCHEMA)
    counts = store(counts.groupBy("token", "symbol").agg(F.sum("count").alias("count")))
    shared_symbols, totals, type_counts = _collect_columns(
        counts.groupBy("symbol").agg(F.sum("count"), F.count("*"))
    )
    num_slots = 2 ** head_tokens.bit_length()
    hashes, symbols, head_counts = _resolve_slot_collisions(
        _collect_top_tokens(counts, head_tokens), num_slots
    )

    # Every symbol not dedicated to a single token also reserves mass for one unknown token.
    masses = np.full(width**2, _PSEUDO_COUNT)
    num_dedicated = min(width**2 // 2, len(hashes))
    masses[shared_symbols] += totals + _PSEUDO_COUNT * type_counts
    masses[:num_dedicated] += head_counts[:num_dedicated]
    np.subtract.at(masses, symbols[:num_dedicated], masses[:num_dedicated])
    hash_table = np.zeros((3, num_slots), np.int64)
    hash_table[:, hashes & num_slots - 1] = (
        hashes,
        head_counts,
        np.append(np.arange(num_dedicated), symbols[num_dedicated:]),
    )
    head = HeadVocabulary(*hash_table, width)

    context_model = maxent.build_unigram_model(
        masses.reshape(width, width), rows_per_feature
    )
    for round_index in range(num_rounds):
        round_texts = texts.filter(F.pmod("lot", F.lit(num_rounds)) == round_index)
        context_model = _run_parameter_mixing_round(
            round_texts, head, context_model, _LEARNING_RATE / (round_index + 1)
        )
    return LanguageModel(
        counts,
        int(totals.sum()),
        int(type_counts.sum()),
        masses.sum(),
        head,
        context_model,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of `docs`, with its `doc_id`, `n_tokens` and in-vocabulary count `n_known`.

    `score` is the log10 probability of the text. `base_score` is its unigram log10 probability,
    with add-0.5 smoothing and one extra type for all unknown tokens. Null or empty text consists of
    just the end token. Rows are scored independently, even if their ids are null or duplicated.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model.head, model.context)
    scores = map_texts(
        partial(_score_texts, model_broadcast), _PARTIAL_SCORE_TYPE
    ).alias("scores")
    scored = docs.select(doc_id(), scores).select("doc_id", "scores.*")
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_counts = lookup_join(
        scored.select("row", F.explode("tail").alias("token")), model.counts, ["token"]
    )
    rare_counts = rare_counts.groupBy("row").agg(
        F.count("*"), F.sum(F.log10(F.col("count") + _PSEUDO_COUNT))
    )
    scored = scored.join(rare_counts.toDF("row", "n_rare", "rare_sum"), "row", "left")
    num_unknown = F.size("tail") - F.col("n_rare")
    log_counts = (
        F.col("head_sum") + F.col("rare_sum") + num_unknown * math.log10(_PSEUDO_COUNT)
    )
    base_mass = model.total + _PSEUDO_COUNT * (model.types + 1)
    return scored.fillna(0, ["n_rare", "rare_sum"]).select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - num_unknown).alias("n_known"),
        (log_counts - F.col("n_tokens") * math.log10(base_mass)).alias("base_score"),
        (log_counts - F.col("n_tokens") * math.log10(model.mass) + F.col("gain")).alias(
            "score"
        ),
    )


def _tokenize(texts: pa.Array, width: int) -> TokenBatch:
    """Tokenize `texts`, hashing each stem to a symbol in the upper half of the symbol range."""
    words = split_words(texts, WHITESPACE_TRANSLATION)
    half = width**2 // 2
    stem_symbols = half + ((arrays.mix64(words.stems(_STEM_BYTES)) >> 32) * half >> 32)
    return TokenBatch(
        np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN),
        np.insert(stem_symbols.view(np.int64), words.bounds[1:], half),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_tokens(width: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
        token_batches = [
            _tokenize(batch["text"][chunk], width)
            for chunk in text_slices(batch["text"])
        ]
        encoded = pa.array(
            np.concatenate([tokens.hashes for tokens in token_batches])
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        symbols = np.empty(len(encoded.dictionary), np.int64)
        symbols[codes] = np.concatenate([tokens.symbols for tokens in token_batches])
        yield pa.table(
            [encoded.dictionary, symbols, np.bincount(codes)],
            schema=_TOKEN_COUNT_SCHEMA,
        )


def _collect_columns(bounded_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in bounded_df.toArrow().columns]


def _collect_top_tokens(counts: DataFrame, limit: int) -> np.ndarray:
    """Collect the columns of up to `limit` most frequent tokens, in descending order of count.

    The cutoff comes from a histogram of the counts, so no single task has to rank every other
    task's tokens.
    """
    count_bin = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    bins, bin_sizes = _collect_columns(counts.groupBy(count_bin).agg(F.count("*")))
    descending = np.argsort(-bins)
    cutoff_bin = bins[descending][np.cumsum(bin_sizes[descending]) > limit].max(
        initial=-1
    )
    columns = np.array(_collect_columns(counts.filter(count_bin > int(cutoff_bin))))
    return columns[:, np.lexsort((columns[0], -columns[-1]))]


def _resolve_slot_collisions(columns: np.ndarray, num_slots: int) -> np.ndarray:
    """Keep the most frequent token for each slot of the head hash table.

    Tokens must be sorted by descending count, with their hashes in `columns[0]`.
    """
    _, first_indices = np.unique(columns[0] & num_slots - 1, return_index=True)
    return columns[:, np.sort(first_indices)]


def _broadcast_model(
    spark: SparkSession, head: HeadVocabulary, context_model: MaxentModel
) -> Broadcast:
    return spark.sparkContext.broadcast((tuple(head), tuple(context_model)))


def _run_parameter_mixing_round(
    texts: DataFrame, head: HeadVocabulary, context_model: MaxentModel, rate: float
) -> MaxentModel:
    """Train on each partition and apply the mean weight delta, weighted by token count."""
    model_broadcast = _broadcast_model(texts.sparkSession, head, context_model)
    deltas = map_batches(
        partial(_train_partition, model_broadcast, rate), texts, _WEIGHT_DELTA_SCHEMA
    )
    # Average in two stages so that no single task receives the deltas of every other task.
    num_weights = context_model.weights.size
    task_group = F.floor(F.spark_partition_id() / _TASKS_PER_RELAY)
    for block in (
        F.col("block") + task_group * num_weights,
        F.col("block") % num_weights,
    ):
        deltas = cogroup_blocks(
            _average_weight_deltas,
            deltas.withColumn("block", block),
            schema=_WEIGHT_DELTA_SCHEMA,
        )
    mean_deltas = deltas.toArrow().sort_by("block")
    model_broadcast.destroy()
    if not len(mean_deltas):
        return context_model
    delta = arrays.flatten_binary(mean_deltas["change"])[0].view(np.float16)
    return context_model._replace(
        weights=context_model.weights + delta.reshape(context_model.weights.shape)
    )


def _train_partition(
    shared: Broadcast, rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    head = HeadVocabulary(*shared.value[0])
    initial_model = MaxentModel(*shared.value[1])
    model = initial_model._replace(weights=initial_model.weights.copy())
    num_tokens = 0
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            tokens, _ = head.read(batch["text"][chunk])
            model.learn(tokens.symbols, tokens.bounds, rate)
            num_tokens += len(tokens.symbols)
    if num_tokens:
        delta = (model.weights - initial_model.weights).astype(np.float16).ravel()
        offsets = np.append(np.arange(0, len(delta), _WEIGHTS_PER_BLOCK), len(delta))
        blocks = arrays.to_binary_array(delta, offsets)
        yield pa.table(
            [offsets[:-1], np.full(len(blocks), num_tokens), blocks],
            schema=_WEIGHT_DELTA_SCHEMA,
        )


def _average_weight_deltas(block: int, rows: pa.Table) -> Iterator[pa.Table]:
    token_counts = rows["tokens"].to_numpy()
    deltas = (
        arrays.flatten_binary(rows["change"])[0]
        .view(np.float16)
        .reshape(len(token_counts), -1)
    )
    mean = (token_counts / token_counts.sum()).astype(np.float32) @ deltas
    yield pa.table(
        [[block], [token_counts.sum()], [mean.astype(np.float16).tobytes()]],
        schema=_WEIGHT_DELTA_SCHEMA,
    )


def _score_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    tokens, counts = HeadVocabulary(*shared.value[0]).read(texts)
    gains = MaxentModel(*shared.value[1]).gains(tokens.symbols, tokens.bounds)
    starts = tokens.bounds[:-1]
    tail_indices = np.flatnonzero(counts == 0)
    return arrays.to_struct_array(
        n_tokens=np.diff(tokens.bounds),
        head_sum=np.add.reduceat(
            np.log10(counts + _PSEUDO_COUNT) * (counts > 0), starts
        ),
        gain=np.add.reduceat(gains, starts) / math.log(10),
        tail=arrays.to_list_array(
            tokens.hashes[tail_indices], np.searchsorted(tail_indices, tokens.bounds)
        ),
    )
