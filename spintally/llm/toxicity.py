"""Score documents for toxicity with a factorization machine over hashed terms.

Terms encode the presence and frequency level of a text's words and word stems. The model learns a
weight per term and an interaction per pair, so it can distinguish an insult aimed at a group from
the same words used separately. All features are derived from the text alone.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.llm import arrays, factorization
from spintally.llm.blocks import map_batches
from spintally.llm.corpus import doc_id, map_texts, rebatch_by_text_size, text_bytes
from spintally.llm.factorization import FactorizationMachine, Rows
from spintally.llm.steps import sample_by_hash, store
from spintally.llm.words import PUNCTUATION_TRANSLATION, split_words

MAX_EXAMPLES = 20_000
NUM_DISCRIMINATIVE_TERMS = 1_024
NUM_COMMON_TERMS = 512
THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6, 7)

# A word or stem emits one term for each relative frequency threshold it reaches. Text length is
# smoothed with a pseudo-count, since a single occurrence in a short text is weak evidence.
_TERM_FREQUENCY_LEVELS = (0, 1 / 400, 1 / 150, 1 / 60)
_LEVEL_BITS = 2
_PRIOR_WORDS = 50

_EVIDENCE_SATURATION = 2
_MAX_FEATURE_SCALE = 2
_TRAINING_STEPS = 1_000
_COUNT_BATCH_BYTES = 2**20

_CLASSES = ("good", "bad")
_TERM_COUNT_SCHEMA = pa.schema(dict.fromkeys(["term", *_CLASSES], pa.int64()))


class ToxicityModel(NamedTuple):
    """A fitted factorization `machine` and the hashed `terms` that form its feature vocabulary."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, rank: int = 4
) -> ToxicityModel:
    """Train on the documents that have a `toxic` label of 0 or 1 in `labels`, joined on `doc_id`.

    Up to `max_examples` documents are sampled by id hash. Spark counts all terms in their full
    texts and selects the `NUM_DISCRIMINATIVE_TERMS` most associated with toxicity, plus the
    `NUM_COMMON_TERMS` most frequent, which may matter only in interactions. The driver therefore
    collects at most `max_examples` rows, each with at most one feature index per selected term.
    Null ids and labels are ignored. Duplicate ids count as one example, which is toxic if any of
    its labels is. With no training examples, every text scores below the threshold.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    terms, scales = _build_vocabulary(examples)
    features = map_texts(
        lambda texts: arrays.to_list_array(*_extract_features(terms, texts)),
        "array<short>",
    )
    table = examples.select("doc_id", "toxic", features.alias("features")).toArrow()
    table = table.sort_by("doc_id")
    feature_counts = pc.list_value_length(table["features"]).to_numpy()
    feature_rows = Rows(
        pc.list_flatten(table["features"]).to_numpy(),
        arrays.lengths_to_offsets(feature_counts),
    )
    machine = factorization.fit(
        feature_rows, table["toxic"].to_numpy(), scales, rank, _TRAINING_STEPS
    )
    return ToxicityModel(terms, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score` in [0, 1]; null or empty text uses only the bias."""
    return docs.select(doc_id(), _score_column(docs.sparkSession, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that score below `threshold`, leaving their columns unchanged."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    docs = docs.select(doc_id(), "text")
    labels = labels.select(doc_id(), F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_docs = docs.join(
        F.broadcast(sample_by_hash(matched_labels, "doc_id", limit)), "doc_id"
    )
    return store(
        sampled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _build_vocabulary(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select the vocabulary terms and their feature scales, which grow with evidence of toxicity.

    Evidence is a lower confidence bound on the log ratio of a term's relative frequencies in the
    two classes. Using the lower bound avoids overfitting to rare words from a few toxic texts.
    """
    texts = examples.select("toxic", text_bytes().alias("text"))
    by_term = map_batches(_count_terms, texts, _TERM_COUNT_SCHEMA).groupBy("term")
    counts = store(by_term.agg(*(F.sum(name).alias(name) for name in _CLASSES)))
    nontoxic_total, toxic_total = (
        total or 1 for total in counts.agg(*map(F.sum, _CLASSES)).first()
    )
    nontoxic_count, toxic_count = (F.col(name) + 0.5 for name in _CLASSES)
    evidence = F.log(
        toxic_count / nontoxic_count * (nontoxic_total / toxic_total)
    ) - 2 * F.sqrt(1 / toxic_count + 1 / nontoxic_count)
    counts = counts.withColumn(
        "evidence", F.when(F.col("bad") > 1, evidence).otherwise(0)
    )
    discriminative_terms = counts.filter(F.col("evidence") > 0).orderBy(
        F.desc("evidence"), "term"
    )
    common_terms = counts.orderBy(F.desc(toxic_count + nontoxic_count), "term")
    selected_terms = (
        discriminative_terms.limit(NUM_DISCRIMINATIVE_TERMS)
        .union(common_terms.limit(NUM_COMMON_TERMS))
        .distinct()
    )
    vocabulary = selected_terms.toArrow().sort_by("term")
    return vocabulary["term"].to_numpy(), _compute_feature_scales(
        vocabulary["evidence"].to_numpy()
    )


def _compute_feature_scales(evidence: np.ndarray) -> np.ndarray:
    """Scale features relative to the strongest evidence; scales are similar if all terms are weak."""
    evidence_gap = min(evidence.max(initial=0), _EVIDENCE_SATURATION) - evidence.clip(0)
    return _MAX_FEATURE_SCALE * np.exp(-2 * evidence_gap.clip(0))


def _extract_terms(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned text indices and terms, pruning most terms not in `among` early if given."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    word_to_text = arrays.lengths_to_segment_ids(words.counts)
    text_indices = [word_to_text]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        long_word_indices = np.flatnonzero(words.lengths >= size)
        text_indices.append(word_to_text[long_word_indices])
        hashes.append(arrays.mix64(words.stems(size)[long_word_indices]))
    text_indices = np.concatenate(text_indices)
    hashes = np.concatenate(hashes).view(np.int64) >> _LEVEL_BITS
    if among is not None:
        matched_indices = np.flatnonzero(
            pc.is_in(hashes, pa.array(among >> _LEVEL_BITS))
        )
        text_indices = text_indices[matched_indices]
        hashes = hashes[matched_indices]

    encoded = pa.array(hashes).dictionary_encode()
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    text_indices = pairs >> 32
    hashes = encoded.dictionary.to_numpy()[pairs & 2**32 - 1]
    frequencies = counts / (words.counts[text_indices] + _PRIOR_WORDS)
    pair_indices, levels = np.nonzero(frequencies[:, None] >= _TERM_FREQUENCY_LEVELS)
    return text_indices[pair_indices], hashes[pair_indices] << _LEVEL_BITS | levels


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
        text_indices, terms = _extract_terms(batch["text"])
        encoded, toxic = (
            pa.array(terms).dictionary_encode(),
            batch["toxic"].to_numpy()[text_indices],
        )
        counts = [
            np.bincount(encoded.indices, weights) for weights in (1 - toxic, toxic)
        ]
        yield pa.table([encoded.dictionary, *counts], schema=_TERM_COUNT_SCHEMA)


def _extract_features(vocabulary: np.ndarray, texts: pa.Array) -> Rows:
    text_indices, terms = _extract_terms(texts, among=vocabulary)
    in_vocabulary, feature_indices = arrays.find(vocabulary, terms)
    return Rows(
        feature_indices.astype(np.int16),
        np.searchsorted(text_indices[in_vocabulary], np.arange(len(texts) + 1)),
    )


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    model_broadcast = spark.sparkContext.broadcast((model.terms, *model.machine))
    return map_texts(partial(_predict_probabilities, model_broadcast), "double")


def _predict_probabilities(shared: Broadcast, texts: pa.Array) -> pa.Array:
    terms, *model_params = shared.value
    return pa.array(
        FactorizationMachine(*model_params).probabilities(
            _extract_features(terms, texts)
        )
    )
