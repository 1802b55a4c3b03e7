"""Test the pipeline on a corpus with one defect per stage. Toxic terms and secrets are fake."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spintally.workspace import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    load_sample_documents,
    tokenizer_path,
)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(docs, labels, benchmark_items) -> str:
        tables = {
            "documents": create_documents_df(spark, docs).withColumn(
                "n_chars", F.length("text")
            ),
            "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
            "benchmark": spark.createDataFrame(
                benchmark_items, "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus):
    rng = Random(9)
    clean = [(n, generate_text(rng, 60, 10**4)) for n in range(100, 250)]
    toxic = [(n, f"{generate_text(rng, 60, 10**4)} snorkwit") for n in range(40)]
    benchmark_text = generate_text(rng, 14, 10**6)
    long_text = generate_text(rng, 9_000, 10**6)
    # The duplicate with the lowest ID is toxic, so deduplication must keep the next one instead.
    duplicates = [
        (50, f"{long_text}{' snorkwit' * 3}"),
        (51, long_text),
        (52, long_text.upper()),
    ]
    contaminated_doc = (60, f"see {benchmark_text}")
    secret_doc = (61, "my password=made-up-1 here")
    docs = [
        *clean,
        *toxic,
        *duplicates,
        contaminated_doc,
        secret_doc,
        *EDGE_CASE_DOCUMENTS,
    ]
    labels = [(n, 0) for n, _ in clean] + [(n, 1) for n, _ in [*toxic, duplicates[0]]]
    data_dir = write_corpus(docs, labels, [(1, benchmark_text)])

    deduped_edge_cases = [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 5, 7, 8, 9)]
    retained_docs = [*clean, duplicates[1], *deduped_edge_cases]
    expected = [
        [*clean, *duplicates[1:], contaminated_doc, secret_doc, *EDGE_CASE_DOCUMENTS],
        [*retained_docs, contaminated_doc, secret_doc],
        [*retained_docs, secret_doc],
        [*retained_docs, (61, "my [REDACTED] here")],
    ]
    df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), expected_docs in zip(corpus_pipeline.FILTER_STAGES, expected):
        df = materialize(stage(spark, df, data_dir))
        assert df.dtypes == input_df.dtypes
        assert_rows_equal(df.select("doc_id", "text"), expected_docs)
    chunks_df = corpus_pipeline.FILTER_STAGES[-1][1](spark, df, data_dir)
    assert_rows_equal(
        chunks_df.filter("piece = 0").select("doc_id"),
        [doc[:1] for doc in expected[-1]],
    )


def test_training_sequences_decode_to_cleaned_texts(spark, write_corpus):
    docs = [
        (1, "A first text"),
        (2, "a FIRST text"),
        (3, "my token=made-up-1"),
        (4, "the answer"),
    ]
    (row,) = corpus_pipeline.training_sequences(
        spark, write_corpus(docs, [], docs[3:])
    ).collect()
    chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [tokenizer.decode(ids[:-1].tolist()) for ids in chunks]
    assert sorted(texts) == ["A first text", "my [REDACTED]"]


def test_empty_corpus(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [], [])).collect() == []


def test_packs_most_sample_documents_without_duplicates(spark, sample_data):
    texts = dict(load_sample_documents(spark, sample_data))
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_data).collect()
    }
    assert (
        0.7 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
    )
