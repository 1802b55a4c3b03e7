"""Clean raw documents and pack them into training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--layout]

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder containing `labels` and
`benchmark`, and processes the previous stage's full output. All but the last preserve their input
columns. See the operators' docstrings for how null, empty and duplicate rows are handled.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spintally.llm.corpus import read_corpus_table
from spintally.llm.decontamination import drop_contaminated
from spintally.llm.packing import pack_sequences, assemble_sequences
from spintally.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_documents,
    build_sequence_layout,
    train_toxicity_model,
)
from spintally.llm.secret_scan import redact_secrets
from spintally.llm.simhash import drop_near_duplicates
from spintally.llm.steps import store
from spintally.llm.toxicity import drop_toxic
from spintally.session import build_session

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels; keep all if none is labelled."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its position in a sequence, including empty documents."""
    return build_sequence_layout(docs)


FILTER_STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_quotes),
    ("secret_scans", without_secrets),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`, storing each result in the shared folder."""
    return _apply_stages(FILTER_STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return one row per sequence with its token ids."""
    chunks = tokenize_documents(_apply_stages(FILTER_STAGES[:-1], spark, sf_dir))
    return assemble_sequences(pack_sequences(chunks, SEQUENCE_TOKENS))


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--layout", action="store_true", help="write each piece's place instead"
    )
    args = parser.parse_args()
    pipeline = run if args.layout else training_sequences
    pipeline(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
