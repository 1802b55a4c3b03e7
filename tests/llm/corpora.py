"""Small test corpora and text helpers. All text is synthetic."""

import os
import re
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.llm.queries import TOKENIZER_FILE

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key block group row score start shard slot spans fingerprint item piece length words count "
    "toxic lot tie copy term home offset sequence_id"
).split()

# Null and duplicate IDs, duplicate rows, and null, empty, whitespace-only or unusual text.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (None, "A text without an id"),
    (None, None),
    (9004, "The very same row twice"),
    (9004, "The very same row twice"),
    (9004, "Another text under that id"),
    (-7, "ÀB Kelvin İstanbul x 日本語 🎵 nul\0byte"),
    (2**62, "w" * 70_000),
]


def create_documents_df(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with extra columns to test for name collisions."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))


def generate_text(rng: Random, num_words: int, vocab_size: int = 500) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def extract_words(text: str | None) -> list[str]:
    """Return runs of ASCII letters (lowercased), digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    """Return the path to a tokenizer definition file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_sample_documents(spark: SparkSession, data_dir: str) -> list[Document]:
    """Load the documents table in `data_dir` as (`doc_id`, `text`) tuples."""
    df = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return list(map(tuple, df.collect()))
