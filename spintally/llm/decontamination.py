"""Benchmark decontamination of training documents, using phrase search over their index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spintally.llm.corpus import document_key
from spintally.llm.phrase_index import build_index, find_phrases, get_indexed_documents
from spintally.llm.steps import store
from spintally.llm.words import word_list
from spintally.operators.joins import lookup_join

WINDOW_WORDS = 10


def measure_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure the overlap of each row of `docs_df` with `benchmark_df` (item_id, text).

    Each n-gram of `window` words in an item is a search phrase; shorter items are searched whole.
    Returns `doc_id`, `n_words`, `n_hit` (the number of words covered by any match) and `items`
    (the matching item IDs as sorted strings). Null and empty texts on either side have no words.
    Items with a null ID count toward `n_hit` but are not listed; duplicate IDs are listed once.
    """
    index_df = store(build_index(docs_df))
    matches_df = find_phrases(
        index_df, extract_item_windows(benchmark_df, window), slop
    )
    hits_df = store(_aggregate_hits_by_document(matches_df))
    return lookup_join(
        get_indexed_documents(index_df), hits_df, ["key"], "left"
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of `docs_df`, unchanged, for which `measure_contamination` finds no match."""
    index_df = store(build_index(docs_df))
    matches_df = find_phrases(
        index_df, extract_item_windows(benchmark_df, window), slop
    )
    contaminated_df = store(matches_df.select("key").distinct())
    return docs_df.join(
        contaminated_df, document_key() == contaminated_df["key"], "left_anti"
    )


def extract_item_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return the distinct word n-grams of each benchmark item as `phrase_id` and `terms`."""
    items_df = benchmark_df.select("item_id", word_list(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window))
    return (
        items_df.select("item_id", F.explode(ngrams))
        .toDF("phrase_id", "terms")
        .distinct()
    )


def _aggregate_hits_by_document(matches_df: DataFrame) -> DataFrame:
    """Count matched words and collect item IDs per document, counting overlapping words once."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = F.col("end") - F.greatest(
        "start", F.max("end").over(preceding_rows)
    )
    return (
        matches_df.distinct()
        .withColumn("added", F.greatest(new_word_count, F.lit(0)))
        .groupBy("key")
        .agg(
            F.sum("added").alias("n_hit"),
            F.sort_array(F.collect_set("phrase_id")).alias("items"),
        )
    )
