"""Test phrase search and decontamination against a brute-force scan."""

from hashlib import sha256
from random import Random

import duckdb
import pytest

from spintally.llm import phrase_index, queries, sql
from spintally.llm.decontamination import measure_contamination, drop_contaminated
from spintally.workspace import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    extract_words,
    generate_text,
    load_sample_documents,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_overlaps(docs, items, window):
    """Yield each document's ID, word count, matched word count and matching benchmark item IDs."""
    items_by_phrase = {}
    for item_id, text in items:
        words = extract_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_phrase.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    lengths = set(map(len, items_by_phrase))
    for doc_id, text in docs:
        words = extract_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_phrase.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def find_earliest_match_end(words, start, phrase):
    end = start
    for term in phrase:
        if term not in words[end:]:
            return None
        end = words.index(term, end) + 1
    return end


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_finds_all_phrase_matches_within_slop(spark, slop):
    rng = Random(slop)
    docs = [(n, generate_text(rng, rng.randrange(60), 8)) for n in range(40)]
    phrases = [(n, generate_text(rng, n % 6, 10).split()) for n in range(18)]
    expected = [
        (doc_id, str(phrase_id), start, end)
        for doc_id, text in docs
        for phrase_id, phrase in phrases
        for start, word in enumerate(text.split())
        if [word] == phrase[:1]
        and (end := find_earliest_match_end(text.split(), start, phrase))
        and end - start <= len(phrase) + slop
    ]
    index = materialize(
        phrase_index.build_index(create_documents_df(spark, docs), segment_bytes=600)
    )
    phrases_df = spark.createDataFrame(phrases, "phrase_id int, terms array<string>")
    matches_df = phrase_index.find_phrases(index, phrases_df, slop, block_bytes=300)
    assert_rows_equal(
        matches_df.select("key.doc_id", "phrase_id", "start", "end"), expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = Random(1)
    items = [(n, generate_text(rng, 9)) for n in (2, 10, 11)]
    items += [
        (3, "Very, SAME"),
        (3, "an id"),
        (None, "another text"),
        (4, None),
        (5, "?!"),
    ]
    items += [(6, "àb"), (7, "kelvin"), (8, "日本語 🎵 nul byte"), items[0]]
    docs = [
        (n, f"{generate_text(rng, 30)}\n{items[n % 3][1].upper()}. w1")
        for n in range(6)
    ]
    docs += [
        (6, f"{items[0][1]} {items[1][1]} " * 3_000),
        (7, "very"),
        (8, "same"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = create_documents_df(spark, docs)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    expected = list(reference_overlaps(docs, items, 4))
    assert_rows_equal(measure_contamination(docs_df, benchmark_df, window=4), expected)

    clean_df = drop_contaminated(docs_df, benchmark_df, window=4)
    assert clean_df.columns == docs_df.columns
    expected_docs = [
        doc for doc, (_, _, num_matched, _) in zip(docs, expected) if not num_matched
    ]
    assert_rows_equal(clean_df.select("doc_id", "text"), expected_docs)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a b")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_benchmark(spark, docs, items):
    result_df = measure_contamination(
        create_documents_df(spark, docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(result_df, reference_overlaps(docs, items, 10))


def test_benchmark_overlap_on_sample_data(spark, sample_data):
    items = spark.read.parquet(f"{sample_data}/benchmark.parquet").collect()
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in reference_overlaps(
            load_sample_documents(spark, sample_data), items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_overlap(spark, sample_data).toArrow()
    assert_rows_equal(actual, expected)

    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_data}/{name}.parquet").create_view(name)
    assert_rows_equal(actual, conn.sql(sql.BENCHMARK_OVERLAP).fetchall())
