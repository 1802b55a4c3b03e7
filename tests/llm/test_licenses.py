"""Test the containment join against brute force and license scanning on hand-labelled notices."""

import re
from random import Random

import pytest

from spintally.llm import queries
from spintally.llm.containment import containment_join
from spintally.llm.license_texts import LICENSE_PHRASES
from spintally.llm.licenses import scan_licenses
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    extract_words,
    generate_text,
    load_sample_documents,
)


def find_license_mentions(text):
    words = extract_words(text)
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if phrase.startswith(words[start])
        and words[start : start + len(phrase.split())] == phrase.split()
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_filters_have_no_false_negatives(spark, threshold):
    rng = Random(5)
    token_sets = [
        (n, sorted(set(generate_text(rng, n % 50, 30).split()))) for n in range(300)
    ]
    templates = [set(generate_text(rng, length, 30).split()) for length in range(16)]
    expected = [
        (set_id, template_id, len(template & set(tokens)) / len(template))
        for set_id, tokens in token_sets
        for template_id, template in enumerate(templates)
        if template and len(template & set(tokens)) / len(template) >= threshold
    ]
    df = spark.createDataFrame(
        [*token_sets, (-1, None)], "number int, tokens array<string>"
    )
    assert_rows_equal(
        containment_join(df, templates, threshold).drop("tokens"), expected
    )


def test_detects_line_wrapped_and_slightly_edited_notices_at_any_offset(spark):
    notice = (
        " * Redistribution and use in source and binary forms, with or without\n"
        " * modification, are allowed provided that the following conditions are met:"
    )
    docs = [
        (
            n,
            f"{generate_text(Random(n), n)}\n{notice} {generate_text(Random(n), n % 3)}",
        )
        for n in range(90)
    ]
    docs += [
        (90, "Redistribution in binary forms is permitted, provided that you ask.")
    ]
    notices_by_doc = {
        row.doc_id: row.notices
        for row in scan_licenses(create_documents_df(spark, docs)).collect()
    }
    assert notices_by_doc.pop(90) == []
    assert all(
        {notice.label for notice in notices} == {"bsd"}
        for notices in notices_by_doc.values()
    )


def test_license_mentions_in_edge_case_documents(spark):
    docs = [
        (
            1,
            "CC-BY cc\nby. The MIT_License, apache licenses; GNU General Public License",
        )
    ]
    docs += [
        (2, "cc"),
        (3, "mit license " * 20_000),
        (4, "ÀCC by"),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = [
        (
            doc_id,
            len(extract_words(text)),
            [
                {"start": start, "label": label}
                for start, label in find_license_mentions(text)
            ],
        )
        for doc_id, text in docs
    ]
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, docs)).drop("notices"), expected
    )
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_labels_sample_data_without_python_udfs(spark, sample_data, capsys):
    result_df = queries.license_labels(spark, sample_data)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    rows_by_doc = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in load_sample_documents(spark, sample_data):
        row, mentions = rows_by_doc.pop(doc_id), find_license_mentions(text)
        starts = [start for start, _ in mentions]
        labels = {label for _, label in mentions}
        span = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(extract_words(text)),
            len(mentions),
            *span,
            ",".join(sorted(labels)),
        )
        normalized_text = " ".join(extract_words(text))
        labels |= (
            {"all-rights-reserved"}
            if "all rights reserved" in normalized_text
            else set()
        )
        labels |= (
            {"cc-by-nc"} if "licensed under cc by nc" in normalized_text else set()
        )
        assert row.labels == ",".join(sorted(labels)) and 0 <= row.score <= 1
    assert not rows_by_doc
