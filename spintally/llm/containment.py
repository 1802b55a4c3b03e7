"""Exact, threshold-based set containment join between many token sets and a few templates.

Tokens are sorted by ascending global frequency, and prefix, length and positional filters prune
most sets before verification (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). The join uses only built-in functions and never shuffles the sets.
"""

import json
import math
from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounded because templates are broadcast and their token frequencies are collected to the driver.
MAX_TEMPLATE_TOKENS = 200_000


def containment_join(
    sets_df: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Join each row to every template whose containment in its `tokens` is at least `threshold`.

    Adds `template`, an index into `templates`, and `containment`, the fraction of that template's
    distinct tokens found in the row. A row's tokens must be unique. Empty templates never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if sum(map(len, templates)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(f"the templates may have {MAX_TEMPLATE_TOKENS} tokens in all")
    token_order = _sort_tokens_by_frequency(sets_df, set().union(*templates))
    ranks = {token: rank for rank, token in enumerate(token_order)}
    template_records = [
        _build_template_record(
            template_id, sorted(set(tokens), key=ranks.get), threshold
        )
        for template_id, tokens in enumerate(templates)
    ]
    schema = "array<struct<template:int,_wanted:array<string>,_needed:int,_prefix:array<string>>>"
    prefixes_df = sets_df.sparkSession.range(1).select(
        F.inline(_typed_literal(template_records, schema))
    )
    prefixes_df = prefixes_df.select(
        "*", F.posexplode("_prefix").alias("_wanted_place", "_token")
    )

    # Prefix filter: a set with none of a template's rarest tokens cannot reach the threshold.
    prefix_tokens = sorted(
        {token for template in template_records for token in template["_prefix"]}
    )
    filtered_df = sets_df.filter(
        F.exists("tokens", lambda token: token.isin(prefix_tokens))
    )
    sorted_tokens = F.array_intersect(
        _typed_literal(token_order, "array<string>"), "tokens"
    )
    probes_df = filtered_df.withColumn("_held", sorted_tokens)
    probes_df = probes_df.select(
        "*", F.posexplode("_held").alias("_held_place", "_token")
    )

    # Length and positional filters: require enough tokens overall and remaining on both sides.
    passes_length_filter = F.size("_held") >= F.col("_needed")
    remaining_counts = (
        F.size(side) - F.col(f"{side}_place") for side in ("_held", "_wanted")
    )
    passes_positional_filter = F.least(*remaining_counts) >= F.col("_needed")
    candidates_df = probes_df.join(F.broadcast(prefixes_df), "_token").filter(
        passes_length_filter & passes_positional_filter
    )

    # Verify each pair only at its first common token to avoid duplicate matches.
    overlap = F.array_intersect("_wanted", "_held")
    is_match = (F.get(overlap, 0) == F.col("_token")) & (
        F.size(overlap) >= F.col("_needed")
    )
    containment = (F.size(overlap) / F.size("_wanted")).alias("containment")
    return candidates_df.filter(is_match).select(
        *sets_df.columns, "template", containment
    )


def _sort_tokens_by_frequency(sets_df: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template tokens rarest first. Other tokens cannot add to an overlap and are ignored."""
    tokens_df = sets_df.select(F.explode("tokens").alias("token"))
    counts_df = (
        tokens_df.filter(F.col("token").isin(sorted(vocabulary)))
        .groupBy("token")
        .count()
    )
    frequencies = dict(counts_df.collect())
    return sorted(vocabulary, key=lambda token: (frequencies.get(token, 0), token))


def _build_template_record(
    template_id: int, tokens: list[str], threshold: float
) -> dict:
    min_overlap = math.ceil(Fraction(threshold).limit_denominator() * len(tokens))
    prefix = tokens[: len(tokens) - min_overlap + 1]
    return {
        "template": template_id,
        "_wanted": tokens,
        "_needed": min_overlap,
        "_prefix": prefix,
    }


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
