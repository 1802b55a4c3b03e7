"""Finding license notices in documents, with built-in functions only."""

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.llm.containment import containment_join
from spintally.llm.corpus import doc_id
from spintally.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from spintally.llm.steps import store
from spintally.llm.words import PUNCTUATION_TRANSLATION, word_list

CONTAINMENT_THRESHOLD = 0.85


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """One row for each row of `docs`, with its `doc_id`, `n_words`, `mentions` and `notices`.

    A mention is a place where the words of one of `phrases` stand together: its `start` in words
    and its `label`. A notice is a block of words that holds `threshold` of the pairs of adjacent
    words in one of the labelled `templates`: the block's `start`, the `label` and the
    `containment`. Blocks are twice as long as the longest template and overlap by half, so line
    breaks and comment marks do not matter. A null text has no words. Rows are scanned one by one,
    whether or not their ids are null or repeat.
    """
    wordings = [list(map(" ".join, pairwise(_words(text)))) for _, text in templates]
    stride = max([1, *map(len, wordings)])
    worded = docs.select(doc_id(), word_list(F.col("text")).alias("words"))
    scanned = store(
        worded.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            _find_mentions(phrases).alias("mentions"),
            _half_block_bigrams(sorted(set().union(*wordings)), stride).alias("halves"),
        )
    )
    labels = F.lit([label for label, _ in templates]).cast("array<string>")
    notice = F.struct("start", labels[F.col("template")].alias("label"), "containment")
    matches = containment_join(
        _build_overlapping_blocks(scanned, stride), wordings, threshold
    )
    notices = matches.groupBy("row").agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _words(text: str) -> list[str]:
    return re.findall(
        "[^ ]+", text.encode().translate(PUNCTUATION_TRANSLATION).decode()
    )


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    def places(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size("words") - 1),
            lambda start: (F.get("words", start) == phrase[0])
            & (F.slice("words", start + 1, len(phrase)) == F.lit(phrase)),
        )
        labelled = F.transform(
            starts, lambda start: F.struct(start.alias("start"), F.lit(label))
        )
        return F.when(F.array_contains("words", phrase[0]), labelled).otherwise(
            F.array()
        )

    found = F.concat(
        F.array(), *(places(_words(text), label) for text, label in phrases.items())
    )
    return F.sort_array(found.cast("array<struct<start:bigint,label:string>>"))


def _half_block_bigrams(vocabulary: list[str], stride: int) -> Column:
    """For each `stride` words, the distinct pairs that start there and that some template has."""
    openers = sorted({pair.split(" ")[0] for pair in vocabulary})

    def known_pairs(start: Column) -> Column:
        def pair(word: Column, place: Column) -> Column:
            with_next = F.concat(word, F.lit(" "), F.get("words", start + place))
            return F.when(word.isin(openers), with_next)

        pairs = F.transform(F.slice("words", start, stride), pair)
        return F.array_distinct(F.filter(pairs, lambda pair: pair.isin(vocabulary)))

    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(stride))
    return F.transform(starts, known_pairs)


def _build_overlapping_blocks(scanned: DataFrame, stride: int) -> DataFrame:
    """Each half with the next. Only the half of a short document is a block by itself."""
    leading = F.slice("halves", 1, F.greatest(F.size("halves") - 1, F.lit(1)))
    blocks = F.transform(
        leading,
        lambda half, place: F.array_union(
            half, F.coalesce(F.get("halves", place + 1), F.array())
        ),
    )
    listed = scanned.select("row", F.posexplode(blocks).alias("start", "tokens"))
    return listed.withColumn("start", F.col("start").cast("bigint") * stride)
