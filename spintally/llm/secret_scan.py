"""Detect and redact credentials in documents.

Three kinds are detected by regex alone: `assign`, a value assigned to a name such as `password`;
`access`, a cloud access key id; and `hex`, a long hexadecimal string. Anything else is reported
only if it decodes and parses as a private key, a signed JWT or Basic auth credentials (see
`key_formats`), so base64-encoded images, certificates and public keys are not flagged.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.llm.corpus import doc_id, map_texts
from spintally.llm.key_formats import (
    from_base64,
    decode_hex,
    is_basic_auth_credential,
    is_signed_jwt,
    detect_key_type,
)

# Maps each kind to its regex and the minimum length of the capture group.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)

_BASE64_CHAR = "[A-Za-z0-9+/]"
# Keys are wrapped with literal line breaks, or with escaped ones inside JSON strings.
_LINE_BREAK_PATTERN = r"(?:\r?\n[ \t]*|(?:\\r)?\\n)"
_BASE64_BLOCK_PATTERN = rf"(?<!\\)({_BASE64_CHAR}{{40,}}(?:{_LINE_BREAK_PATTERN}{_BASE64_CHAR}{{40,}})*)(?:{_LINE_BREAK_PATTERN}{_BASE64_CHAR}+)?=*"
_JWT_PATTERN = r"(?a)(?:(?<![\w-])|(?<=\\n))e[wy][\w-]{10,}+\.[\w-]*+\.[\w-]{40,}"
_BASIC_AUTH_PATTERN = rf"(?ai)authorization\W{{1,5}}basic +({_BASE64_CHAR}{{8,}}=*)"

# Every detectable secret contains a match for this pattern. Arrow evaluates it in linear time, so
# most texts are never converted to Python strings.
_PREFILTER_PATTERN = r"(?i:password|passwd|secret|token|api_?key|authorization)|AKIA|[0-9a-f]{24}|[\w+/-]{40}"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A detected secret's `kind` and code point offsets: `start` inclusive, `end` exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and secret `spans` of each row of `docs`; null or empty text has none.

    Spans are ordered by start, then by kind as in `PATTERN_KINDS`, with the parsed kinds last.
    Spans of different kinds may overlap. Null and duplicate ids pass through unchanged.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text) for text in _prefilter_texts(texts)], _SPANS_TYPE
        )

    return_type = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select(doc_id(), map_texts(scan_batch, return_type).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in `docs`, or each group of overlapping secrets, with `mark`.

    Null texts and texts without secrets are unchanged. If there is an `n_chars` column, it is
    updated for the redacted rows.
    """
    redacted = map_texts(partial(_redact_batch, mark), "binary").cast("string")
    updated_cols = {"text": F.coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = F.coalesce(F.length(redacted), "n_chars")
    return docs.withColumns(updated_cols)


def find_secrets(text: str) -> list[Span]:
    """Return the secret spans in `text`, ordered as described in `scan_secrets`."""
    spans = (
        [*_find_pattern_secrets(text), *_find_structured_secrets(text)] if text else []
    )
    return sorted(spans, key=lambda span: span.start)


def _prefilter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each decoded text, or an empty string if it does not match the prefilter."""
    for text in pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, b""
    ).to_pylist():
        yield text.decode(errors="surrogateescape")


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span())


def _find_structured_secrets(text: str) -> Iterator[Span]:
    for match in re.finditer(_BASE64_BLOCK_PATTERN, text):
        yield from _find_encoded_keys(match)
    for match in re.finditer(_JWT_PATTERN, text):
        if is_signed_jwt(match[0]):
            yield Span("signed_token", *match.span())
    for match in re.finditer(_BASIC_AUTH_PATTERN, text):
        if is_basic_auth_credential(from_base64(match[1])):
            yield Span("login", *match.span(1))


def _find_encoded_keys(match: re.Match) -> list[Span]:
    """Parse an encoded block as one key, with or without a short last line, or else line by line."""

    def detect_key(start: int, end: int) -> list[Span]:
        encoded = match.string[start:end]
        kind = detect_key_type(decode_hex(encoded) or from_base64(encoded))
        return [Span(kind, start, end)] if kind else []

    line_matches = re.compile(rf"(?<!\\){_BASE64_CHAR}{{40,}}=*").finditer(
        match.string, *match.span()
    )
    block_spans = detect_key(*match.span()) or detect_key(*match.span(1))
    return block_spans or [
        span for line in line_matches for span in detect_key(*line.span())
    ]


def _redact_batch(mark: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for those that contain no secrets."""
    return pa.array(
        [_redact(text, mark) for text in _prefilter_texts(texts)], pa.binary()
    )


def _redact(text: str, mark: str) -> bytes | None:
    parts, cursor = [], 0
    for span in find_secrets(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], mark]
        cursor = max(cursor, span.end)
    return (
        "".join([*parts, text[cursor:]]).encode(errors="surrogateescape")
        if parts
        else None
    )
