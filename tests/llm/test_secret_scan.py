"""Tests for secret scanning. All keys, tokens and passwords are fake and grant no access."""

import base64
import json
import re
import textwrap
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spintally.llm import queries
from spintally.llm.key_formats import detect_key_type
from spintally.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    load_sample_documents,
)

random_bytes = Random(8).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def encode_wrapped_base64(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


VERSION = encode_der(2, b"\0")
ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
RSA = encode_der(0x30, VERSION, *(encode_der(2, random_bytes(64)) for _ in range(8)))
PKCS8 = encode_der(
    0x30, VERSION, ALGORITHM, encode_der(4, encode_der(4, random_bytes(32)))
)
CIPHER = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
OPENSSH = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
OPENSSH += encode_ssh_strings(random_bytes(51), random_bytes(136))
PEM_PRIVATE_KEY = f"-----BEGIN PRIVATE KEY-----\n{encode_wrapped_base64(PKCS8)}\n-----END PRIVATE KEY-----"
KEY_BAG = encode_der(
    0x30,
    encode_der(6, bytes.fromhex("2a864886f70d010c0a0102")),
    encode_der(0xA0, PKCS8),
)
PKCS12_KEYSTORE = encode_der(
    0x30,
    encode_der(2, b"\3"),
    encode_der(0x30, encode_der(6, b"\x2a"), encode_der(0xA0, encode_der(4, KEY_BAG))),
)
# A 300-byte key body followed by user ID and signature packets, and each header format for that key.
PGP_PACKETS = (
    b"\4\0\0\0\0\1"
    + random_bytes(294)
    + b"\xb4\6nobody"
    + b"\xc2\x40"
    + random_bytes(64)
)
PGP_PACKET_HEADERS = [b"\x95\x01\x2c", b"\xc5\xc0\x6c", b"\xc5\xff\0\0\x01\x2c"]

CONFIRMED_SECRETS = [
    ("rsa_key", encode_wrapped_base64(RSA)),
    ("rsa_key", encode_wrapped_base64(RSA, "\\n")),
    ("rsa_key", encode_wrapped_base64(RSA, "\r\n    ")),
    ("pkcs8_key", encode_wrapped_base64(PKCS8)),
    ("pkcs8_key", PKCS8.hex().upper()),
    ("pkcs8_key", encode_wrapped_base64(PEM_PRIVATE_KEY.encode(), "")),
    (
        "ec_key",
        encode_wrapped_base64(
            encode_der(
                0x30,
                encode_der(2, b"\1"),
                encode_der(4, random_bytes(32)),
                encode_der(0xA0, encode_der(6, b"\x2a")),
            )
        ),
    ),
    (
        "encrypted_key",
        encode_wrapped_base64(
            encode_der(0x30, CIPHER, encode_der(4, random_bytes(96)))
        ),
    ),
    ("openssh_key", encode_wrapped_base64(OPENSSH)),
    ("pkcs12_key", encode_wrapped_base64(PKCS12_KEYSTORE)),
    *(
        ("openpgp_key", encode_wrapped_base64(header + PGP_PACKETS))
        for header in PGP_PACKET_HEADERS
    ),
    ("signed_token", make_jwt({"alg": "HS256", "typ": "JWT"}, 32)),
    ("signed_token", make_jwt({"alg": "RS256"}, 256)),
]
NON_SECRETS = {
    "random bytes": encode_wrapped_base64(random_bytes(300)),
    "cut key": encode_wrapped_base64(RSA[:-3]),
    "wrong inner length": encode_wrapped_base64(
        PKCS8.replace(b"\x06\x03", b"\x06\x04", 1)
    ),
    "public key": encode_wrapped_base64(
        encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(33)))
    ),
    "cut openssh key": encode_wrapped_base64(OPENSSH[:-1]),
    "store of certificates": encode_wrapped_base64(
        PKCS12_KEYSTORE.replace(b"\x0a\1\2", b"\x0a\1\3")
    ),
    "public openpgp key": encode_wrapped_base64(b"\x99\x01\x2c" + PGP_PACKETS),
    "cut openpgp key": encode_wrapped_base64(PGP_PACKET_HEADERS[0] + PGP_PACKETS[:-1]),
    "no algorithm": make_jwt({"typ": "JWT"}, 32),
    "unsigned": make_jwt({"alg": "none"}, 32),
    "wrong signature size": make_jwt({"alg": "HS256"}, 33),
    "short values": "password=abc AKIA123 0123456789abcdef0123456",
}


def find_pattern_spans(text):
    """Return (kind, start, end) for each secret matched by the regex rules."""
    name_pattern = r"(?ai:(password|passwd|secret|token|api_?key))"
    assignments = re.finditer(
        name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 6]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("kind", "secret"), CONFIRMED_SECRETS, ids=[kind for kind, _ in CONFIRMED_SECRETS]
)
@pytest.mark.parametrize(
    ("ahead", "behind"), [("🎵 ", " end"), ("-\\n", "\\n-"), ("\n", "\nNext")]
)
def test_detects_well_formed_secrets(kind, secret, ahead, behind):
    assert find_secrets(ahead + secret + behind) == [
        (kind, len(ahead), len(ahead + secret))
    ]


@pytest.mark.parametrize("name", NON_SECRETS)
def test_ignores_secret_lookalikes(name):
    assert find_secrets(NON_SECRETS[name]) == []


def test_detects_consecutive_keys_and_basic_auth_credentials():
    assert [
        span.kind for span in find_secrets(f"{encode_wrapped_base64(PKCS8)}\n" * 3)
    ] == ["pkcs8_key"] * 3
    assert find_secrets(
        f"Authorization: Basic {encode_wrapped_base64(b'kim:made-up')}"
    ) == [("login", 21, 37)]
    assert find_secrets("authorization: basic understanding") == []


@given(
    st.sampled_from([RSA, PKCS8, OPENSSH]), st.integers(0, 60), st.binary(max_size=20)
)
@settings(deadline=None, database=None)
def test_parser_does_not_raise_on_corrupted_keys(key, offset, corrupt_bytes):
    detect_key_type(key[:offset] + corrupt_bytes)
    detect_key_type(key[:offset] + corrupt_bytes + key[offset:])


def test_scans_and_redacts_edge_case_documents(spark):
    hex_token = "0123456789abcdef" * 2
    redactions = {
        f'é token = "{hex_token}" x': 'é [REDACTED]" x',
        f"secret=token=abcdef API_KEY:abcdef AKIA{'Z' * 16}": "[REDACTED] [REDACTED] [REDACTED]",
        "toKen=abcdefgh token=token x": "toKen=abcdefgh token=token x",
        **{f"a {secret} b": "a [REDACTED] b" for _, secret in CONFIRMED_SECRETS},
    }
    docs = [*enumerate(redactions), *EDGE_CASE_DOCUMENTS]
    docs_df = create_documents_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    expected_spans = [
        (doc_id, [span._asdict() for span in find_secrets(text or "")])
        for doc_id, text in docs
    ]
    assert_rows_equal(scan_secrets(docs_df), expected_spans)
    assert all(
        find_secrets(text) == find_pattern_spans(text) for text in list(redactions)[:3]
    )

    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    redacted_docs = [(doc_id, redactions.get(text, text)) for doc_id, text in docs]
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in redacted_docs
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars"), expected)
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()


def test_secret_spans_match_reference_on_sample_data(spark, sample_data):
    expected = []
    for doc_id, text in load_sample_documents(spark, sample_data):
        spans = find_pattern_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_rows_equal(queries.secret_spans(spark, sample_data), expected)
