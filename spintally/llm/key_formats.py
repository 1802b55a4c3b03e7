"""Distinguish private keys and signed tokens from random text by parsing their decoded bytes."""

import base64
import json
import re

# ASN.1 Distinguished Encoding Rules (DER) tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

# Leading member tags of the top-level SEQUENCE for each private key type.
_DER_KEY_STRUCTURES = {
    "rsa_key": [_INTEGER] * 9,
    "dsa_key": [_INTEGER] * 6,
    "pkcs8_key": [_INTEGER, _SEQUENCE, _OCTETS],
    "ec_key": [_INTEGER, _OCTETS],
}
_DER_KEY_VERSIONS = (b"\x00", b"\x01")
_MIN_SECRET_BYTES = 16

# PKCS #5 and PKCS #12 OID prefixes, which cover the password-based ciphers.
_CIPHER_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# The PKCS #12 keystore version, and the OIDs of its unencrypted and encrypted key bags.
_PKCS12_VERSION = b"\x03"
_KEY_BAG_OIDS = (
    bytes.fromhex("2a864886f70d010c0a0101"),
    bytes.fromhex("2a864886f70d010c0a0102"),
)

# The OpenPGP secret-key packet tag, packet versions and public-key algorithm ids.
_SECRET_KEY_PACKET = 5
_OPENPGP_VERSIONS = (4, 5, 6)
_OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PEM_KEY_PATTERN = re.compile(
    rb"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END"
)
_WHITESPACE_AND_PADDING_PATTERN = re.compile(r"\\[rn]|[\s=]")

# Valid signature sizes in bytes for each JWT signing algorithm.
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 2049)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, ignoring line breaks. Return empty bytes if malformed."""
    try:
        return base64.b64decode(
            _WHITESPACE_AND_PADDING_PATTERN.sub("", text) + "==", altchars="-_"
        )
    except ValueError:
        return b""


def decode_hex(text: str) -> bytes:
    """Decode a hex string, ignoring line breaks. Return empty bytes if malformed."""
    try:
        return bytes.fromhex(
            _WHITESPACE_AND_PADDING_PATTERN.sub("", text).removeprefix("0x")
        )
    except ValueError:
        return b""


def detect_key_type(data: bytes) -> str | None:
    """Return the type of the binary or embedded PEM private key in `data`, or None if not found."""
    if pem_match := _PEM_KEY_PATTERN.search(data):
        return detect_key_type(from_base64(pem_match[1].decode()))
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_type(data)
        return (
            _detect_der_key_type(data)
            if data[0] == _SEQUENCE
            else _detect_openpgp_key_type(data)
        )
    except (ValueError, IndexError, RecursionError):
        return None


def is_signed_jwt(token: str) -> bool:
    """Return whether a three-part token's signature size matches the algorithm in its header."""
    header, _, signature = map(from_base64, token.split("."))
    try:
        return len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def is_basic_auth_credential(data: bytes) -> bool:
    """Return whether `data` is a printable `user:password` pair, as used by HTTP Basic auth."""
    return re.fullmatch(rb"[!-9;-~]+:[ -~]+", data) is not None


def _detect_der_key_type(data: bytes) -> str | None:
    ((_, content),) = _parse_der_members(data)
    tags, values = map(list, zip(*_parse_der_members(content)))
    if max(map(len, values)) < _MIN_SECRET_BYTES:
        return None
    if tags == [_SEQUENCE, _OCTETS]:
        tag, cipher_oid = _parse_der_members(values[0])[0]
        return (
            "encrypted_key"
            if tag == _OBJECT_ID and cipher_oid.startswith(_CIPHER_OID_PREFIXES)
            else None
        )
    if tags[:2] == [_INTEGER, _SEQUENCE] and values[0] == _PKCS12_VERSION:
        return "pkcs12_key" if any(oid in values[1] for oid in _KEY_BAG_OIDS) else None
    key_types = (
        key_type
        for key_type, prefix in _DER_KEY_STRUCTURES.items()
        if tags[: len(prefix)] == prefix
    )
    return next(key_types, None) if values[0] in _DER_KEY_VERSIONS else None


def _parse_der_members(data: bytes) -> list[tuple[int, bytes]]:
    """Parse `data` into (tag, content) pairs. Lengths must add up exactly at each nesting level."""
    members, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & 0x80:
            length_octets = length & 0x7F
            length = int.from_bytes(data[offset : offset + length_octets])
            offset = offset + length_octets
        if offset + length > len(data):
            raise ValueError("a member is longer than what holds it")
        members.append((tag, data[offset : offset + length]))
        if tag & _DER_CONSTRUCTED_BIT:
            _parse_der_members(members[-1][1])
        offset += length
    return members


def _detect_openpgp_key_type(data: bytes) -> str | None:
    """Detect a secret-key packet (version, timestamp, algorithm, key) followed by other packets."""
    (tag, body), *other_packets = _parse_openpgp_packets(data)
    is_key = tag == _SECRET_KEY_PACKET and len(body) > 2 * _MIN_SECRET_BYTES
    is_supported = (
        is_key and body[0] in _OPENPGP_VERSIONS and body[5] in _OPENPGP_ALGORITHMS
    )
    return "openpgp_key" if is_supported and other_packets else None


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of `data` into (tag, body) pairs, accepting legacy or current RFC 9580 framing."""
    packets, offset = [], 0
    while offset < len(data):
        header = data[offset]
        length_octet = data[offset + 1]
        if header < 0x80:
            raise ValueError("no packet starts here")
        if header < 0xC0:
            tag = header >> 2 & 0x0F
            start = offset + 1 + 2 ** (header & 3)
            length = int.from_bytes(data[offset + 1 : start])
        elif length_octet < 192:
            tag = header & 0x3F
            start = offset + 2
            length = length_octet
        elif length_octet < 224:
            tag, start = header & 0x3F, offset + 3
            length = (length_octet - 192) * 256 + data[offset + 2] + 192
        elif length_octet == 255:
            tag, start = header & 0x3F, offset + 6
            length = int.from_bytes(data[offset + 2 : start])
        else:
            raise ValueError("no packet of a key comes in parts")
        offset = start + length
        if offset > len(data):
            raise ValueError("a packet is longer than what holds it")
        packets.append((tag, data[start:offset]))
    return packets


def _detect_openssh_key_type(data: bytes) -> str | None:
    """Detect the OpenSSH layout: cipher, KDF, KDF options, key count, public keys, private data."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            if offset + 4 > len(data):
                raise ValueError("a string is missing")
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[offset : offset + 4])
    return (
        "openssh_key"
        if num_keys and skip_strings(offset + 4, num_keys + 1) == len(data)
        else None
    )
