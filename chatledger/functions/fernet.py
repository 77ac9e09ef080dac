"""Fernet encryption implemented with Spark's built-in AES and SHA-256 functions.

A token is URL-safe base64 of ``version | time | IV | AES-128-CBC ciphertext | HMAC-SHA-256``, so
any Fernet library can decrypt the tokens produced here, and vice versa.
"""

import base64
import hmac
import string
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.binding import let
from chatledger.functions.keyed_hash import (
    hmac_sha256,
    derive_padded_keys,
    secret_as_subquery,
)

# Token layout from the Fernet specification. Sizes are in bytes.
_VERSION = b"\x80"
_HEADER_SIZE = 9
_BLOCK_SIZE = 16
_SIGNATURE_SIZE = 32
_MIN_TOKEN_SIZE = _HEADER_SIZE + 2 * _BLOCK_SIZE + _SIGNATURE_SIZE

# Java compiles an explicit character list to a lookup table, several times faster than ranges.
_URL_SAFE_BASE64 = rf"\A[{string.ascii_letters}{string.digits}_-]++={{0,2}}\z"


@dataclass(frozen=True)
class FernetKey:
    """A 16-byte signing key followed by a 16-byte encryption key, omitted from ``repr``."""

    secret: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.secret) != 32:
            raise ValueError("a Fernet key has exactly 32 bytes")

    @classmethod
    def from_text(cls, text: str) -> "FernetKey":
        """Decode a key from its standard URL-safe base64 encoding."""
        return cls(base64.urlsafe_b64decode(text.strip()))

    def check_value(self) -> str:
        """Return a fingerprint that identifies the key without revealing it."""
        return hmac.digest(self.secret, b"key check", "sha256").hex()[:16]


def build_key_ring(spark: SparkSession, keys: Sequence[FernetKey]) -> Column:
    """Build the key array column for `encrypt` and `decrypt`, hidden from query plans and logs."""
    if not keys:
        raise ValueError("at least one key is needed")
    ring = [
        derive_padded_keys(key.secret[:16]) | {"cipher": key.secret[16:]}
        for key in keys
    ]
    return secret_as_subquery(spark, ring)


def encrypt(text: Column, ring: Column) -> Column:
    """Encrypt ``text`` with the first key in ``ring`` and a fresh random IV, preserving nulls."""
    key = ring[0]
    issued_at = F.unhex(F.lpad(F.hex(F.unix_seconds(F.current_timestamp())), 16, "0"))
    iv_and_ciphertext = F.aes_encrypt(text.cast("binary"), key["cipher"], F.lit("CBC"))
    token = let(
        F.concat(F.lit(_VERSION), issued_at, iv_and_ciphertext),
        lambda payload: F.concat(payload, _sign(payload, key)),
    )
    return _replace_all(F.base64(token), {"\r\n": "", "+": "-", "/": "_"})


def decrypt(token: Column, ring: Column) -> Column:
    """Decrypt a token signed by any key in ``ring``; return null for any other input."""

    def verify_and_decrypt(token_bytes: Column) -> Column:
        payload_size = F.length(token_bytes) - _SIGNATURE_SIZE
        payload = F.substring(token_bytes, 1, payload_size)
        signature = F.substring(token_bytes, -_SIGNATURE_SIZE, _SIGNATURE_SIZE)
        matching_key = F.get(
            F.filter(ring, lambda key: _sign(payload, key) == signature), 0
        )
        iv_and_ciphertext = F.substring(
            token_bytes, _HEADER_SIZE + 1, payload_size - _HEADER_SIZE
        )
        plaintext = F.try_aes_decrypt(
            iv_and_ciphertext, matching_key["cipher"], F.lit("CBC")
        )
        is_well_formed = (F.length(token_bytes) >= _MIN_TOKEN_SIZE) & (
            F.substring(token_bytes, 1, 1) == F.lit(_VERSION)
        )
        return F.when(is_well_formed, plaintext.cast("string"))

    is_base64 = (F.octet_length(token) % 4 == 0) & token.rlike(_URL_SAFE_BASE64)
    token_bytes = F.unbase64(
        F.when(is_base64, _replace_all(token, {"-": "+", "_": "/"}))
    )
    return F.try_validate_utf8(let(token_bytes, verify_and_decrypt))


def _sign(payload: Column, key: Column) -> Column:
    return F.unhex(hmac_sha256(payload, key))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
