"""HMAC-SHA-256 using Spark's built-in SHA-256, with keys hidden from query plans and logs."""

from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# HMAC-SHA-256 block size and pad bytes (RFC 2104).
_BLOCK_SIZE = 64
_PADS = {"inner": 0x36, "outer": 0x5C}


def derive_padded_keys(secret: bytes) -> dict[str, bytes]:
    """Derive the inner and outer padded keys for `hmac_sha256` from a secret of up to 64 bytes."""
    block = secret.ljust(_BLOCK_SIZE, b"\0")
    return {name: bytes(byte ^ pad for byte in block) for name, pad in _PADS.items()}


def secret_as_subquery(spark: SparkSession, value: Any) -> Column:
    """Wrap a secret in a scalar subquery, since a literal would be visible in query plans."""
    return spark.createDataFrame(pa.table({"secret": [value]})).scalar()


def hmac_sha256(message: Column, key: Column) -> Column:
    """Return the HMAC of a binary column as lowercase hex.

    ``key`` must have the fields returned by `derive_padded_keys`.
    """
    inner_digest = F.unhex(F.sha2(F.concat(key["inner"], message), 256))
    return F.sha2(F.concat(key["outer"], inner_digest), 256)
