"""Encryption and decryption of string columns. Encrypted columns have the suffix ``_en``."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions import fernet
from chatledger.functions.fernet import FernetKey

ENCRYPTED_SUFFIX = "_en"

_Cipher = Callable[[Column, Column], Column]


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: FernetKey) -> DataFrame:
    """Replace each column ``c`` with its Fernet token ``c_en``, preserving column order."""
    encrypted = _apply_cipher(
        df, fernet.encrypt, [key], {name: name for name in columns}
    )
    return encrypted.withColumnsRenamed(
        {name: name + ENCRYPTED_SUFFIX for name in columns}
    )


def with_decrypted_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[FernetKey]
) -> DataFrame:
    """Add each column ``c`` by decrypting ``c_en``; null where no key can decrypt the token."""
    return _apply_cipher(
        df, fernet.decrypt, keys, {name: name + ENCRYPTED_SUFFIX for name in columns}
    )


def decrypt_columns(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[FernetKey],
    strict: bool = True,
) -> DataFrame:
    """Reverse `encrypt_columns`. Invalid tokens fail the job if ``strict``, else become null."""

    def build_plaintext_expr(name: str) -> Column:
        error = F.raise_error(
            f"no key opens a token in column {name}{ENCRYPTED_SUFFIX}"
        )
        return (
            F.when(is_bad_token(name), error).otherwise(F.col(name))
            if strict
            else F.col(name)
        )

    plaintext_exprs = {
        name + ENCRYPTED_SUFFIX: build_plaintext_expr(name).alias(name)
        for name in columns
    }
    return with_decrypted_columns(df, columns, keys).select(
        *(plaintext_exprs.get(c, c) for c in df.columns)
    )


def is_bad_token(column: str) -> Column:
    """Return whether ``column``'s token failed to decrypt. Use after `with_decrypted_columns`."""
    return F.isnotnull(column + ENCRYPTED_SUFFIX) & F.isnull(column)


def rotate_key(
    df: DataFrame,
    columns: Sequence[str],
    old_keys: Sequence[FernetKey],
    new_key: FernetKey,
) -> DataFrame:
    """Re-encrypt ``columns`` with ``new_key``; rows flagged ``bad_token`` are left unchanged.

    The plaintext exists only inside one projection and is never shuffled, cached or written.
    """
    has_bad_token = F.greatest(F.lit(False), *map(is_bad_token, columns))
    decrypted = with_decrypted_columns(df, columns, old_keys).withColumn(
        "bad_token", has_bad_token
    )
    reencrypted = _apply_cipher(
        decrypted, fernet.encrypt, [new_key], {name: name for name in columns}
    )
    tokens = {
        name
        + ENCRYPTED_SUFFIX: F.when(
            F.col("bad_token"), F.col(name + ENCRYPTED_SUFFIX)
        ).otherwise(F.col(name))
        for name in columns
    }
    return reencrypted.withColumns(tokens).drop(*columns)


def _apply_cipher(
    df: DataFrame,
    cipher: _Cipher,
    keys: Sequence[FernetKey],
    source_by_target: Mapping[str, str],
) -> DataFrame:
    cipher_exprs = {
        target: _cached_cipher_expr(cipher, source)
        for target, source in source_by_target.items()
    }
    key_ring = fernet.build_key_ring(df.sparkSession, keys)
    return df.withColumn("_ring", key_ring).withColumns(cipher_exprs).drop("_ring")


@cache
def _cached_cipher_expr(cipher: _Cipher, source: str) -> Column:
    """Build a column's cipher expression, cached to avoid hundreds of JVM calls.

    The expression only references the key ring column, so no key material is cached.
    """
    return cipher(F.col(source).cast("string"), F.col("_ring"))
