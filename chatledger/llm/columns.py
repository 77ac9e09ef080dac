"""Helpers that prevent name collisions between input columns and an operator's working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stash_columns(df: DataFrame, /, **working_columns: Column | str) -> DataFrame:
    """Rename the input columns by position to avoid collisions, then append ``working_columns``."""
    stashed_names = [f"_{index}" for index in range(len(df.columns))]
    return df.select("*", *working_columns.values()).toDF(
        *stashed_names, *working_columns
    )


def get_stashed_name(df: DataFrame, column: str) -> str:
    """Return the temporary name that `stash_columns` assigns to ``column``."""
    return f"_{[name.lower() for name in df.columns].index(column.lower())}"


def restore_columns(
    df: DataFrame, original_df: DataFrame, /, **result_columns: Column | str
) -> DataFrame:
    """Restore the columns stashed from ``original_df``, adding or replacing ``result_columns``."""
    pending = {name.lower(): (name, value) for name, value in result_columns.items()}
    restored = [
        pending.pop(name.lower(), (name, f"_{index}"))
        for index, name in enumerate(original_df.columns)
    ]
    names, values = zip(*restored, *pending.values(), strict=True)
    return df.select(*values).toDF(*names)


def fingerprint(text: Column | str) -> Column:
    """Return 128 bits of the text's SHA-256 as a compact shuffle key. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))
