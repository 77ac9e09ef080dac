"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "É é \U0001f600 \x00\x1c\x85",
    "y" * 70_000,
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def runs(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def make_random_text(seed, num_words, vocabulary=5000):
    """Generate text with ``num_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"new{seed}at{position}"
    return " ".join(words)


def documents(spark, texts):
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(3)


def with_extra_columns(df, *names):
    """Add a map column and literal columns set to their own names, including a dotted name."""
    extra_cols = {name: F.lit(name) for name in (*names, "_0", "_salt", "a.b")}
    return df.withColumns(extra_cols | {"tags": F.create_map(F.lit(1), F.lit(2))})


def preserves_extra_columns(df, *names):
    """Return whether every row retains the values added by `with_extra_columns`."""
    expected = {name: name for name in (*names, "_0", "_salt", "a.b")} | {
        "tags": {1: 2}
    }
    actual = [row.asDict() for row in df.collect()]
    assert actual and len(set(df.columns)) == len(df.columns)
    return all({name: row[name] for name in expected} == expected for row in actual)
