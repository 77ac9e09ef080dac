"""Detect license notices and SPDX tags in text with a single Aho-Corasick pass."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatledger.llm.arrays import counts_to_offsets
from chatledger.llm.license_expressions import (
    UNKNOWN_LICENSE_SCORE,
    evaluate_postfix,
    openness,
    to_postfix,
)
from chatledger.llm.words import ALPHANUMERIC, Words
from chatledger.llm.workers import with_arrow_columns

# Notice phrases mapped to license families. BASE_NOTICES holds the three most common ones.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = BASE_NOTICES | {
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "into the public domain": "public-domain",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "apache license": "apache",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
}
SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"

# Captures a tag's candidate expression. Colons are excluded so it cannot run past the next tag.
_TAG_VALUE_PATTERN = re.compile(rb"[ \t]*:([a-z0-9.+() \t-]*)")
_SEPARATORS_TO_SPACES = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)
_RESULT_SCHEMA = (
    "n_words bigint, findings array<struct<word: bigint, phrase: string, label: string>>,"
    " openness double"
)


def scan_licenses(
    docs_df: DataFrame, notices: Mapping[str, str] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, license ``findings`` and an ``openness`` score from 0 to 1 to each row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A finding holds
    a ``phrase`` from ``notices`` matched on consecutive words, its zero-based start position
    (``word``) and its ``label``. An ``SPDX-License-Identifier:`` tag produces one finding per
    license in its expression, or a single ``malformed-tag`` finding if it cannot be parsed.

    The score is the minimum over all notices and tags, ignoring notices contained in a longer
    notice or a tag, and defaults to 0.5 if there are none. Null and empty texts have no words or
    findings; long texts are not truncated. All rows are preserved, and empty input produces empty
    output.
    """
    return with_arrow_columns(
        docs_df, text_column, _LicenseScanner(notices).scan, _RESULT_SCHEMA
    )


class _LicenseMatch(NamedTuple):
    """A matched notice or tag, spanning from word index ``first`` to byte offset ``ends``."""

    first: int
    ends: int
    phrase: str
    openness: float
    labels: list[str]


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str]):
        self._notices = dict(notices)
        self._automaton = ahocorasick.Automaton()
        for phrase in [*notices, SPDX_TAG]:
            words = Words.split(pa.array([phrase]), ALPHANUMERIC, lower=True)
            if not len(words):
                raise ValueError(f"the phrase {phrase!r} has no words")
            self._automaton.add_word(_join_words(words), (phrase, len(words)))
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> list:
        words = Words.split(texts, ALPHANUMERIC, lower=True)
        findings = [[] for _ in range(len(texts))]
        min_scores = np.full(len(texts), np.inf)
        max_end_offset = 0
        for match in sorted(
            self._statements(words), key=lambda match: (match.first, -match.ends)
        ):
            text_index = words.text_of(match.first)
            word_position = match.first - words.bounds[text_index]
            findings[text_index] += [
                (word_position, match.phrase, label) for label in match.labels
            ]
            if match.ends > max_end_offset:
                min_scores[text_index], max_end_offset = (
                    min(min_scores[text_index], match.openness),
                    match.ends,
                )
        return [
            words.counts,
            findings,
            np.where(np.isinf(min_scores), UNKNOWN_LICENSE_SCORE, min_scores),
        ]

    def _statements(self, words: Words) -> Iterator[_LicenseMatch]:
        space_offsets = counts_to_offsets(words.ends - words.starts + 1)
        for last_space, (phrase, num_words) in self._automaton.iter(_join_words(words)):
            last_word = np.searchsorted(space_offsets, last_space) - 1
            first_word = last_word - num_words + 1
            end_offset = words.ends[last_word]
            if words.text_of(first_word) != words.text_of(last_word):
                continue
            if phrase != SPDX_TAG:
                label = self._notices[phrase]
                yield _LicenseMatch(
                    first_word, end_offset, phrase, openness(label), [label]
                )
            elif tag_match := _TAG_VALUE_PATTERN.match(words.data, end_offset):
                postfix, consumed = to_postfix(tag_match[1].decode())
                score_and_labels = (
                    evaluate_postfix(postfix)
                    if postfix
                    else (UNKNOWN_LICENSE_SCORE, [MALFORMED_TAG])
                )
                yield _LicenseMatch(
                    first_word, tag_match.start(1) + consumed, phrase, *score_and_labels
                )


def _join_words(words: Words) -> str:
    """Join words with single spaces, pad both ends, and decode as one character per byte."""
    data = np.frombuffer(words.data.translate(_SEPARATORS_TO_SPACES), np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[0] = keep_mask[words.ends] = True
    return data[keep_mask].tobytes().decode("latin-1")
