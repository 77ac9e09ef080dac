"""Deduplicate passages across documents using difference-cover anchors, keeping the earliest.

A difference cover is a set of residues whose pairwise differences take every value modulo a period.
If a passage occurs in two texts, one of its first ``period`` words is therefore at a cover position
in both. An *anchor* is a word n-gram starting at a cover position, short enough to fit in the window
even when it starts at the last of those words. The algorithm makes three passes over the texts:

1. Hash and shuffle only the anchors, to find those that occur in more than one document.
2. Extend each shared anchor left and right to the full windows that contain it. Shuffle only these
   windows, to find those that occur in an earlier document.
3. Remove the words in those windows.

Documents are never compared pairwise, so a passage's cost is linear in the number of documents that
contain it.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatledger.llm.arrays import interval_mask, to_list_array, run_start_mask
from chatledger.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    EarlierOwnerQuery,
    SharedHashQuery,
    estimate_row_bytes,
)
from chatledger.llm.columns import get_stashed_name, restore_columns, stash_columns
from chatledger.llm.words import NON_WHITESPACE, Words
from chatledger.operators.skew import HotKeys
from chatledger.runtime.scratch import checkpoint

_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint,"
    " removed_spans array<struct<start: bigint, end: bigint>>"
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    period: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, using hashes of over 96
    bits. Matching uses the original input, not the text left after removal. Only matched words and
    their trailing whitespace are removed. Adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (half-open, zero-based word offsets).

    ``period`` defaults to half the window. A longer period hashes fewer but shorter anchors, which
    match by chance more often; it does not affect the result.

    All rows are preserved, so empty input gives an empty result. Null and empty texts have no words
    and are left unchanged, as are texts shorter than the window; long texts are not truncated. Rows
    with the same id, including duplicate rows, are not deduplicated against each other. Null ids
    sort last.
    """
    period = period or (window + 1) // 2
    if not 1 <= period <= window:
        raise ValueError(
            f"the period must lie between 1 and the window of {window}, not {period}"
        )
    df = stash_columns(docs, id=F.col(id_column).cast("bigint"), text=text_column)
    df = df.drop(get_stashed_name(docs, text_column))
    passthrough_schema = df.drop("id", "text").schema
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([*result_schema, *passthrough_schema])
    arrow_schema = to_arrow_schema(schema)
    make_matcher = partial(_PassageMatcher, window=window, period=period)

    def deduplicate_block(
        block: pa.Table, anchor_matches: np.ndarray, window_matches: np.ndarray
    ) -> pa.Table:
        matcher = make_matcher(block)
        columns = _remove_words(
            block["text"],
            matcher.words,
            matcher.repeated_words(anchor_matches, window_matches),
        )
        return pa.table(
            columns + block.select(passthrough_schema.names).columns,
            schema=arrow_schema,
        )

    blocks = _partition_into_blocks(df, block_bytes)
    anchor_matches = blocks.ask(
        lambda block: make_matcher(block).anchors()[1], SharedHashQuery.answer
    )
    window_matches = blocks.ask(
        lambda block, matches: make_matcher(block).extensions(matches)[1],
        EarlierOwnerQuery.answer,
        anchor_matches,
    )
    deduplicated_df = blocks.apply(
        deduplicate_block, schema, anchor_matches, window_matches
    )
    added_columns = {name: name for name in result_schema.names[1:]}
    return restore_columns(
        deduplicated_df, docs, **{text_column: "text"}, **added_columns
    )


def difference_cover(period: int) -> list[int]:
    """Return about ``sqrt(2 * period)`` residues whose differences cover all values mod ``period``."""
    step = max(round(sqrt(period / 2)), 1)
    offsets = [*range(step), *range(2 * step - 1, period // 2 + step, step)]
    return sorted({offset % period for offset in offsets})


def _partition_into_blocks(df: DataFrame, block_bytes: int) -> Blocks:
    partition_keys = ["id", "text"]
    if HotKeys.measure(df, "id"):
        # A surrogate key distinguishes duplicate rows. Checkpoint it so it is stable across passes.
        df = checkpoint(df.withColumn("number", F.monotonically_increasing_id()))
        partition_keys = ["number"]
    return Blocks.deal(
        df, partition_keys, df.agg(F.sum(estimate_row_bytes())).first()[0], block_bytes
    )


@dataclass(frozen=True)
class _PassageMatcher:
    """Finds duplicate passages in one block. Each step takes the query results of earlier steps."""

    block: pa.Table
    window: int
    period: int

    @cached_property
    def words(self) -> Words:
        return Words.split(self.block["text"], NON_WHITESPACE)

    def anchors(self) -> tuple[np.ndarray, SharedHashQuery]:
        """Return the anchor start positions and a query for anchors shared across documents."""
        words = self.words
        anchor_length = self.window - self.period + 1
        starts = words.run_starts(anchor_length)
        offsets_in_text = starts - np.repeat(words.bounds[:-1], words.counts)[starts]
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        starts = starts[in_cover[offsets_in_text % self.period]]
        return starts, SharedHashQuery(
            words.run_hashes(starts, anchor_length), self._ids_at(starts)
        )

    def extensions(
        self, anchor_matches: np.ndarray
    ) -> tuple[np.ndarray, EarlierOwnerQuery]:
        """Return the starts of windows with a shared anchor and a query for earlier occurrences."""
        anchors, query = self.anchors()
        anchors = anchors[query.resolve(anchor_matches)]
        is_candidate = interval_mask(
            np.maximum(anchors - self.period + 1, 0), anchors + 1, len(self.words)
        )
        starts = self.words.run_starts(self.window)
        starts = starts[is_candidate[starts]]
        hashes = (
            self.words.run_hashes(starts, self.window, variant) for variant in (0, 1)
        )
        return starts, EarlierOwnerQuery(*hashes, self._ids_at(starts))

    def repeated_words(
        self, anchor_matches: np.ndarray, window_matches: np.ndarray
    ) -> np.ndarray:
        """Return the indices of words in windows that also occur in an earlier document."""
        starts, query = self.extensions(anchor_matches)
        starts = starts[query.resolve(window_matches)]
        return np.flatnonzero(
            interval_mask(starts, starts + self.window, len(self.words))
        )

    def _ids_at(self, word_idx: np.ndarray) -> np.ndarray:
        return np.repeat(
            self.block["id"].fill_null(_NULL_ID_SENTINEL).to_numpy(), self.words.counts
        )[word_idx]


def _remove_words(
    texts: pa.ChunkedArray, words: Words, removed_idx: np.ndarray
) -> list:
    """Remove the words at ``removed_idx`` from ``texts`` and return the result columns."""
    text_idx = words.text_of(removed_idx)
    is_run_start = run_start_mask(removed_idx - np.arange(len(removed_idx)), text_idx)
    starts = removed_idx[is_run_start]
    ends = removed_idx[np.roll(is_run_start, -1)] + 1
    text_idx = text_idx[is_run_start]
    span_offsets = np.searchsorted(starts, words.bounds)
    first_words = words.bounds[text_idx]
    spans = pa.StructArray.from_arrays(
        [starts - first_words, ends - first_words], ["start", "end"]
    )

    text_ends = words.text_starts[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_spans = np.column_stack(
        [words.starts[starts], np.minimum(next_word_starts, text_ends[text_idx])]
    )
    output_texts = texts.cast(pa.binary()).to_pylist()
    for row, (first, last) in enumerate(pairwise(span_offsets.tolist())):
        if first < last:
            boundaries = [
                words.text_starts[row],
                *byte_spans[first:last].ravel(),
                text_ends[row],
            ]
            retained_spans = zip(boundaries[0::2], boundaries[1::2], strict=True)
            output_texts[row] = b"".join(
                words.data[start:end] for start, end in retained_spans
            )
    return [
        pa.array(output_texts, pa.binary()).view(pa.string()),
        words.counts,
        np.diff(np.searchsorted(removed_idx, words.bounds)),
        to_list_array(span_offsets, spans),
    ]
