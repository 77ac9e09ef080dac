"""Detect benchmark contamination in documents using Wu-Manber search.

The benchmark index is broadcast to avoid shuffling the documents. A benchmark that is too large to
broadcast is split into chunks, and the documents are scanned once per chunk.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.llm.arrays import (
    interval_mask,
    to_list_array,
    concat_ranges,
    run_start_mask,
)
from chatledger.llm.columns import fingerprint, restore_columns, stash_columns
from chatledger.llm.words import ALPHANUMERIC, Words
from chatledger.llm.workers import with_arrow_columns
from chatledger.llm.wu_manber import WuManber
from chatledger.operators.skew import HotKeys
from chatledger.runtime.scratch import Scratch, materialize

# The index takes about fifteen times the size of its source text in each Python worker.
MAX_CHUNK_BYTES = 8 << 20

_ITEM_OVERHEAD_BYTES = 16
_MATCH_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    percent: int = 5,
    text_column: str = "text",
    part_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Flag document words covered by an n-gram from a benchmark item (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window`` consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``,
    ``hit_words`` (zero-based positions), ``n_hit``, ``item_ids`` (distinct, sorted strings) and
    ``contaminated``: whether at least one word and at least ``percent`` percent of the words match.

    Null and empty texts have no words in either input; long texts are not truncated. Duplicate
    items count once, and items with a null id match words but are omitted from ``item_ids``. All
    document rows are preserved, and either input may be empty. ``part_bytes`` limits the broadcast
    size and does not affect the result.
    """
    stashed_df = stash_columns(docs_df, text=text_column)
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").distinct()
    first_chunk, *remaining_chunks = _split_benchmark(items_df, part_bytes)
    matches_df = _find_matches(stashed_df, first_chunk, window)
    if remaining_chunks:
        matches_df = _merge_chunk_matches(
            remaining_chunks, stashed_df, matches_df, window
        )
    n_hit = F.size("hit_words").cast("bigint")
    return restore_columns(
        matches_df,
        docs_df,
        n_words="n_words",
        hit_words="hit_words",
        n_hit=n_hit,
        item_ids=F.sort_array("item_ids"),
        contaminated=(n_hit > 0) & (n_hit * 100 >= F.col("n_words") * percent),
    )


def _split_benchmark(
    items_df: DataFrame, part_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition items until each chunk fits ``part_bytes`` or has a single item."""
    size_expr = F.sum(F.zeroifnull(F.octet_length("text")) + _ITEM_OVERHEAD_BYTES)
    total_bytes, num_items = items_df.agg(F.zeroifnull(size_expr), F.count("*")).first()
    if total_bytes <= part_bytes or num_items == 1:
        yield items_df
        return
    num_chunks = min(total_bytes // part_bytes + 1, num_items)
    chunk_expr = F.pmod(
        F.xxhash64(F.lit(depth), F.isnull("text"), "item_id", "text"), F.lit(num_chunks)
    )
    for (chunk_id,) in items_df.select(chunk_expr).distinct().collect():
        yield from _split_benchmark(
            items_df.filter(chunk_expr == chunk_id), part_bytes, depth + 1
        )


def _find_matches(docs_df: DataFrame, items_df: DataFrame, window: int) -> DataFrame:
    broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items_df.toArrow(), window)
    )
    result_schema = "n_words bigint, hit_words array<bigint>, item_ids array<string>"
    return with_arrow_columns(
        docs_df,
        "text",
        lambda texts: broadcast_index.value.findings(texts),
        result_schema,
    )


def _merge_chunk_matches(
    chunks: list[DataFrame], docs_df: DataFrame, matches_df: DataFrame, window: int
) -> DataFrame:
    """Merge in matches from the remaining chunks, storing results only for distinct matched texts."""

    def find_chunk_matches(chunk_df: DataFrame) -> DataFrame:
        matched_df = _find_matches(docs_df.select("text"), chunk_df, window).filter(
            F.size("hit_words") > 0
        )
        return matched_df.select(
            fingerprint("text").alias("fingerprint"), *_MATCH_COLUMNS
        ).distinct()

    def merge_column(name: str) -> Column:
        return F.sort_array(F.array_union(name, F.coalesce(f"more_{name}", name)))

    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in _MATCH_COLUMNS
    )
    with Scratch(docs_df.sparkSession) as scratch:
        chunk_matches_df = reduce(
            DataFrame.union,
            (scratch.save(find_chunk_matches(chunk_df)) for chunk_df in chunks),
        )
        extra_matches_df = materialize(
            chunk_matches_df.groupBy("fingerprint").agg(*agg_exprs)
        )
    join_key = {"fingerprint": fingerprint("text")}
    hot_keys = HotKeys.for_join(
        docs_df.withColumns(join_key), extra_matches_df, "fingerprint"
    )
    joined_df = hot_keys.join(
        matches_df.withColumns(join_key), extra_matches_df, "fingerprint", "left"
    )
    return joined_df.withColumns({name: merge_column(name) for name in _MATCH_COLUMNS})


class _WindowIndex:
    """Inverted index from distinct n-grams of one length to the items that contain them."""

    def __init__(
        self, item_words: Words, starts: np.ndarray, length: int, item_codes: np.ndarray
    ):
        keys = [item_words.run_hashes(starts, length, variant) for variant in (0, 1)]
        items = item_codes[item_words.text_of(starts)]
        order = np.lexsort((items, *keys))
        order = order[run_start_mask(items[order], *(key[order] for key in keys))]
        run_starts = np.flatnonzero(run_start_mask(*(key[order] for key in keys)))
        self.matcher = WuManber(item_words, starts[order[run_starts]], length)
        self.items = items[order]
        self.bounds = np.append(run_starts, len(order))


class _BenchmarkIndex:
    """Search tables per n-gram length, so that short patterns do not limit Wu-Manber shifts."""

    def __init__(self, items: pa.Table, window: int):
        item_words = Words.split(items["text"], ALPHANUMERIC, lower=True)
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._ids = encoded_ids.dictionary
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()
        lengths = np.minimum(item_words.counts, window)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            counts = np.where(lengths == length, item_words.counts - length + 1, 0)
            starts = concat_ranges(item_words.bounds[:-1], counts)
            self._windows.append(_WindowIndex(item_words, starts, length, item_codes))

    def findings(self, texts: pa.Array) -> list:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.split(texts, ALPHANUMERIC, lower=True)
        is_hit = np.zeros(len(words), bool)
        # (text, n-gram) and (text, item) pairs are packed into int64s, with text in the high bits.
        pairs = [np.empty(0, np.int64)]
        for window_index in self._windows:
            starts, patterns = window_index.matcher.search(words)
            is_hit |= interval_mask(
                starts, starts + window_index.matcher.length, len(words)
            )
            text_indices, patterns = np.divmod(
                np.unique(words.text_of(starts) << 32 | patterns), 1 << 32
            )
            counts = window_index.bounds[patterns + 1] - window_index.bounds[patterns]
            item_codes = window_index.items[
                concat_ranges(window_index.bounds[patterns], counts)
            ]
            pairs.append(
                (np.repeat(text_indices, counts) << 32 | item_codes)[item_codes >= 0]
            )
        text_indices, item_codes = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        hit_indices = np.flatnonzero(is_hit)
        word_positions = hit_indices - words.bounds[words.text_of(hit_indices)]
        return [
            words.counts,
            to_list_array(np.searchsorted(hit_indices, words.bounds), word_positions),
            to_list_array(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
                self._ids.take(item_codes),
            ),
        ]
