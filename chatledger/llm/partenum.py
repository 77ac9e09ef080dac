"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, VLDB 2006).

Sets are grouped into size bands narrow enough that similar sets fall in the same or adjacent
bands. Each set gets signatures under its own band's scheme and under the next band's. Within one
scheme, similar sets have a Hamming distance of at most ``k``.

A scheme splits the element hash space into more than ``k / 2`` *partitions*, so at least one
partition contains at most one difference, and splits each partition into three *cells*. Each pair
of cells in a partition yields a signature: the hash of the set's elements in those cells. Two
similar sets share the signature of the cell pair that excludes their difference.
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from chatledger.llm.arrays import (
    counts_to_offsets,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    hashes_to_buckets,
)
from chatledger.llm.words import NON_WHITESPACE, Words

_CELLS_PER_PARTITION = 3
_CELL_PAIRS = list(combinations(range(_CELLS_PER_PARTITION), 2))
_MAX_SET_SIZE = 1 << 32


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text in a batch, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> "ShingleSets":
        """Hash word shingles with A-Z lowercased. A shorter non-empty text is a single shingle."""
        words = Words.split(texts, NON_WHITESPACE, lower=True)
        lengths = np.minimum(words.counts, shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        offsets = counts_to_offsets(counts)
        hashes = np.empty(offsets[-1], np.uint64)
        for length in np.unique(lengths).tolist():
            masked_counts = np.where(lengths == length, counts, 0)
            hashes[concat_ranges(offsets[:-1], masked_counts)] = words.run_hashes(
                concat_ranges(words.bounds[:-1], masked_counts), length
            )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices = np.flatnonzero(
            run_start_mask(hashes, offsets_to_row_indices(offsets))
        )
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.bounds)


class Signatures:
    """Signature ``hashes`` for a batch of sets, with each signature's set index in ``owners``.

    Any two sets with a Jaccard similarity of at least ``percent`` percent share a signature.
    """

    def __init__(self, shingle_sets: ShingleSets, percent: int):
        # A signing is a (set, scheme) pair: all sets under their own band, then all under the next.
        upper_bounds = band_tops(percent)
        sizes = np.tile(shingle_sets.sizes, 2)
        bands = np.searchsorted(upper_bounds, sizes) + np.repeat(
            [0, 1], len(shingle_sets.sizes)
        )
        max_match_sizes = np.minimum(upper_bounds[bands], sizes * 100 // percent)
        self._allowed = _max_hamming_distance(sizes + max_match_sizes, percent)
        partition_counts = _partition_count(
            _max_hamming_distance(2 * upper_bounds[bands], percent)
        ) * (sizes > 0)
        self._signings = offsets_to_row_indices(counts_to_offsets(partition_counts))

        cell_sums = np.concatenate(
            [
                _cell_sums(shingle_sets, counts)
                for counts in np.split(partition_counts, 2)
            ]
        )
        pair_sums = np.column_stack(
            [cell_sums[:, i] + cell_sums[:, j] for i, j in _CELL_PAIRS]
        )
        self._filled = pair_sums != 0
        # Unrelated sets collide on empty cell pairs. Skip these unless a similar set could differ
        # in every non-empty pair; two sets that both need the empty pairs still match on them.
        needs_empty = self._differences_to_spoil(self._filled) <= self._allowed
        self._used = self._filled | needs_empty[self._signings, None]

        pair_ids = concat_ranges(bands << 40, partition_counts)[:, None] * len(
            _CELL_PAIRS
        ) + range(len(_CELL_PAIRS))
        self.hashes = pair_sums[self._used] + mix64(
            pair_ids[self._used].view(np.uint64)
        )
        self._signing_of = np.repeat(self._signings, self._used.sum(axis=1))
        self._set_count = len(shingle_sets.sizes)
        self.owners = self._signing_of % max(self._set_count, 1)

    def promising(self, is_shared: np.ndarray) -> np.ndarray:
        """Return a mask of the shared signatures that could still match a similar set.

        Unshared signatures give a lower bound on a set's Hamming distance to every other set. If
        that bound exceeds the allowed distance, its shared signatures in that scheme are pruned.
        """
        is_unshared = np.zeros_like(self._used)
        is_unshared[self._used] = ~is_shared
        can_match = (
            self._differences_to_spoil(is_unshared & self._filled) <= self._allowed
        )
        return is_shared & can_match[self._signing_of]

    def oddities(self, is_shared: np.ndarray) -> np.ndarray:
        """Return the fraction of each set's signatures that no other set shares."""
        unshared_counts = np.bincount(self.owners, ~is_shared, self._set_count)
        return unshared_counts / np.maximum(
            np.bincount(self.owners, minlength=self._set_count), 1
        )

    def _differences_to_spoil(self, pair_mask: np.ndarray) -> np.ndarray:
        """Return the minimum Hamming distance per signing that changes every selected cell pair."""
        per_partition = (pair_mask.sum(axis=1) + 1) // 2
        return np.bincount(self._signings, per_partition, len(self._allowed))


@cache
def band_tops(percent: int) -> np.ndarray:
    """Return each band's upper bound: the largest set size that can match the band's smallest."""
    upper_bounds = [0]
    while upper_bounds[-1] < _MAX_SET_SIZE:
        upper_bounds.append((upper_bounds[-1] + 1) * 100 // percent)
        if percent == 100:
            # Only identical sets match, and one partition distinguishes sets of any size.
            upper_bounds[-1] *= 2
    return np.array(upper_bounds)


def _max_hamming_distance(total_size: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum Hamming distance of two similar sets whose sizes sum to ``total_size``."""
    return total_size * (100 - percent) // (100 + percent)


def _partition_count(max_distance: np.ndarray) -> np.ndarray:
    """Return the required partition count, plus a few extra to help filter out chance matches."""
    return (max_distance + max_distance // 8) // 2 + 1 + (max_distance > 0)


def _cell_sums(shingle_sets: ShingleSets, partition_counts: np.ndarray) -> np.ndarray:
    """Sum the element hashes in each cell, returning one row per partition of each set."""
    cell_counts = partition_counts * _CELLS_PER_PARTITION
    cell_offsets = counts_to_offsets(cell_counts)
    cell_indices = hashes_to_buckets(
        shingle_sets.hashes, np.repeat(cell_counts, shingle_sets.sizes)
    )
    cell_indices += np.repeat(cell_offsets[:-1], shingle_sets.sizes)
    sums = np.zeros(cell_offsets[-1], np.uint64)
    np.add.at(sums, cell_indices, shingle_sets.hashes)
    return sums.reshape(-1, _CELLS_PER_PARTITION)
