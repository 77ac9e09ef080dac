"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

An integer column is stored as *slices*: slice ``b`` is a bitmap holding bit ``b`` of every row, in
two's complement, packed 64 rows per word. Adding two columns takes a few bitmap operations per
slice, and the top-k rows are found without decoding any individual row's value.

In an array of slices, the first axis indexes the slices and the last axis the bitmap words.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np

# Score queries in batches whose sums take about this many words, so they fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 14


@dataclass(frozen=True, eq=False)
class BitSlicedIndex:
    """An index of integer vectors sorted by ID. ``slices`` has axes (bit, dimension, word)."""

    ids: np.ndarray
    slices: np.ndarray
    greatest_square: int

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "BitSlicedIndex":
        """Index the rows of ``vectors``, whose squared norms must be less than 2 ** 62."""
        order = np.argsort(ids)
        columns = vectors[order].T
        width = int(np.abs(columns).max(initial=0)).bit_length() + 1
        slices = np.stack([_bitmaps(columns >> bit & 1) for bit in range(width)])
        return cls(ids[order], slices, _max_squared_norm(vectors))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` matches for each query, excluding self-matches.

        Each result row holds the query ID, the vector ID and their inner product.
        """
        # An inner product is at most the product of the norms, which bounds the bit width needed.
        score_bound = isqrt(self.greatest_square * _max_squared_norm(queries))
        terms = _TermTable(self.slices, score_bound.bit_length() + 1)
        # Sort by term count, since a batch needs as many additions as its longest query.
        order = np.argsort(np.bitwise_count(queries).sum(axis=1))
        batch_size = max(_WORDS_PER_BATCH // (terms.width * self.slices.shape[-1]), 1)
        results = []
        for start in range(0, len(order), batch_size):
            batch = order[start : start + batch_size]
            score_slices = terms.weighted_sums(queries[batch])
            query_idx, row_idx = _top_k_rows(
                score_slices, _bitmaps(self.ids != query_ids[batch, None]), k
            )
            scores = _decode_scores(score_slices, query_idx, row_idx)
            results.append(
                np.column_stack(
                    [query_ids[batch][query_idx], self.ids[row_idx], scores]
                )
            )
        return np.concatenate(results)


class _TermTable:
    """Lookup table of each dimension and its negation times each power of two.

    Every term is represented by ``width`` slices.
    """

    def __init__(self, slices: np.ndarray, width: int):
        self.width = width
        self._dimensions = slices.shape[1]
        sign_extended = slices[np.minimum(np.arange(width), len(slices) - 1)]
        one = np.zeros_like(sign_extended)
        one[0] = ~np.uint64(0)
        signed = np.concatenate([sign_extended, _add(~sign_extended, one)], axis=1)
        # Prepend zero slices, so reading a column n slices lower multiplies it by 2 ** n.
        padded = np.concatenate([np.zeros_like(signed), signed])
        self._bitmaps = padded.reshape(-1, slices.shape[-1])

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the bit-sliced inner products of all indexed rows with each row of ``weights``.

        Each set bit of a weight contributes one term. Carry-save addition accumulates the carries
        separately, so all slices are added at once and carries propagate only at the end.
        """
        shape = (self.width, len(weights), self._bitmaps.shape[-1])
        total, carries, term, partial_sum = np.zeros((4, *shape), np.uint64)
        for bitmap_idx in self._places(weights):
            self._bitmaps.take(bitmap_idx, axis=0, out=term, mode="clip")
            np.bitwise_xor(total, carries, out=partial_sum)
            np.bitwise_and(total, carries, out=total)
            np.bitwise_and(partial_sum[:-1], term[:-1], out=carries[1:])
            carries[1:] |= total[:-1]
            np.bitwise_xor(partial_sum, term, out=total)
        return _add(total, carries)

    def _places(self, weights: np.ndarray) -> np.ndarray:
        """Return bitmap indices by (term, slice, query), padding short queries with zero terms."""
        powers = np.arange(min(int(np.abs(weights).max()).bit_length(), self.width))
        query_idx, dim_idx, power = np.nonzero(
            np.abs(weights)[:, :, None] >> powers & 1
        )
        term_idx = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        num_columns = 2 * self._dimensions
        column_idx = dim_idx + self._dimensions * (weights[query_idx, dim_idx] < 0)
        base_idx = np.zeros((term_idx.max(initial=0) + 1, len(weights)), np.int64)
        base_idx[term_idx, query_idx] = (self.width - power) * num_columns + column_idx
        return base_idx[:, None, :] + num_columns * np.arange(self.width)[:, None]


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = left ^ right
    carry = np.zeros_like(left[0])
    for bit, generated_carry in enumerate(left & right):
        total[bit], carry = total[bit] ^ carry, generated_carry | total[bit] & carry
    return total


def _top_k_rows(
    score_slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of each query's top ``k`` scores, breaking ties by row order."""
    selected, tied = np.zeros_like(eligible), eligible
    for higher_mask in (~score_slices[-1], *score_slices[-2::-1]):
        candidates = selected | tied & higher_mask
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~higher_mask, higher_mask)

    # Rows that are still tied have exactly the cutoff score and fill the remaining slots.
    remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    (selected_query_idx, selected_row_idx), (query_idx, row_idx) = _find_set_bits(
        selected
    ), _find_set_bits(tied)
    keep_mask = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < remaining_slots[query_idx]
    )
    return np.append(selected_query_idx, query_idx[keep_mask]), np.append(
        selected_row_idx, row_idx[keep_mask]
    )


def _decode_scores(
    score_slices: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    bits = score_slices.view(np.int64)[:, query_idx, row_idx // 64] >> row_idx % 64 & 1
    bits[-1] *= -1
    return (bits << np.arange(len(score_slices))[:, None]).sum(axis=0)


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    nonzero_idx, bit_idx = np.nonzero(
        bitmaps.view(np.int64)[bitmap_idx, word_idx, None] >> np.arange(64) & 1
    )
    return bitmap_idx[nonzero_idx], word_idx[nonzero_idx] * 64 + bit_idx


def _max_squared_norm(vectors: np.ndarray) -> int:
    return int((vectors * vectors).sum(axis=1).max(initial=0))
