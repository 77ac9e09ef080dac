"""Multi-pattern matching (Wu and Manber, 1994), with words as the alphabet."""

import numpy as np
import pyarrow.compute as pc

from chatledger.llm.arrays import concat_ranges
from chatledger.llm.words import Words

_BLOCK_WORDS = 2
# Shift table slots per pattern block, sized to keep hash collisions rare.
_SLOTS_PER_BLOCK = 8
_MAX_SLOT_BITS = 25
# The text is split into segments that are scanned in lockstep, one step per NumPy call.
_SEGMENT_WORDS = 96


class WuManber:
    """A matcher for the patterns of ``length`` words that begin at ``starts`` in ``source``.

    The *shift* table maps the block of words at the end of the search window to how far the window
    can advance. When the shift is zero, the patterns ending in that block form a *bucket* of
    candidates. Those whose prefix hash also matches are verified against the text.
    """

    def __init__(self, source: Words, starts: np.ndarray, length: int):
        self.length = length
        self._source = source
        self._block = min(_BLOCK_WORDS, length)
        self._longest_shift = length - self._block + 1
        num_blocks = min(len(starts) * self._longest_shift, len(source))
        self._slot_bits = min(
            (num_blocks * _SLOTS_PER_BLOCK).bit_length(), _MAX_SLOT_BITS
        )
        shift_type = np.min_scalar_type(self._longest_shift)
        self._shifts = np.full(1 << self._slot_bits, self._longest_shift, shift_type)
        for shift in reversed(range(self._longest_shift)):
            self._shifts[self._suffix_slots(source, starts - shift)] = shift

        keys = self._bucket_keys(source, starts)
        self._patterns = np.argsort(keys)
        self._keys, self._starts = keys[self._patterns], starts[self._patterns]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the pattern index of every match."""
        candidates = self.stops(words)
        candidates = candidates[
            words.text_of(candidates) == words.text_of(candidates + self.length - 1)
        ]
        keys = self._bucket_keys(words, candidates)
        range_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - range_starts
        positions = np.repeat(candidates, counts)
        entries = concat_ranges(range_starts, counts)
        for offset in range(self.length):
            expected = self._source.spelled(self._starts[entries] + offset)
            is_match = pc.equal(words.spelled(positions + offset), expected).to_numpy(
                zero_copy_only=False
            )
            positions = positions[is_match]
            entries = entries[is_match]
        return positions, self._patterns[entries]

    def stops(self, words: Words) -> np.ndarray:
        """Return the start positions of the candidate windows, those with a shift of zero."""
        num_windows = max(len(words) - self.length + 1, 0)
        positions = np.arange(0, num_windows, _SEGMENT_WORDS)
        segment_ends = np.minimum(positions + _SEGMENT_WORDS, num_windows)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self._shifts[self._suffix_slots(words, positions)]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < segment_ends
            positions = positions[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(candidates)

    def _suffix_slots(self, words: Words, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = words.run_hashes(
            starts + (self.length - self._block), self._block
        )
        return suffix_hashes >> (64 - self._slot_bits)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build sort keys with the suffix slot in the high bits and the prefix hash in the low bits."""
        prefix_hashes = words.run_hashes(starts, self.length - self._block)
        slots = self._suffix_slots(words, starts)
        return slots << (64 - self._slot_bits) | prefix_hashes >> self._slot_bits
