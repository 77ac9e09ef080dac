"""Vectorized word splitting and hashing, with words stored as byte ranges in a shared buffer."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from chatledger.llm.arrays import counts_to_offsets, mix64, concat_ranges

# Lookup tables of word bytes: all but ASCII whitespace; or letters, digits and all non-ASCII bytes.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))

# Odd multipliers, one for each independent n-gram hash.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this size are hashed in bulk, eight bytes at a time; the rare longer ones individually.
_LONG_WORD_BYTES = 64


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as one flat array, and each text's offset into it."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, counts_to_offsets([len(text) for text in texts])


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words, where word ``w`` is ``data[starts[w]:ends[w]]``.

    Text ``t`` starts at word ``bounds[t]`` and byte ``text_starts[t]``. Texts are newline-separated.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes, lower: bool = False
    ) -> "Words":
        """Split texts into runs of ``word_bytes``. Nulls have no words; ``lower`` is ASCII-only."""
        raw = encode_utf8(texts)
        data = b"\n".join([b"", *raw, b"\n" * 8])
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        text_starts = counts_to_offsets([len(text) + 1 for text in raw]) + 1
        bounds = np.searchsorted(starts, text_starts)
        return cls(data.lower() if lower else data, starts, ends, bounds, text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_chunk = (
            uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunk ^ (lengths.view(np.uint64) * _HASH_MULTIPLIERS[0]))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def run_hashes(
        self, starts: np.ndarray, length: int, variant: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``length``-gram at each start. Variants 0 and 1 are independent."""
        hashes = np.full(len(starts), length, np.uint64)
        for offset in range(length):
            hashes *= _HASH_MULTIPLIERS[variant]
            hashes += self.hashes[offset:][starts]
        return mix64(hashes)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given words as an Arrow binary array."""
        lengths = self.ends[word_indices] - self.starts[word_indices]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[word_indices], lengths)
        ]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lengths)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(word_indices), buffers)
