"""SentencePiece encoding and decoding that matches the output of the sentencepiece library.

The library is only used to load the model file. Text is split between any two characters that are
never adjacent within a piece, since no merge can cross such a boundary. The resulting *fragments*
are mostly words and repeat often, so each distinct one is encoded with the prefix table only once.
"""

import os
import re
from array import array
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from chatledger.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    offsets_to_row_indices,
)
from chatledger.llm.prefix_table import PrefixTableEncoder
from chatledger.llm.words import to_code_points, encode_utf8
from chatledger.llm.workers import with_arrow_columns

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses for a space.
_SPACE_MARK = "\u2581"
# Placeholder for control pieces while byte pieces are decoded. This byte never occurs in UTF-8.
_CONTROL_MARK = b"\xff"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcfe]")
_REPLACEMENT_CHAR = "\ufffd"

# Limits for each worker's cache of encoded fragments, which uses about 50 MB when full.
_FRAGMENT_CACHE_SIZE = 1 << 18
_MAX_CACHED_FRAGMENT_BYTES = 48


def encode_texts(
    docs: DataFrame,
    model: "PieceModel",
    add_end: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add ``ids``: each text's token ids, untruncated, followed by the EOS id if ``add_end``.

    A null text is treated as empty and has no tokens. All rows are preserved, including duplicates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [broadcast_model.value.encode(texts, add_end)]

    return with_arrow_columns(docs, text_column, encode, "ids array<int>")


def decode_ids(
    df: DataFrame, model: "PieceModel", ids_column: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the text of each list of token ids. See `PieceModel.decode` for edge cases."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        df,
        ids_column,
        lambda ids: [broadcast_model.value.decode(ids)],
        "decoded string",
    )


def encode_and_decode(
    docs: DataFrame,
    model: "PieceModel",
    add_end: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Apply the equivalent of `encode_texts` followed by `decode_ids` in a single Python UDF."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_model.value.encode(texts, add_end)
        return [ids, broadcast_model.value.decode(ids)]

    return with_arrow_columns(
        docs, text_column, round_trip, "ids array<int>, decoded string"
    )


@dataclass(frozen=True, eq=False)
class PieceModel:
    """The vocabulary of a BPE model with byte fallback and no input normalisation."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    control_ids: list[int]
    end_id: int
    unknown_text: str
    size: int

    @classmethod
    def load(cls, path: str | Path | None = None) -> "PieceModel":
        """Load a model file, by default `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

        Raises ValueError for unsupported model types, which this encoder would tokenize incorrectly.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            n
            for n in range(len(processor))
            if not any(check(n) for check in special_checks)
        ]
        ids = {
            processor.id_to_piece(n).replace(_SPACE_MARK, " "): n for n in normal_ids
        }
        model = cls(
            ids=ids,
            ranks={piece: -processor.get_score(n) for piece, n in ids.items()},
            byte_ids=[processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            control_ids=list(filter(processor.is_control, range(len(processor)))),
            end_id=processor.eos_id(),
            unknown_text=processor.decode([processor.unk_id()]),
            size=len(processor),
        )
        # Whitespace, a ligature and an unassigned character test the options; pieces test the model type.
        probe = [
            f"  A\t\ufb01\u00a0\U0010fffd {''.join([*ids][:64] + [*ids][::101])}  "
        ]
        has_all_chars = set("".join(ids)) <= ids.keys()
        actual_ids = (
            has_all_chars and model.encode(pa.array(probe), add_end=False).to_pylist()
        )
        if actual_ids != processor.encode(probe):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        # Return a copy so the tables cached by the probe aren't serialized to the executors.
        return replace(model)

    def encode(self, texts: pa.Array, add_end: bool = True) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed = [
            b" " + t.replace(_SPACE_MARK.encode(), b" ") if t else t
            for t in encode_utf8(texts)
        ]
        fragments, offsets = self._fragments(
            [text.decode(errors="replace") for text in prefixed]
        )
        dict_array = fragments.dictionary_encode()
        cache = self._known
        packed = [
            cache.get(fragment) or self._learn(fragment)
            for fragment in dict_array.dictionary.to_pylist()
        ]
        all_ids = np.frombuffer(b"".join(packed), np.int32)
        id_lists = to_list_array(
            counts_to_offsets(list(map(len, packed))) // all_ids.itemsize, all_ids
        )
        id_lists = id_lists.take(dict_array.indices)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()[offsets]
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text.

        Control pieces are omitted, and a null list decodes to an empty string. Null and
        out-of-vocabulary ids decode as the unknown piece. Each invalid UTF-8 byte becomes U+FFFD.
        """
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self.size).to_numpy()
        ids = np.where((ids < 0) | (ids > self.size), self.size, ids)
        surfaces, is_control = self._surfaces
        # Encoding prepends a space to each text, so strip it from the first non-control piece.
        visible = np.append(np.flatnonzero(~is_control[ids]), len(ids))
        first_visible = visible[np.searchsorted(visible, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += self.size + 1
        joined = pc.binary_join(to_list_array(offsets, surfaces.take(ids)), b"")
        return pa.array(map(_decode_utf8, joined.to_pylist()), pa.string())

    def _fragments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 fragments of all texts, and each text's offset into that array."""
        char_index, can_merge = self._neighbours
        code_points, offsets = to_code_points(texts)
        char_ids = char_index.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~can_merge.take(
            char_ids[:-1] * len(can_merge) + char_ids[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        data = "".join(texts).encode() + b" "
        char_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [None, pa.py_buffer(char_starts[boundaries]), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return fragments, np.searchsorted(boundaries, offsets)

    def _learn(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if text[0] in self.ids:
            ids = self._encoder.encode(text)
        else:
            # Byte fallback: an out-of-vocabulary character is always its own fragment.
            ids = [self.byte_ids[byte] for byte in fragment]
        packed = array("i", ids).tobytes()
        if len(self._known) >= _FRAGMENT_CACHE_SIZE:
            self._known.clear()
        if len(fragment) <= _MAX_CACHED_FRAGMENT_BYTES:
            self._known[fragment] = packed
        return packed

    @cached_property
    def _known(self) -> dict[bytes, bytes]:
        return {}

    @cached_property
    def _encoder(self) -> PrefixTableEncoder:
        return PrefixTableEncoder(self.ids, self.ranks)

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """An index per character (0 if unknown), and a matrix of the pairs adjacent in any piece."""
        code_points, offsets = to_code_points(list(self.ids))
        alphabet = np.unique(code_points)
        char_index = np.zeros(0x110000, np.int32)
        char_index[alphabet] = np.arange(len(alphabet)) + 1
        same_piece = np.diff(offsets_to_row_indices(offsets)) == 0
        can_merge = np.zeros((len(alphabet) + 1,) * 2, bool)
        can_merge[
            char_index[code_points[:-1][same_piece]],
            char_index[code_points[1:][same_piece]],
        ] = True
        return char_index, can_merge

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """The decoding table and a mask of the control ids.

        The table holds the bytes of each id plus one unknown id, then their start-of-text variants.
        """
        mid_text = [self.unknown_text.encode()] * (self.size + 1)
        for byte, token_id in enumerate(self.byte_ids):
            mid_text[token_id] = bytes([byte]).replace(
                _CONTROL_MARK, _REPLACEMENT_CHAR.encode()
            )
        for token_id in self.control_ids:
            mid_text[token_id] = _CONTROL_MARK
        at_start = mid_text.copy()
        for piece, token_id in self.ids.items():
            mid_text[token_id], at_start[token_id] = (
                piece.encode(),
                piece.removeprefix(" ").encode(),
            )
        return pa.array(mid_text + at_start), np.isin(
            np.arange(self.size + 1), self.control_ids
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.strip(_CONTROL_MARK).decode()
    except UnicodeDecodeError:
        parts = (
            part.decode(errors="surrogateescape")
            for part in content.split(_CONTROL_MARK)
        )
        return _INVALID_BYTE_PATTERN.sub(_REPLACEMENT_CHAR, "".join(parts))
