"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes.

The table is a skippable frame, so any Zstandard reader can still decompress the file as a whole.
"""

import struct
from dataclasses import dataclass, field
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The two magic numbers required by the format, and a user-defined one for the metadata frame.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_METADATA_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")  # magic, content size
_ENTRY = struct.Struct("<II")  # compressed size, decompressed size
_FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic


@dataclass
class SeekableWriter:
    """Builds a seekable Zstandard file in memory."""

    level: int = 3
    size: int = 0
    _frames: list[bytes] = field(default_factory=list)
    _entries: list[bytes] = field(default_factory=list)

    def add_frame(self, content: bytes) -> int:
        """Compress ``content`` as an independent, checksummed frame and return its index."""
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        return self._add(compressor.compress(content), len(content))

    def finish(self, note: bytes) -> bytes:
        """Append ``note`` as a skippable metadata frame, add the seek table and return the file."""
        self._add(_build_skippable_frame(_METADATA_MAGIC, zstandard.compress(note)), 0)
        seek_table = b"".join(
            [*self._entries, _FOOTER.pack(len(self._entries), 0, _FOOTER_MAGIC)]
        )
        return b"".join(
            [*self._frames, _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table)]
        )

    def _add(self, frame: bytes, content_size: int) -> int:
        self._frames.append(frame)
        self._entries.append(_ENTRY.pack(len(frame), content_size))
        self.size += len(frame)
        return len(self._frames) - 1


class SeekableReader:
    """Provides random access to individual frames of a file written by `SeekableWriter`."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_offset, _FOOTER.size)
        )
        if magic != _FOOTER_MAGIC or flags:
            raise ValueError(
                "the file does not end with a seek table; it may be cut off"
            )
        entries = self._read(
            footer_offset - num_frames * _ENTRY.size, num_frames * _ENTRY.size
        )
        self._starts = [0, *accumulate(size for size, _ in _ENTRY.iter_unpack(entries))]

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        return zstandard.decompress(self._stored(index))

    def note(self) -> bytes:
        """Return the metadata passed to `SeekableWriter.finish`."""
        return zstandard.decompress(
            self._stored(len(self._starts) - 2)[_SKIPPABLE_HEADER.size :]
        )

    def _stored(self, index: int) -> bytes:
        return self._read(
            self._starts[index], self._starts[index + 1] - self._starts[index]
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content
