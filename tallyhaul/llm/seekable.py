"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The table is stored in a skippable frame, so any Zstandard decoder can read the file as one stream.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from tallyhaul.llm.ragged import lengths_to_offsets

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Writes compressed frames to a stream, followed by the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Provides random access to frames using the seek table at the end of the file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.seek(0, 2) - _FOOTER_BYTES
        footer = self._read(max(footer_start, 0), _FOOTER_BYTES).rjust(_FOOTER_BYTES)
        num_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        fields_per_entry = 3 if descriptor & _CHECKSUM_FLAG else 2
        table_bytes = 4 * fields_per_entry * num_frames
        if magic != _SEEKABLE_MAGIC or table_bytes > footer_start:
            raise ValueError("The file does not end with a seek table")
        table = np.frombuffer(
            self._read(footer_start - table_bytes, table_bytes), "<u4"
        )
        self._starts = lengths_to_offsets(table[::fields_per_entry]).tolist()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of a frame, verifying its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)
