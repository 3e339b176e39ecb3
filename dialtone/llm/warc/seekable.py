"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

# Constants from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Packs whole records into frames of about ``frame_bytes`` uncompressed bytes."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
            self._pending = bytearray()


class SeekableReader:
    """Provides random access to frames, reading only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER.size
        frame_count, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, footer_start))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a Zstandard seek table.")
        seek_table = file.read_at(
            frame_count * _ENTRY.size, footer_start - frame_count * _ENTRY.size
        )
        self._starts = [
            0,
            *np.cumsum(np.frombuffer(seek_table, "<u4")[::2], dtype=np.int64).tolist(),
        ]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
