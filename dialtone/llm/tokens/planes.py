"""Columnar file format for 32-bit token ids, split into separately compressed bit or byte planes.

The high bits of token ids are mostly zero and the low bits nearly random, so planes compress best
separately. All numbers are little-endian. The file layout is:

1. data chunks of ``chunk_ids`` ids each, as one Zstandard frame per plane, least significant first;
2. one metadata frame with each document's id, whether that id is non-null, and its token count;
3. the chunk index: the 64-bit start offset of each frame above, plus the end offset of the last;
4. the footer: the index offset, the id count, ``chunk_ids``, the bits per plane, and the magic
   bytes.
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"PLN1"
_FOOTER = struct.Struct("<QQIB4s")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<i8")])
_ID = np.dtype("<u4")
_BIT_POSITIONS = np.arange(8, dtype=np.uint8)[:, None]


@dataclass(frozen=True)
class PlaneLayout:
    """The number of ids per chunk and the plane width, which is 1 or 8 bits."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError("A plane has 1 or 8 bits, and a chunk at least one id.")

    @property
    def planes(self) -> int:
        """The number of planes in a chunk."""
        return 8 * _ID.itemsize // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Transpose ids into a byte matrix with one row per plane."""
        byte_planes = np.ascontiguousarray(
            ids.view(np.uint8).reshape(-1, _ID.itemsize).T
        )
        if self.plane_bits == 8:
            return byte_planes
        bit_planes = (byte_planes[:, None] >> _BIT_POSITIONS & 1).reshape(
            self.planes, -1
        )
        return np.packbits(bit_planes, axis=1, bitorder="little")

    def join(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from their planes; the inverse of :meth:`split`."""
        if self.plane_bits == 1:
            bit_planes = np.unpackbits(planes, axis=1, count=count, bitorder="little")
            planes = np.bitwise_or.reduce(
                bit_planes.reshape(-1, 8, count) << _BIT_POSITIONS, axis=1
            )
        return np.stack(planes, axis=1).view(_ID).ravel()


class PlaneWriter:
    """Writes documents to a stream, buffering less than one chunk of token ids between appends."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout, level: int = 1):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._offsets = [0]
        self._pending = np.empty(0, _ID)
        self._documents = bytearray()
        self.id_count = 0

    def append(
        self, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents whose token ids are concatenated in ``ids``."""
        entries = [
            (doc_id or 0, doc_id is not None, length)
            for doc_id, length in zip(doc_ids, lengths)
        ]
        self._documents += np.array(entries, _DOCUMENT).tobytes()
        self.id_count += len(ids)
        self._pending = np.concatenate([self._pending, ids], dtype=_ID)
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk, then write the document metadata, chunk index and footer."""
        if len(self._pending):
            self._write_chunk()
        self._write_frame(self._documents)
        layout = self._layout.chunk_ids, self._layout.plane_bits
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(
            _FOOTER.pack(self._offsets[-1], self.id_count, *layout, _MAGIC)
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.split(chunk):
            self._write_frame(plane)

    def _write_frame(self, content: bytearray | np.ndarray) -> None:
        bytes_written = self._stream.write(self._compressor.compress(content))
        self._offsets.append(self._offsets[-1] + bytes_written)


class PlaneReader:
    """Reads any range of token ids, decompressing only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER.size
        footer = _FOOTER.unpack(file.read_at(_FOOTER.size, footer_start))
        index_start, self.id_count, *layout, magic = footer
        if magic != _MAGIC:
            raise ValueError("The file does not end like a file of token id planes.")
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._offsets = np.frombuffer(
            file.read_at(footer_start - index_start, index_start), "<u8"
        )
        self._decompressor = zstandard.ZstdDecompressor()

    def documents(self) -> np.ndarray:
        """Return the ``doc_id``, ``has_id`` and ``length`` of each document, in file order."""
        return self._frame(len(self._offsets) - 2).view(_DOCUMENT)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, relative to this file."""
        if not 0 <= start < end <= self.id_count:
            raise IndexError(f"The file has no ids from {start} to {end}.")
        first_chunk, offset = divmod(start, self._layout.chunk_ids)
        chunks = map(
            self._chunk, range(first_chunk, (end - 1) // self._layout.chunk_ids + 1)
        )
        return np.concatenate(list(chunks))[offset : offset + end - start]

    def _chunk(self, index: int) -> np.ndarray:
        layout = self._layout
        planes = [
            self._frame(index * layout.planes + plane) for plane in range(layout.planes)
        ]
        count = min(layout.chunk_ids, self.id_count - index * layout.chunk_ids)
        return layout.join(np.stack(planes), count)

    def _frame(self, index: int) -> np.ndarray:
        start, end = self._offsets[index : index + 2].tolist()
        content = self._decompressor.decompress(self._file.read_at(end - start, start))
        return np.frombuffer(content, np.uint8)
