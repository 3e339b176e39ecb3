"""Python worker utilities: library distribution, shared file system access and Arrow conversion."""

import io
import os
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import dialtone
from dialtone.session import temporary_folder
from dialtone.sources import files

_ROWS_PER_CHUNK = 256
_ASCII_SPACE = re.compile(r"[ \t-\r]")
_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?P<authority>//[^/]*)?(?P<path>/.*)", re.DOTALL
)

_contexts_with_library: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in every Python worker, once per application."""
    package_dir = Path(dialtone.__file__).parent
    # If the library was imported from a zip file, --py-files has already distributed it.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.join_path(
        temporary_folder(spark, "library"), f"dialtone-{uuid.uuid4().hex}.zip"
    )
    filesystem, hadoop_path = files.resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(bytearray(zip_buffer.getvalue()))
    spark.sparkContext.addPyFile(hadoop_path.toString())
    _contexts_with_library.add(spark.sparkContext)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    uri = _URI.fullmatch(path)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else os.path.abspath(path)
    scheme = "s3" if uri["scheme"] == "s3a" else uri["scheme"]
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}:{uri['authority'] or '//'}/")
    return filesystem, root.rstrip("/") + uri["path"]


def create_file(path: str) -> pa.NativeFile:
    """Open a file on the shared file system for writing, from inside a task."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(resolved_path, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file on the shared file system for random-access reads, from inside a task."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def split_text(text: str, size: int) -> Iterator[str]:
    """Split text into chunks of about ``size`` characters, only before ASCII whitespace."""
    start = 0
    while boundary := _ASCII_SPACE.search(text, start + size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            columns = batch.slice(start, _ROWS_PER_CHUNK).columns
            yield from zip(*[column.to_pylist() for column in columns])


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return (
        list_column.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_column), -1)
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive runs of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run: ``[2, 3]`` gives ``0 1 0 1 2``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
