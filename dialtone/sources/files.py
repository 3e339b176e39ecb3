"""Lightweight metadata operations on any file system Spark supports. None of them delete data."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join([folder.rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def path_array(spark: SparkSession, paths: list[Any]) -> Any:
    """Convert a list of Hadoop paths to a Java array."""
    array = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(paths)
    )
    for index, path in enumerate(paths):
        array[index] = path
    return array


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its scheme."""
    return resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_finished_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a success marker, in which case no data files means no rows."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def require_exists(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists, otherwise raise FileNotFoundError naming ``description``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")
    return path


def list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names in ``folder`` that Spark would read, or nothing if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob, or None if nothing matches."""
    fs, hadoop_path = resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_head(spark: SparkSession, path: str, size: int = 4096) -> str:
    """Read the start of the first non-empty file at or under ``path``, for format detection."""
    fs, hadoop_path = resolve_path(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        heads = (
            read_head(spark, join_path(path, name), size)
            for name in list_visible_names(spark, path)
        )
        return next(filter(None, heads), "")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(size)).decode(errors="replace")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` and its parents if they do not exist, and return ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already")
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new ``target`` without a checksum file, which edits would invalidate."""
    source_fs, source_path = resolve_path(spark, source)
    target_fs, target_path = resolve_path(spark, target)
    if target_fs.getScheme() == "file":
        target_fs = target_fs.getRawFileSystem()
    with closing(source_fs.open(source_path)) as src, closing(
        target_fs.create(target_path, False)
    ) as dst:
        src.transferTo(dst)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused output path whose contents replace ``path`` on success.

    Spark's overwrite mode deletes first, so a failed rerun or a mistyped path would lose data.
    Instead, the previous output stays in place until the new output is complete, and is then
    moved to a sibling ``_replaced`` folder.
    """
    if not exists(spark, path):
        yield path
        return
    parent, _, name = qualify_path(spark, path).rpartition("/")
    attempt_id = uuid.uuid4().hex
    staging_path = join_path(parent, f"_draft-{attempt_id}")
    yield staging_path
    move(
        spark,
        path,
        join_path(
            make_folder(spark, join_path(parent, "_replaced")), f"{name}-{attempt_id}"
        ),
    )
    move(spark, staging_path, path)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_small_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a new file atomically, so readers never see a partial write."""
    staging_path = join_path(folder, f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    move(spark, staging_path, join_path(folder, name))
