"""Storage layout for atomic commits to a Parquet table.

Overwriting a folder while reading from it destroys the data. Data is therefore always written to
new folders, and a small version file lists the folders that make up the table::

    <table>/_versions/0000000003.json
    <table>/_data/<id>/part-*.parquet

A failed job commits nothing. A table supports one writer at a time and any number of readers.
"""

import json
import re
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.sources import files

_VERSIONS_FOLDER = "_versions"
_DATA_FOLDER = "_data"
_DATA_ID_PATTERN = rf"{_DATA_FOLDER}/([0-9a-f]{{32}})(?:/[^/]+)?$"


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table.

    ``base`` lists data folders across which each key appears at most once.
    ``changes`` lists folders of upserted rows that have not been merged yet, oldest first.
    """

    number: int
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)


def data_id(path: str) -> str:
    """Return the ID of the write that created ``path``; empty for pre-existing Parquet data."""
    match = re.search(_DATA_ID_PATTERN, path)
    return match[1] if match else ""


def scanned_data_id() -> Column:
    """Return the :func:`data_id` of a scanned row's source file."""
    return F.regexp_extract("_metadata.file_path", _DATA_ID_PATTERN, 1)


@dataclass(frozen=True)
class TableFolder:
    """File storage for the table at ``path``. Pre-existing Parquet data is treated as version 0."""

    spark: SparkSession
    path: str

    def current(self) -> TableVersion | None:
        """Return the latest version, or None if the table does not exist."""
        if latest_path := files.last_glob_match(
            self.spark, files.join_path(self.path, _VERSIONS_FOLDER, "*.json")
        ):
            metadata = json.loads(files.read_small_file(self.spark, latest_path))
            if isinstance(metadata["base"], dict) and any(metadata["base"].values()):
                raise ValueError(
                    f"{latest_path} excludes single files, which is no longer supported."
                )
            return TableVersion(
                metadata["number"], list(metadata["base"]), metadata["changes"]
            )
        if any(files.list_visible_names(self.spark, self.path)):
            return TableVersion(0, [files.qualify_path(self.spark, self.path)])
        return None

    def publish(self, version: TableVersion) -> None:
        """Commit ``version``. Fails if another writer has already committed that version number."""
        log_folder = files.join_path(self.path, _VERSIONS_FOLDER)
        name = f"{version.number:010d}.json"
        files.publish_small_file(
            self.spark, log_folder, name, json.dumps(asdict(version))
        )

    def write(self, df: DataFrame) -> str:
        """Write ``df`` to a new data folder and return the relative path to list in a version."""
        if files.is_file(self.spark, self.path):
            raise ValueError(
                f"A single-file table can only be read or copied: {self.path}"
            )
        folder = files.join_path(_DATA_FOLDER, uuid.uuid4().hex)
        df.write.parquet(self.resolve(folder))
        return folder

    def resolve(self, folder: str) -> str:
        """Return the full path of a folder listed in a version."""
        is_relative = folder.startswith(f"{_DATA_FOLDER}/")
        return (
            files.qualify_path(self.spark, files.join_path(self.path, folder))
            if is_relative
            else folder
        )

    def size(self, folders: Iterable[str]) -> int:
        """Return the total size in bytes of folders listed in a version."""
        return sum(
            files.size_in_bytes(self.spark, self.resolve(folder)) for folder in folders
        )

    def unused_by(self, version: TableVersion) -> list[str]:
        """Return the data folders owned by this table that ``version`` does not reference."""
        names = files.list_visible_names(
            self.spark, files.join_path(self.path, _DATA_FOLDER)
        )
        owned_folders = {files.join_path(_DATA_FOLDER, name) for name in names}
        return sorted(
            map(self.resolve, owned_folders.difference(version.base, version.changes))
        )
