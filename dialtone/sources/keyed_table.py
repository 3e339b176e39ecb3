"""A merge-on-read Parquet table with a unique key.

Parquet has no ``MERGE``. Rows with new keys are appended. Updates touch nearly every file, so they
are stored separately as pending changes and applied at read time with an anti join and a union,
until enough accumulate to justify a rewrite.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialtone.operators.ranking import max_row_per_key
from dialtone.operators.sieve import KeySieve
from dialtone.session import materialize_table
from dialtone.sources.table_folder import (
    TableFolder,
    TableVersion,
    data_id,
    scanned_data_id,
)

# Changes up to this size are broadcast, so neither merging nor reading them shuffles the table.
SMALL_CHANGES_BYTES = 8 << 20

_MAX_PENDING_CHANGES = 8
_CLUSTER_SALT_BUCKETS = 16


@dataclass(frozen=True)
class PreparedUpsert:
    """An upsert whose files are written but not yet committed."""

    folder: TableFolder
    version: TableVersion
    rows: DataFrame

    def commit(self) -> DataFrame:
        """Publish the new table version and return the upserted rows."""
        self.folder.publish(self.version)
        return self.rows


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path``, whose rows are unique by ``key``.

    ``cluster_by``          clustering columns for large rewrites, so that scans can skip files
    ``deleted_when``        SQL predicate for tombstones: upserting a matching row deletes its key
    ``pending_bytes``       upserts up to this size may stay pending without scanning the table
    ``pending_share``       fraction of the table size above which pending updates are merged
    ``small_folder_bytes``  tables and data folders below this size are rewritten eagerly
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()
    deleted_when: str = "false"
    pending_bytes: int = 0
    pending_share: float = 0.05
    small_folder_bytes: int = 16 << 20

    @property
    def _folder(self) -> TableFolder:
        return TableFolder(self.spark, self.path)

    def create(self) -> "KeyedTable":
        """Create an empty table if it does not exist."""
        if self._folder.current() is None:
            self._folder.publish(TableVersion(0))
        return self

    def copy_to(self, path: str) -> "KeyedTable":
        """Create a shallow clone at ``path`` that shares, but never modifies, the data files."""
        current = self.version()
        resolve = self._folder.resolve
        base, changes = (
            list(map(resolve, folders)) for folders in (current.base, current.changes)
        )
        TableFolder(self.spark, path).publish(TableVersion(0, base, changes))
        return replace(self, path=path)

    def version(self) -> TableVersion:
        """Return the current version, whose number increases with every upsert."""
        version = self._folder.current()
        if version is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return version

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later upserts."""
        current = self.version()
        return self._with_changes(self._base_rows(current.base), current.changes)

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Join ``lookup_df`` to the current rows by key, without shuffling the whole table."""
        current = self.version()
        key_filter = KeySieve.of(lookup_df.select(*self.key).to(self.schema), self.key)
        candidates_df, _ = key_filter.split(self._base_rows(current.base))
        return lookup_df.join(
            self._with_changes(candidates_df, current.changes), list(self.key)
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have one row per key, fully replacing any matching rows.

        Returns the rows as written, so the caller does not need to recompute them.
        """
        return self.prepare_upsert(df).commit()

    def prepare_upsert(self, df: DataFrame) -> PreparedUpsert:
        """Stage an :meth:`upsert`, leaving the table unchanged until it is committed."""
        current = self.create().version()
        batch_folder = self._write(
            df.withColumns({name: self._checked(name) for name in self.key})
        )
        next_version = TableVersion(
            current.number + 1, current.base, [*current.changes, batch_folder]
        )
        if not current.base:
            next_version = TableVersion(next_version.number, [batch_folder])
        elif (
            len(next_version.changes) > _MAX_PENDING_CHANGES
            or self._folder.size([batch_folder]) > self.pending_bytes
        ):
            next_version = self._settle(next_version)
        return PreparedUpsert(self._folder, next_version, self._scan(batch_folder))

    def upsert_newer(self, df: DataFrame, order_col: str) -> None:
        """Keep the row with the greatest ``order_col`` per key across the table and ``df``.

        Batches may repeat or arrive out of order. A stored null ``order_col`` counts as the oldest.
        """
        min_order = df.agg(F.min(order_col)).first()[0]
        if min_order is None:
            return
        current = self.create().version()
        stored_df = self._base_rows(current.base).unionByName(
            self._scan(*current.changes)
        )
        # Only stored rows at or above the batch minimum can take precedence. Parquet statistics
        # skip the rest, which is nearly the whole table for a roughly ordered feed.
        stored_df, df = stored_df.filter(F.col(order_col) >= min_order), df.to(
            self.schema
        )
        key_filter = KeySieve.of_repeats(df.unionByName(stored_df), self.key)
        (candidates_df, unique_df), (stored_df, _) = key_filter.split(
            df
        ), key_filter.split(stored_df)
        latest_df = max_row_per_key(candidates_df, self.key, order_col)
        key_conditions = [latest_df[name] == stored_df[name] for name in self.key]
        newer_df = latest_df.join(
            stored_df,
            [*key_conditions, latest_df[order_col] <= stored_df[order_col]],
            "left_anti",
        )
        self.upsert(unique_df.unionByName(newer_df))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._folder.publish(
            TableVersion(self.create().version().number + 1, [self._write(df)])
        )

    def unused_paths(self) -> list[str]:
        """List data from old versions and failed loads, purgeable once no job or clone uses it."""
        return self._folder.unused_by(self.version())

    def _settle(self, version: TableVersion) -> TableVersion:
        """Append pending inserts to the base, and merge updates once a rewrite is worthwhile."""
        base_bytes = self._folder.size(version.base)
        if base_bytes < self.small_folder_bytes:
            return self._merge(version, version.base)
        # Process only the latest change folder, unless there are so many that they need compacting.
        split_index = 0 if len(version.changes) > _MAX_PENDING_CHANGES else -1
        pending = version.changes[:split_index]
        incoming = version.changes[split_index:]
        existing_df = self._base_rows(version.base).unionByName(self._scan(*pending))
        existing_df = existing_df.join(
            self._changed_keys(incoming), list(self.key), "left_semi"
        )
        existing_df = materialize_table(existing_df.select(*self.key))
        candidates_df, unmatched_df = KeySieve.of(existing_df, self.key).split(
            self._latest(incoming)
        )
        updates_folder = self._write(
            candidates_df.join(existing_df, list(self.key), "left_semi")
        )
        inserts_df = unmatched_df.unionByName(
            candidates_df.join(existing_df, list(self.key), "anti")
        )
        base = version.base + self._unless_empty(self._write(inserts_df))
        version = TableVersion(
            version.number, base, pending + self._unless_empty(updates_folder)
        )
        if self._folder.size(version.changes) <= self.pending_share * base_bytes:
            return version
        return self._merge(version, self._touched_folders(version))

    def _touched_folders(self, version: TableVersion) -> list[str]:
        """Return base folders that are small or contain an updated row. Reads only key columns."""
        stored_df = self._base_rows(
            version.base, [*self.key, scanned_data_id().alias("_data_id")]
        )
        replaced_df = stored_df.join(
            self._changed_keys(version.changes), list(self.key), "left_semi"
        )
        affected_ids = {
            folder_id
            for (folder_id,) in replaced_df.select("_data_id").distinct().collect()
        }
        return [
            folder
            for folder in version.base
            if data_id(folder) in affected_ids
            or self._folder.size([folder]) < self.small_folder_bytes
        ]

    def _merge(self, version: TableVersion, touched_folders: list[str]) -> TableVersion:
        """Compact ``touched_folders`` and the pending changes into a new data folder."""
        merged_df = self._with_changes(
            self._base_rows(touched_folders), version.changes
        )
        if self._folder.size(version.changes) > SMALL_CHANGES_BYTES:
            # Recluster after the join's shuffle by key. Salting spreads a hot cluster across tasks.
            salted_df = merged_df.withColumn(
                "_salt", F.pmod(F.xxhash64(*self.key), _CLUSTER_SALT_BUCKETS)
            )
            merged_df = salted_df.hint(
                "rebalance", *(self.cluster_by or self.key), "_salt"
            )
        untouched_folders = [
            folder for folder in version.base if folder not in touched_folders
        ]
        return TableVersion(
            version.number, [*untouched_folders, self._write(merged_df)]
        )

    def _unless_empty(self, folder: str) -> list[str]:
        return [] if self._scan(folder).isEmpty() else [folder]

    def _base_rows(self, base: list[str], columns: list | None = None) -> DataFrame:
        # Pre-existing Parquet data may be partitioned, so each such folder needs a separate scan.
        groups = [[folder] for folder in base if not data_id(folder)] + [
            [*filter(data_id, base)]
        ]
        scans = [self._scan(*folders) for folders in groups if folders] or [
            self._scan()
        ]
        return reduce(
            DataFrame.union, [s.select(columns or self.schema.names) for s in scans]
        )

    def _with_changes(self, df: DataFrame, changes: list[str]) -> DataFrame:
        if changes:
            unchanged_df = df.join(
                self._changed_keys(changes), list(self.key), "left_anti"
            )
            df = unchanged_df.unionByName(self._latest(changes)).select(
                *self.schema.names
            )
        return df.filter(f"({self.deleted_when}) IS NOT TRUE")

    def _latest(self, changes: list[str]) -> DataFrame:
        batches = [
            self._scan(f).withColumn("_age", F.lit(i)) for i, f in enumerate(changes)
        ]
        changes_df = reduce(DataFrame.union, batches)
        return (
            max_row_per_key(changes_df, self.key, "_age")
            if len(batches) > 1
            else changes_df
        ).drop("_age")

    def _changed_keys(self, changes: list[str]) -> DataFrame:
        keys = self._scan(*changes).select(*self.key)
        return (
            F.broadcast(keys)
            if self._folder.size(changes) <= SMALL_CHANGES_BYTES
            else keys
        )

    def _checked(self, key: str) -> Column:
        return F.coalesce(key, F.raise_error(f"A row for {self.path} has no {key}"))

    def _scan(self, *folders: str) -> DataFrame:
        if not folders:
            null_columns = [
                F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder.resolve, folders)
        )

    def _write(self, df: DataFrame) -> str:
        return self._folder.write(df.to(self.schema))
