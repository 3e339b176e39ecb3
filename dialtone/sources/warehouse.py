"""The warehouse: a folder containing the calls table and the audit table."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from dialtone import schema
from dialtone.session import scratch_folder
from dialtone.sources import files
from dialtone.sources.keyed_table import SMALL_CHANGES_BYTES, KeyedTable

_CALLS_WITH_LINEAGE = schema.table_schema(
    schema.CALLS, seq=LongType(), input_file=StringType()
)


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``. An existing ``<table>.parquet`` is used as that table."""

    spark: SparkSession
    root: str

    @property
    def calls(self) -> KeyedTable:
        """The calls table, with one row per call."""
        return replace(
            self._table("calls", schema.CALLS, "call_id"), cluster_by=("call_date",)
        )

    @property
    def traced_calls(self) -> KeyedTable:
        """The calls table for frequent, possibly out-of-order loads. Readers should use ``calls``.

        Includes lineage columns so that an older record cannot overwrite a newer one.
        """
        return replace(
            self.calls, schema=_CALLS_WITH_LINEAGE, pending_bytes=SMALL_CHANGES_BYTES
        )

    @property
    def ingestion_log(self) -> KeyedTable:
        """The audit table, with one row per ingestion run."""
        return self._table("ingestion_log", schema.INGESTION_LOG, "run_timestamp")

    @property
    def tables(self) -> dict[str, KeyedTable]:
        """Both tables, keyed by SQL view name."""
        return {"calls": self.calls, "ingestion_log": self.ingestion_log}

    def folder(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return files.join_path(self.root, name)

    def create(self) -> "Warehouse":
        """Create any missing tables, preserving existing data."""
        for table in self.tables.values():
            table.create()
        return self

    def scratch_copy(self, *names: str) -> "Warehouse":
        """Shallow clone the named tables into a new warehouse in the shared scratch space."""
        clone = Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))
        for name in names:
            self.tables[name].copy_to(clone.folder(name))
        return clone

    def sql(self, statement: str) -> DataFrame:
        """Register the current tables as temporary views and run a Spark SQL statement."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def _table(self, name: str, table_schema: StructType, key: str) -> KeyedTable:
        parquet_path = self.folder(f"{name}.parquet")
        path = (
            parquet_path
            if files.exists(self.spark, parquet_path)
            else self.folder(name)
        )
        return KeyedTable(self.spark, path, table_schema, (key,))
