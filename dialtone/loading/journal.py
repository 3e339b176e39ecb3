"""A load journal that supports rolling back a batch, even after later loads have run."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType

from dialtone.loading.conform import call_rows, conform_calls
from dialtone.schema import CALL_COLUMNS, CALLS, table_schema
from dialtone.session import materialize_table
from dialtone.sources.keyed_table import KeyedTable
from dialtone.sources.warehouse import Warehouse

_JOURNAL_SCHEMA = table_schema(
    CALLS, seq=LongType(), load_date=DateType(), withdrawn=BooleanType()
)

# Sentinel seq for a row that predates the journal, so it sorts before every loaded version.
_BASELINE_SEQ = -(1 << 63)


class LoadJournal:
    """Stores every loaded version of a call, plus the baseline row that its first load replaced.

    Only loads made through the journal are tracked: a rollback overwrites any changes that other
    jobs made to the calls it restores.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._calls = warehouse.calls
        path = warehouse.folder("load_journal")
        self._versions = KeyedTable(
            warehouse.spark, path, _JOURNAL_SCHEMA, ("call_id", "seq")
        )

    def load(self, records: DataFrame) -> None:
        """Journal clean records with their ``load_date``, then upsert them into the calls table."""
        journaled_ids = self._versions.create().read().select("call_id").distinct()
        new_ids = (
            records.select("call_id")
            .distinct()
            .join(journaled_ids, "call_id", "left_anti")
        )
        baseline = self._calls.create().read().join(new_ids, "call_id", "left_semi")
        incoming = conform_calls(records, ["seq", "load_date"]).dropDuplicates(
            ["call_id", "seq"]
        )
        entries = incoming.unionByName(baseline, allowMissingColumns=True)
        seq = F.coalesce("seq", F.lit(_BASELINE_SEQ))
        self._versions.upsert(
            entries.withColumns({"seq": seq, "withdrawn": F.lit(False)})
        )
        self._calls.upsert(call_rows(records))

    def roll_back(self, load_date: date | None) -> DataFrame:
        """Atomically rewrite the calls table as if the ``load_date`` batch had never been loaded.

        Returns one row per call in the batch: its action (``kept``, ``restored`` or ``removed``),
        the ``source_seq`` of its current version, and its current values in the table.
        """
        versions = self._versions.read()
        seq = F.col("seq")
        in_batch = F.coalesce(F.col("load_date") == F.lit(load_date), F.lit(False))
        active_seq = F.when(~in_batch & ~F.col("withdrawn"), seq)
        action = (
            F.when(F.max(active_seq).isNull(), "removed")
            .when(F.max(active_seq) > F.max(F.when(in_batch, seq)), "kept")
            .otherwise("restored")
        )
        outcomes = materialize_table(
            versions.groupBy("call_id")
            .agg(
                F.bool_or(in_batch).alias("affected"),
                action.alias("action"),
                F.max(F.when(seq > _BASELINE_SEQ, active_seq)).alias("source_seq"),
                F.max_by(F.struct(*CALL_COLUMNS), active_seq).alias("row"),
            )
            .filter("affected")
        )
        reverted = outcomes.filter(F.col("action") != "kept")
        unchanged = self._calls.read().join(reverted, "call_id", "left_anti")
        self._calls.rewrite(
            unchanged.unionByName(reverted.filter("row IS NOT NULL").select("row.*"))
        )
        self._versions.upsert(
            versions.filter(in_batch).withColumn("withdrawn", F.lit(True))
        )
        report = outcomes.join(self._calls.read(), "call_id", "left")
        return report.select("action", "source_seq", *CALL_COLUMNS)
