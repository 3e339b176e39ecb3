"""Row-level change log and incrementally maintained daily summary for the calls table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from dialtone.functions.calls import is_connected
from dialtone.functions.lists import join_matching_names
from dialtone.loading.conform import call_rows, conform_calls
from dialtone.operators.ordered import closest, ordered_groups
from dialtone.schema import CALL_COLUMNS, table_schema
from dialtone.sources.keyed_table import KeyedTable

_SUMMARY_KEYS = ("call_date", "language")
_DAILY_SUMMARY_SCHEMA = table_schema(
    call_date=DateType(),
    language=StringType(),
    calls=LongType(),
    connected=LongType(),
    calls_version=LongType(),
)


def build_change_log(stored_calls: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each incoming row as insert, update or unchanged, and list its changed columns.

    Each row is compared with the previous incoming row for its id, falling back to the stored row.
    """
    value_columns = [name for name in CALL_COLUMNS if name != "call_id"]
    incoming = conform_calls(records, keep=["seq"]).distinct()
    replaced = stored_calls.join(
        records.select("call_id").distinct(), "call_id", "left_semi"
    )

    def pack_values(df: DataFrame) -> DataFrame:
        return df.select("call_id", "seq", F.struct(*value_columns).alias("row"))

    # A stored row has a null seq, so it sorts before every incoming version.
    versions = pack_values(incoming.unionByName(replaced, allowMissingColumns=True))
    previous = F.col("previous")
    changed_columns = join_matching_names(
        {n: ~F.col("row")[n].eqNullSafe(previous[n]) for n in value_columns}
    )
    return (
        ordered_groups(versions, ["call_id"], ["seq"], shaped_like=records)
        .before(previous=closest(F.col("row")))
        .after(next_seq=closest(F.col("seq")))
        .rows.filter(F.col("seq").isNotNull())
        .select(
            "seq",
            "call_id",
            F.when(previous.isNull(), "insert")
            .when(changed_columns == "", "unchanged")
            .otherwise("update")
            .alias("action"),
            F.when(previous.isNull(), "")
            .otherwise(changed_columns)
            .alias("changed_columns"),
            previous["call_date"].alias("previous_call_date"),
            F.col("next_seq").isNull().alias("is_final"),
        )
    )


class DailySummary:
    """Total and connected call counts per date and language, stored at ``path`` and maintained
    incrementally from a calls table.

    Each row records the calls table version it reflects. If the versions diverge, after a crash
    between the two writes or a load that bypassed the summary, the summary is fully recomputed.
    """

    def __init__(self, spark: SparkSession, path: str, calls: KeyedTable) -> None:
        self._calls = calls
        self._table = KeyedTable(
            spark, path, _DAILY_SUMMARY_SCHEMA, _SUMMARY_KEYS
        ).create()

    def read(self) -> DataFrame:
        """Return the current summary, recomputing it first if it is stale."""
        version = self._calls.version().number
        if self._table.read().filter(F.col("calls_version") == version).isEmpty():
            self._store(_signed_counts(self._calls.read(), +1))
        return self._table.read().drop("calls_version")

    def load(self, records: DataFrame) -> None:
        """Upsert clean records into the calls table and apply the count deltas to the summary."""
        summary = self.read()
        stored_calls = self._calls.read()
        upserted = self._calls.upsert(call_rows(records))
        replaced = stored_calls.join(upserted, "call_id", "left_semi")
        self._store(
            summary.union(_signed_counts(replaced, -1)).union(
                _signed_counts(upserted, +1)
            )
        )

    def _store(self, counts: DataFrame) -> None:
        self._table.rewrite(
            counts.groupBy(*_SUMMARY_KEYS)
            .agg(F.sum("calls").alias("calls"), F.sum("connected").alias("connected"))
            .filter(F.col("calls") > 0)
            .withColumn("calls_version", F.lit(self._calls.version().number))
        )


def _signed_counts(calls: DataFrame, sign: int) -> DataFrame:
    connected = F.when(is_connected(), sign).otherwise(0)
    return calls.select(
        *_SUMMARY_KEYS, F.lit(sign).alias("calls"), connected.alias("connected")
    )


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return two snapshots of the daily summary side by side, filling missing counts with 0."""
    combined = before.toDF(
        *_SUMMARY_KEYS, "calls_before", "connected_before"
    ).unionByName(
        after.toDF(*_SUMMARY_KEYS, "calls_after", "connected_after"),
        allowMissingColumns=True,
    )
    counts = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in _SUMMARY_KEYS
    ]
    return combined.groupBy(*_SUMMARY_KEYS).agg(*counts)
