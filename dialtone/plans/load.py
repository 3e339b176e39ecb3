"""Stage 3: upsert clean records and run logs into the warehouse. The load is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.loading.conform import audit_rows, call_rows
from dialtone.schema import CLEAN_CALL
from dialtone.session import run_concurrently
from dialtone.sources import files
from dialtone.sources.records import read_raw_records, read_typed_records
from dialtone.sources.warehouse import Warehouse
from dialtone.validation.run_logs import latest_per_run, parse_run_logs


def _read_clean_records(spark: SparkSession, source: str) -> DataFrame:
    return read_typed_records(
        spark, files.require_exists(spark, source, "clean records"), CLEAN_CALL
    )


def _read_audit_rows(spark: SparkSession, source: str) -> DataFrame:
    raw_df = read_raw_records(spark, files.require_exists(spark, source, "run logs"))
    return audit_rows(latest_per_run(parse_run_logs(raw_df)))


def load_clean_records(source: str, warehouse: Warehouse) -> None:
    """Upsert the clean records at ``source`` into the calls table, creating it if absent.

    The last record for each ID replaces the entire stored row, even if its start time is earlier.
    """
    warehouse.calls.upsert(call_rows(_read_clean_records(warehouse.spark, source)))


def load_logs(source: str, warehouse: Warehouse) -> None:
    """Upsert the JSON run logs at ``source`` into the audit table, creating it if absent."""
    warehouse.ingestion_log.upsert(_read_audit_rows(warehouse.spark, source))


def run_load(records_source: str, logs_source: str, warehouse: Warehouse) -> DataFrame:
    """Load the calls and audit tables. If either input is invalid, neither table is modified.

    Returns one row with the number of records submitted and each table's row count after the load.
    """
    spark = warehouse.spark
    records = _read_clean_records(spark, records_source)
    logs = _read_audit_rows(spark, logs_source)
    for upsert in run_concurrently(
        spark,
        lambda: warehouse.calls.prepare_upsert(call_rows(records)),
        lambda: warehouse.ingestion_log.prepare_upsert(logs),
    ):
        upsert.commit()
    dfs_to_count = {
        "records_submitted": records,
        "calls_rows": warehouse.calls.read(),
        "log_rows": warehouse.ingestion_log.read(),
    }
    row_counts = [
        df.agg(F.count("*")).scalar().alias(name) for name, df in dfs_to_count.items()
    ]
    return spark.range(0, 1, numPartitions=1).select(*row_counts)
