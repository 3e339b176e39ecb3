"""Queries that run the batch jobs on a dataset. Each takes a session and the dataset directory.

Each job writes to a new directory in the shared scratch space, and its output is read back as the
result. The dataset itself is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from dialtone.functions.lists import format_counts, format_reasons
from dialtone.plans.clean import run_clean
from dialtone.plans.full_run import run_all
from dialtone.plans.generate import write_feed
from dialtone.plans.ingest import run_ingest
from dialtone.plans.load import load_clean_records, load_logs, run_load
from dialtone.plans.repair import run_recovery, run_repair
from dialtone.plans.report import run_export, run_reports
from dialtone.reports.business import REPORTS
from dialtone.reports.export import unpivot_reports
from dialtone.schema import CLEAN_CALL, table_schema
from dialtone.session import scratch_folder
from dialtone.sources import files
from dialtone.sources.csv_files import read_csv_records
from dialtone.sources.dataset import read_call_logs, read_calls, table_path
from dialtone.sources.warehouse import Warehouse
from dialtone.synthetic.calls import to_raw_calls
from dialtone.validation.verdicts import check_records, validate


def make_dirty_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored calls to a raw feed with reproducible errors, for testing ingest."""
    calls = to_raw_calls(read_calls(spark, data_dir))
    return write_feed(calls, scratch_folder(spark, "feed")).records


def ingest_call_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and return each record's validation status and all of its errors."""
    source = table_path(data_dir, "call_logs")
    return run_ingest(spark, source, scratch_folder(spark, "ingest")).read_verdicts()


def replay_repaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair minor errors and report whether each invalid record was recovered."""
    source = table_path(data_dir, "call_logs")
    return run_repair(spark, source, scratch_folder(spark, "repair")).report


def load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean records into a copy of the calls table and return the updated copy."""
    warehouse = Warehouse(spark, data_dir).scratch_copy("calls")
    load_clean_records(table_path(data_dir, "clean_records"), warehouse)
    return warehouse.calls.read()


def load_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run logs into a copy of the audit table and return the updated copy."""
    warehouse = Warehouse(spark, data_dir).scratch_copy("ingestion_log")
    load_logs(table_path(data_dir, "run_logs"), warehouse)
    return warehouse.ingestion_log.read()


def reload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load twice and return the row counts after each, to check idempotency."""
    warehouse = Warehouse(spark, data_dir).scratch_copy("calls", "ingestion_log")
    sources = table_path(data_dir, "clean_records"), table_path(data_dir, "run_logs")
    first_load, second_load = [
        run_load(*sources, warehouse).select(F.lit(load_no).alias("load_no"), "*")
        for load_no in (1, 2)
    ]
    return first_load.union(second_load)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six standard reports as CSV and return them unpivoted, one row per cell."""
    return unpivot_reports(
        run_reports(Warehouse(spark, data_dir), scratch_folder(spark, "reports"))
    )


def publish_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six standard reports as plain CSV files and return their records as raw text."""
    folder = scratch_folder(spark, "reports")
    run_reports(Warehouse(spark, data_dir), folder)
    return read_csv_records(
        spark, [files.join_path(folder, f"{name}.csv") for name in REPORTS]
    )


def export_calls_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the calls table as CSV and return daily control totals computed from the files."""
    return run_export(Warehouse(spark, data_dir), scratch_folder(spark, "export"))


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline against copies of the stored tables and return the updated calls."""
    warehouse = Warehouse(spark, data_dir).scratch_copy("calls", "ingestion_log")
    run_all(table_path(data_dir, "call_logs"), warehouse, scratch_folder(spark, "run"))
    return warehouse.calls.read()


def raw_logs_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild tables and reports from the raw records alone and return the unpivoted reports."""
    folder = scratch_folder(spark, "run")
    reports = run_all(
        table_path(data_dir, "call_logs"), Warehouse(spark, folder), folder
    )
    return unpivot_reports(reports)
