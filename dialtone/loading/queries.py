"""Queries on the effects of loading clean records. Each takes a session and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.loading.changes import DailySummary, build_change_log, compare_summaries
from dialtone.loading.drift import compute_value_drift
from dialtone.loading.journal import LoadJournal
from dialtone.sources.dataset import read_calls, read_table
from dialtone.sources.warehouse import Warehouse


def load_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each clean record's effect on the calls table as insert, update or unchanged."""
    return build_change_log(
        read_calls(spark, data_dir), read_table(spark, data_dir, "clean_records")
    )


def refresh_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily summary before and after a load that inserts, updates or regroups calls."""
    warehouse = Warehouse(spark, data_dir).scratch_copy("calls")
    summary = DailySummary(spark, warehouse.folder("daily_summary"), warehouse.calls)
    before = summary.read()
    summary.load(read_table(spark, data_dir, "clean_records"))
    return compare_summaries(before, summary.read())


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each nightly batch's distribution drift from the stored calls."""
    return compute_value_drift(
        read_calls(spark, data_dir), read_table(spark, data_dir, "clean_records")
    )


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, roll back the largest, and return the outcome for each of its calls."""
    records = read_table(spark, data_dir, "clean_records")
    journal = LoadJournal(Warehouse(spark, data_dir).scratch_copy("calls"))
    journal.load(records)
    batch_sizes = records.groupBy("load_date").agg(
        F.count_distinct("seq").alias("size")
    )
    largest_batch = batch_sizes.orderBy(F.desc("size"), "load_date").first()
    return journal.roll_back(largest_batch and largest_batch.load_date)
