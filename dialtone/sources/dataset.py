"""Read a dataset: a folder that stores each stage's input as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from dialtone import schema
from dialtone.sources import files
from dialtone.sources.warehouse import Warehouse

TABLE_SCHEMAS = {
    "call_logs": schema.CALL_LOGS,
    "valid_records": schema.VALID_RECORDS,
    "clean_records": schema.CLEAN_RECORDS,
    "run_logs": schema.RUN_LOGS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the dataset."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the dataset with its declared schema."""
    path = files.require_exists(spark, table_path(data_dir, name), f"{name} table")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's calls table. ``data_dir`` may also be a warehouse root."""
    return Warehouse(spark, data_dir).calls.read()


def read_valid_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``seq`` and the ten call fields from the dataset's valid records."""
    return read_table(spark, data_dir, "valid_records").select(
        "seq", *schema.CALL_FIELDS
    )


def read_call_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's raw records, partitioned for parallel parsing."""
    return spread(read_table(spark, data_dir, "call_logs"))


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan of raw records across all cores if most would otherwise be idle.

    Parsing a record costs far more than shuffling it. A large input already has enough splits and
    is returned unchanged.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, "seq")
        if scan.rdd.getNumPartitions() * 2 < parallelism
        else scan
    )
