"""Readers for the corpus tables in a dataset folder, each stored as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from dialtone.sources import files
from dialtone.sources.dataset import table_path

# Spark's minimum split size when dividing a file scan across cores.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(
        files.require_exists(spark, table_path(data_dir, name), f"{name} table")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the files are too small to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    size_bytes = files.size_in_bytes(spark, table_path(data_dir, "documents"))
    return (
        docs.repartition(cores, "doc_id")
        if size_bytes < cores * _MIN_SPLIT_BYTES
        else docs
    )
