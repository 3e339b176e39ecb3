"""Shared helpers that bound block size and disk usage in the NN-descent and search loops."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialtone.session import temporary_folder
from dialtone.sources import files

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Target number of vector components per block, assuming no vector is requested twice.
_BLOCK_COMPONENTS = 1 << 26

# Per-vector overhead of ids and scores, measured in vector components.
_MIN_VECTOR_DIMENSIONS = 64


def block_count(spark: SparkSession, num_vectors: int, dimensions: int) -> int:
    """Return the number of blocks needed for ``num_vectors`` vectors, at least one per core."""
    num_components = num_vectors * max(dimensions, _MIN_VECTOR_DIMENSIONS)
    return max(
        spark.sparkContext.defaultParallelism, ceil(num_components / _BLOCK_COMPONENTS)
    )


def fetch_block_nodes(
    requests: DataFrame, node_ids: Column, lookup_df: DataFrame
) -> DataFrame:
    """Join each ``block`` to the rows of ``lookup_df`` for the nodes it requests.

    Requests are deduplicated per block, so even a node with a high in-degree is not a hot key.
    """
    requested_nodes = requests.select(
        "block", F.explode(node_ids).alias("node")
    ).distinct()
    return requested_nodes.join(lookup_df, "node")


def apply_per_block(
    requests: DataFrame,
    block_nodes: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup the requests and their fetched nodes by ``block``; apply ``func`` to each group."""
    # Both sides derive from the requests, so re-alias the columns to avoid self-join ambiguity.
    left, right = (
        df.toDF(*df.columns).groupBy("block") for df in (requests, block_nodes)
    )
    return left.cogroup(right).applyInArrow(
        lambda request_rows, node_rows: func(request_rows, node_rows), schema
    )


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a job's shuffle files as soon as it ends.

    This is safe because each iteration reads only materialized tables.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class IterationCheckpointer:
    """Checkpoints each iteration to the shared folder, then deletes the previous checkpoint."""

    def __init__(self):
        self._path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Invalidates the previous call's result."""
        spark = df.sparkSession
        previous_path, self._path = self._path, temporary_folder(spark, "step")
        df.write.mode("append").parquet(self._path)
        if previous_path:
            fs, resolved_path = files.resolve_path(spark, previous_path)
            fs.delete(resolved_path, True)
        return spark.read.schema(df.schema).parquet(self._path)
