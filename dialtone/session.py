"""Session defaults, shared scratch space and concurrent Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dialtone.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoints once the DataFrames that reference them are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches reuse plans; the default cache size evicts their compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster and spark-submit settings take precedence over these defaults.
_SQL_DEFAULTS = {
    # Let AQE coalesce the partitions of cached results, so fewer files are written.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Streaming state holds every call ID and is too large for the JVM heap, so use RocksDB.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "dialtone",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with this library's defaults. The jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _SQL_DEFAULTS | STATE_STORE_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` for config keys that are not already set on the session."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    In local mode, this falls back to a temporary directory. On a cluster, that would scatter files
    across the nodes' local disks, so a missing setting raises an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="dialtone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory for intermediate data, deleted on application exit."""
    path = files.make_folder(spark, scratch_folder(spark, prefix))
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but writes Parquet. Use for results that are wide or joined again.

    A checkpoint inherits Spark's size estimate, which multiplies with every join in a loop. Parquet
    gives the optimizer an accurate size for choosing join strategies and supports column pruning.
    """
    path = temporary_folder(rows.sparkSession, "step")
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within a ``with`` block. Lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All jobs finish before the first failure is raised, so none keeps writing in the background.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
