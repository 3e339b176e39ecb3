"""Base class and helpers for streaming jobs: output paths, checkpointing and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtone.session import STATE_STORE_DEFAULTS, apply_defaults
from dialtone.sources import files


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and output under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        With a ``trigger_interval`` such as ``"1 minute"``, the job runs until stopped. Otherwise,
        it processes the available data and exits. The state store is RocksDB unless the session
        configures another provider.
        """
        apply_defaults(stream.sparkSession, STATE_STORE_DEFAULTS)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.updates(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.path("_progress"))
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def path(self, *parts: str) -> str:
        """Return a path inside the job's folder."""
        return files.join_path(self.folder, *parts)

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the updates to write in each micro-batch."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of updates. The same batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""


def union_with_key_states(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Union ``rows`` and the updates of a streaming aggregation into one stream.

    A streaming aggregation cannot be joined back to its source. With a union, each micro-batch
    contains its rows and the cumulative state of only the keys it updated, with no history scan.
    """
    return rows.select(F.struct("*").alias("row")).unionByName(
        states.select(F.struct("*").alias("state")), allowMissingColumns=True
    )


def split_key_states(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from :func:`union_with_key_states` into rows and per-key states."""
    rows, states = (
        batch.filter(F.col(c).isNotNull()).select(f"{c}.*") for c in ("row", "state")
    )
    return rows, states
