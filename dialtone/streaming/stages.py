"""Streaming implementations of the ingest and load stages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.times import timestamp_ntz_literal
from dialtone.loading.conform import conform_calls
from dialtone.operators.skew import salted_join
from dialtone.session import cached, run_concurrently
from dialtone.sources import files
from dialtone.sources.warehouse import Warehouse
from dialtone.streaming.job import StreamingJob, split_key_states, union_with_key_states
from dialtone.validation.audit import tally
from dialtone.validation.outputs import IngestOutput
from dialtone.validation.rules import has_rule_violations
from dialtone.validation.verdicts import check_records, with_validation_result


class StreamingIngest(StreamingJob):
    """Validates raw records as a single unbounded run. Batches must arrive in ``seq`` order.

    Call IDs are deduplicated across all input files. Each micro-batch adds its own output part to
    the valid records, the quarantine and the logs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = IngestOutput(spark, folder)
        for path in self.output.paths:
            files.make_folder(spark, path)

    def updates(self, stream: DataFrame) -> DataFrame:
        checked = check_records(stream).select(
            "seq", "input_file", "call_id", "payload", "faults"
        )
        accepted_seq = F.min(F.when(~has_rule_violations(), F.col("seq"))).alias(
            "accepted_seq"
        )
        return union_with_key_states(
            checked, checked.groupBy("call_id").agg(accepted_seq)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        output = IngestOutput(self.spark, self.folder, batch_id)
        with cached(batch):
            checked = salted_join(*split_key_states(batch), ["call_id"], ["seq"])
            with cached(
                with_validation_result(checked, F.col("seq") > F.col("accepted_seq"))
            ) as results:
                run_log = tally(results, []).withColumn(
                    "run_timestamp", timestamp_ntz_literal(datetime.now())
                )
                run_concurrently(
                    self.spark,
                    lambda: output.write_valid(results),
                    lambda: output.write_quarantine(results),
                    lambda: output.write_logs(run_log),
                )

    def result(self) -> DataFrame:
        return self.output.read_verdicts()


class StreamingLoad(StreamingJob):
    """Upserts a stream of clean records into the warehouse at ``folder``.

    Keeps the record with the highest ``seq`` for each call, regardless of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._warehouse = Warehouse(spark, folder).create()

    def updates(self, stream: DataFrame) -> DataFrame:
        return conform_calls(stream, keep=["seq"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._warehouse.traced_calls.upsert_newer(batch, "seq")

    def result(self) -> DataFrame:
        return self._warehouse.calls.read()
