"""Incrementally updated streaming reports. Each micro-batch writes only the rows it changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialtone.cleaning.enrich import with_calendar, with_ist_times
from dialtone.functions.calls import is_callback, is_connected, percent, rate_pct
from dialtone.functions.times import floor_timestamp, minutes
from dialtone.operators.ranking import max_row_per_key, invert_order
from dialtone.operators.skew import salted_join
from dialtone.session import cached
from dialtone.sources.keyed_table import SMALL_CHANGES_BYTES, KeyedTable
from dialtone.streaming.job import StreamingJob, split_key_states, union_with_key_states
from dialtone.validation.rules import has_rule_violations
from dialtone.validation.verdicts import check_records


class LiveReport(StreamingJob):
    """A job that upserts its output into a keyed table, defined by the three class attributes."""

    columns: str
    key: tuple[str, ...]
    deleted_when = "false"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = self._open_table(
            "report", self.columns, self.key, self.deleted_when
        )

    def _open_table(
        self,
        name: str,
        schema_ddl: str,
        key_columns: tuple[str, ...],
        deleted_when: str,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path(name),
            StructType.fromDDL(schema_ddl),
            key_columns,
            deleted_when=deleted_when,
            pending_bytes=SMALL_CHANGES_BYTES,
        ).create()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def result(self) -> DataFrame:
        return self.table.read()


class FaultMonitor(LiveReport):
    """Percentage of invalid raw records per one-hour arrival window, sliding every 15 minutes."""

    columns = """
        window_start timestamp_ntz, records long, faulty long, unreadable long, faulty_pct double
    """
    key = ("window_start",)

    def updates(self, stream: DataFrame) -> DataFrame:
        return (
            check_records(stream)
            .groupBy(
                F.window("received_at", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                F.count("*").alias("records"),
                F.count_if(has_rule_violations()).alias("faulty"),
                F.count_if(~F.col("is_object")).alias("unreadable"),
            )
            .withColumn("faulty_pct", percent("faulty", "records"))
        )


class HourlyRates(LiveReport):
    """Connect and callback rates per IST hour and language, from raw records in any order.

    Calls are deduplicated by ``call_id``, keeping the valid record with the lowest ``seq`` in the
    first micro-batch that contains one.
    """

    columns = """
        call_date date, call_hour int, language string,
        total_calls long, connected_calls long, callback_calls long,
        connect_rate_pct double, callback_rate_pct double, last_batch long
    """
    key = ("call_date", "call_hour", "language")

    def updates(self, stream: DataFrame) -> DataFrame:
        calls = with_calendar(
            with_ist_times(check_records(stream).filter(~has_rule_violations()))
        )
        calls = calls.select("call_id", "seq", *self.key, "call_outcome")
        cumulative_counts = calls.groupBy("call_id").agg(
            F.count("*").alias("all_copies")
        )
        return union_with_key_states(calls, cumulative_counts)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            existing_rates = self.table.read()
            if existing_rates.filter(F.col("last_batch") >= batch_id).isEmpty():
                calls, cumulative_counts = split_key_states(batch)
                deduplicated = max_row_per_key(
                    calls, ["call_id"], invert_order("seq"), copies=F.count("*")
                )
                # A call is new if its record count in this batch equals its cumulative count.
                new_calls = deduplicated.join(cumulative_counts, "call_id").filter(
                    "copies = all_copies"
                )
                self._count(new_calls, existing_rates, batch_id)

    def _count(
        self, new_calls: DataFrame, existing_rates: DataFrame, batch_id: int
    ) -> None:
        count_conditions = {
            "total_calls": F.lit(True),
            "connected_calls": is_connected(),
            "callback_calls": is_callback(),
        }
        increments = new_calls.select(
            *self.key,
            *[
                condition.cast("long").alias(name)
                for name, condition in count_conditions.items()
            ],
            F.lit(batch_id).alias("batch"),
        )
        sums = [F.sum(name).alias(name) for name in count_conditions]
        self.table.upsert(
            increments.unionByName(existing_rates, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(*sums, F.max("batch").alias("last_batch"))
            .filter(F.col("last_batch").isNotNull())
            .withColumn("connect_rate_pct", rate_pct("connected_calls", "total_calls"))
            .withColumn("callback_rate_pct", rate_pct("callback_calls", "total_calls"))
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("last_batch")


class AgentSessions(LiveReport):
    """Sessionizes each agent's calls, with a maximum gap of 30 minutes between start times.

    The state is one row per agent and 30-minute bucket, whose calls always share a session. Buckets
    are merged into sessions at read time, so a late-arriving call can merge two sessions, and even
    the dialler has only 48 rows per day to sort.
    """

    columns = """
        agent_id string, period timestamp_ntz, first_start timestamp_ntz, last_start timestamp_ntz,
        calls long, connected_calls long
    """
    key = ("agent_id", "period")
    pause_minutes = 30

    def updates(self, stream: DataFrame) -> DataFrame:
        period = floor_timestamp(F.col("start_time"), self.pause_minutes).alias(
            "period"
        )
        return stream.groupBy("agent_id", period).agg(
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.count("*").alias("calls"),
            F.count_if(is_connected()).alias("connected_calls"),
        )

    def result(self) -> DataFrame:
        agent_window = Window.partitionBy("agent_id").orderBy("period")
        gap = F.col("first_start") - F.lag("last_start").over(agent_window)
        return (
            self.table.read()
            .withColumn("after_pause", gap > minutes(self.pause_minutes))
            .withColumn("session", F.count_if("after_pause").over(agent_window))
            .groupBy("agent_id", "session")
            .agg(
                F.min("first_start").alias("session_start"),
                F.max("last_start").alias("last_start"),
                F.sum("calls").alias("calls"),
                F.sum("connected_calls").alias("connected_calls"),
            )
            .drop("session")
        )


class OpenCallbacks(LiveReport):
    """Tracks customers in a call stream who requested a callback and have not been reached since.

    The state is one timestamp per phone number: the start of its latest connected call. Open
    requests are stored in a separate table because their number per phone is unbounded.
    """

    columns = """
        customer_phone string, open_requests long, open_since timestamp_ntz,
        call_id string, agent_id string
    """
    key = ("customer_phone",)
    deleted_when = "open_requests = 0"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        request_ddl = """
            customer_phone string, start_time timestamp_ntz, call_id string, agent_id string,
            is_open boolean
        """
        self._requests = self._open_table(
            "requests", request_ddl, ("call_id",), "NOT is_open"
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        reached_at = F.max(F.when(is_connected(), F.col("start_time"))).alias(
            "reached_at"
        )
        return union_with_key_states(
            stream.filter(is_callback()).select(
                *self.key, "start_time", "call_id", "agent_id"
            ),
            stream.filter(is_callback() | is_connected())
            .groupBy(*self.key)
            .agg(reached_at),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_open = F.col("reached_at").isNull() | (
            F.col("reached_at") <= F.col("start_time")
        )
        oldest = F.min(
            F.struct(F.col("start_time").alias("open_since"), "call_id", "agent_id")
        )
        with cached(batch):
            new_requests, phone_states = split_key_states(batch)
            requests = self._requests.read().drop("is_open").unionByName(new_requests)
            statuses = salted_join(
                requests, phone_states, self.key, ["call_id"], "inner"
            )
            # Deduplicate, because a replayed batch may have already written its requests.
            statuses = self._requests.upsert(
                statuses.withColumn("is_open", is_open).distinct()
            )

            pending = statuses.filter("is_open").groupBy(*self.key)
            pending = pending.agg(
                F.count("*").alias("open_requests"), oldest.alias("oldest")
            )
            updates = phone_states.join(pending, list(self.key), "left").fillna(
                {"open_requests": 0}
            )
            self.table.upsert(updates.select(*self.key, "open_requests", "oldest.*"))
