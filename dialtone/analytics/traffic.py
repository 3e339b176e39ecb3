"""Call volume, concurrency and customer reach metrics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dialtone.functions.sketches import distinct_sketch
from dialtone.functions.times import floor_timestamp
from dialtone.session import materialize


def compute_volume_trend(calls: DataFrame) -> DataFrame:
    """Count calls per language for every date in the table's range, with weekly comparisons."""
    daily_counts = materialize(
        calls.groupBy("language", "call_date").agg(F.count("*").alias("calls"))
    )
    dates = daily_counts.agg(
        F.sequence(F.min("call_date"), F.max("call_date"))
    ).scalar()
    date_spine = daily_counts.select("language").distinct().withColumn("dates", dates)
    date_spine = date_spine.select("language", F.explode("dates").alias("call_date"))

    window = Window.partitionBy("language").orderBy("call_date")
    return (
        date_spine.join(daily_counts, ["language", "call_date"], "left")
        .fillna({"calls": 0})
        .withColumns(
            {
                "avg_7d": F.avg("calls").over(window.rowsBetween(-6, 0)),
                "change_vs_week_ago": F.col("calls") - F.lag("calls", 7).over(window),
                "running_calls": F.sum("calls").over(window),
            }
        )
    )


def compute_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Return each hour's peak number of concurrent calls and when it was first reached.

    Concurrency is a running sum of start and end events. It is computed within each minute, then
    across the minutes of each hour, so the global sort only sees one row per hour.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    events = F.array(
        F.struct(start.alias("period"), F.lit(1).alias("change")),
        F.struct(end.alias("period"), F.lit(-1).alias("change")),
    )
    deltas = (
        calls.filter(end > start)
        .select(F.inline(events))
        .groupBy("period")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .withColumn("peak", F.when(F.col("starts") > 0, F.col("change")))
        .withColumn("peak_at", F.col("period"))
    )
    hourly_stats = _merge_periods(_merge_periods(deltas, 1), 60)
    return (
        hourly_stats.withColumn("peak", _peak_with_carryover(Window.orderBy("period")))
        .filter(F.col("starts") > 0)
        .select("period", "starts", "peak", "peak_at")
        .toDF("hour_start", "calls_started", "peak_calls", "peak_at")
    )


def _merge_periods(periods: DataFrame, step_minutes: int) -> DataFrame:
    """Roll up periods into intervals of ``step_minutes``.

    Each ``peak`` is relative to the concurrency at the start of its period.
    """
    window = Window.partitionBy("longer").orderBy("period")
    peak_sort_key = F.when(
        F.col("peak").isNotNull(), F.struct(-F.col("peak"), "period")
    )
    return (
        periods.withColumn("longer", floor_timestamp(F.col("period"), step_minutes))
        .withColumn("peak", _peak_with_carryover(window))
        .groupBy("longer")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            F.max("peak").alias("peak"),
            F.min_by("peak_at", peak_sort_key).alias("peak_at"),
        )
        .withColumnRenamed("longer", "period")
    )


def _peak_with_carryover(window: WindowSpec) -> Column:
    return F.sum("change").over(window) - F.col("change") + F.col("peak")


def estimate_customer_reach(
    calls: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct phones per date and language over trailing windows of calendar days.

    Daily HyperLogLog sketches are built once and merged for each window, so no call is read twice.
    """
    daily_sketches = calls.groupBy("call_date", "language").agg(
        F.count("*").alias("calls"), distinct_sketch("customer_phone").alias("phones")
    )
    window = Window.partitionBy("language").orderBy(F.unix_date("call_date"))
    estimates = {
        f"phones_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("phones").over(window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return daily_sketches.withColumns(estimates).drop("phones")


def find_heavily_dialled_phones(
    calls: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return phones with at least ``1 / inverse_support`` of all calls, with exact call counts.

    To avoid shuffling every phone number, a first pass counts hash buckets. A heavy hitter's bucket
    must also meet the threshold, and at most ``inverse_support`` buckets can. The second pass
    counts only the phones in those buckets.
    """
    bucket = F.shiftright(
        F.xxhash64("customer_phone"), 64 - inverse_support.bit_length() - 4
    )
    phones = calls.select("customer_phone", bucket.alias("bucket"))
    meets_threshold = F.col("count") * inverse_support >= calls.count()
    candidate_buckets = phones.groupBy("bucket").count().filter(meets_threshold)
    return (
        phones.join(F.broadcast(candidate_buckets), "bucket", "left_semi")
        .groupBy("customer_phone")
        .count()
        .filter(meets_threshold)
        .withColumnRenamed("count", "approx_calls")
    )
