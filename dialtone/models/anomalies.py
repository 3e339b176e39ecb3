"""Anomaly detection on daily agent metrics, to flag agent-days for audit.

A day is anomalous only if it deviates, in the same direction, from both the agent's other days and
the other agents on that date. The first baseline rules out an agent's consistent behaviour, and the
second rules out an outage that affects everyone.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.calls import (
    is_connected,
    is_promise_to_pay,
    reported_promise_amount,
)
from dialtone.operators.ranking import max_row_per_key
from dialtone.session import materialize

_SUM_COLUMNS = ("count", "total", "squares")

# Z-score bounds: one often reached by chance, and one never reached by chance at any data volume.
_INLIER_SCORE = 2.5
_EXTREME_SCORE = 10.0


def _rate_metrics() -> dict[str, Column]:
    return {
        "connect_rate": is_connected(),
        "drop_rate": F.col("call_outcome") == "dropped",
        "promise_rate": is_promise_to_pay(),
    }


def _magnitude_metrics() -> dict[str, Column]:
    """Return positive, long-tailed metrics, compared in log space and reported as geometric means."""
    return {
        "talk_seconds": F.when(is_connected(), F.col("call_duration_seconds")),
        "promised_amount": F.when(
            reported_promise_amount() < float("inf"), reported_promise_amount()
        ),
    }


def score_agent_days(calls: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return one row per agent and date, describing its most anomalous metric.

    ``observed``, ``own_usual`` and ``peer_usual`` hold the day's value and its two baselines, and
    ``score`` is the smaller of the two absolute z-scores. Among many days some score high by
    chance, so ``is_unusual`` uses a threshold that limits the expected share of false positives
    among the flagged days to ``false_discovery_rate``.
    """
    daily = materialize(_daily_sums(calls)).withColumns(
        {"own_z": F.lit(0.0), "peer_z": F.lit(0.0)}
    )
    # A single outlier can shift its baselines enough to make normal days look anomalous. The second
    # pass down-weights the outliers found in the first.
    compared = _compare_to_baselines(materialize(_compare_to_baselines(daily))).select(
        "agent_id",
        "call_date",
        "calls",
        "measure",
        _baseline_mean("").alias("observed"),
        _baseline_mean("own_").alias("own_usual"),
        _baseline_mean("peer_").alias("peer_usual"),
        "own_z",
        "peer_z",
    )
    same_sign = F.col("own_z") * F.col("peer_z") > 0
    score = F.when(same_sign, F.least(F.abs("own_z"), F.abs("peer_z"))).otherwise(0.0)
    scored = compared.withColumn("score", score)
    sort_key = F.struct("score", "measure")
    top_metrics = materialize(
        max_row_per_key(
            scored, ["agent_id", "call_date"], sort_key, comparisons=F.count(same_sign)
        )
    )
    is_unusual = F.col("score") >= _find_fdr_threshold(
        top_metrics, false_discovery_rate
    )
    return top_metrics.drop("comparisons").withColumn("is_unusual", is_unusual)


def _compare_to_baselines(daily: DataFrame) -> DataFrame:
    """Compute both leave-one-out baselines and update ``own_z`` and ``peer_z``."""

    def weighted(baseline: str, name: str) -> Column:
        return (
            F.col(name)
            / F.greatest(F.abs(f"{baseline}_z") / _INLIER_SCORE, F.lit(1.0)) ** 2
        )

    # Each agent's window and the broadcast totals stay small: one row per date and metric.
    window = Window.partitionBy("agent_id", "measure")
    own_sums = {
        f"own_{s}": F.sum(weighted("own", s)).over(window) - weighted("own", s)
        for s in _SUM_COLUMNS
    }
    date_totals = daily.groupBy("call_date", "measure").agg(
        *[F.sum(weighted("peer", name)).alias(f"date_{name}") for name in _SUM_COLUMNS]
    )
    return (
        daily.withColumns(own_sums)
        .join(F.broadcast(date_totals), ["call_date", "measure"])
        .withColumns(
            {
                f"peer_{s}": F.col(f"date_{s}") - weighted("peer", s)
                for s in _SUM_COLUMNS
            }
        )
        .drop(*[f"date_{name}" for name in _SUM_COLUMNS])
        .withColumns({"own_z": _z_score("own_"), "peer_z": _z_score("peer_")})
    )


def _find_fdr_threshold(scored: DataFrame, false_discovery_rate: float) -> float:
    """Find the Benjamini-Hochberg threshold, using a score histogram to avoid a global sort."""
    score_bin = F.floor(F.least("score", F.lit(_EXTREME_SCORE)) * 100) / 100
    histogram = (
        scored.groupBy(score_bin).agg(F.count("*"), F.sum("comparisons")).collect()
    )
    num_comparisons = sum(count for _, _, count in histogram)
    threshold, num_flagged = math.inf, 0
    for score, num_days, _ in sorted(histogram, reverse=True):
        num_flagged += num_days
        if (
            num_comparisons * math.erfc(score / math.sqrt(2))
            <= false_discovery_rate * num_flagged
        ):
            threshold = score
    return threshold


def _daily_sums(calls: DataFrame) -> DataFrame:
    metrics = {name: rate.cast("double") for name, rate in _rate_metrics().items()}
    metrics |= {
        name: F.log(magnitude) for name, magnitude in _magnitude_metrics().items()
    }
    sums = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("count"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
        )
        for name, value in metrics.items()
    ]
    return (
        calls.groupBy("agent_id", "call_date")
        .agg(F.count("*").alias("calls"), F.array(*sums).alias("sums"))
        .select("agent_id", "call_date", "calls", F.inline("sums"))
        .filter(F.col("count") > 0)
    )


def _baseline_mean(prefix: str) -> Column:
    mean = F.try_divide(f"{prefix}total", f"{prefix}count")
    return F.when(F.col("measure").isin(*_rate_metrics()), mean).otherwise(F.exp(mean))


def _z_score(prefix: str, min_baseline_count: int = 20) -> Column:
    """Return the day's z-score against a baseline, or null if the baseline has too few samples."""
    count, total = F.col("count"), F.col("total")
    baseline_count, baseline_total, baseline_squares = [
        F.col(f"{prefix}{name}") for name in _SUM_COLUMNS
    ]
    mean = baseline_total / baseline_count
    variance = (baseline_squares - baseline_total * mean) / (baseline_count - 1)
    magnitude_z = (total - count * mean) / F.sqrt(
        count * F.greatest(variance, F.lit(0.01))
    )

    # For rates, the binomial deviance residual remains reliable on days with only a few calls.
    expected = count * (baseline_total + 0.5) / (baseline_count + 1)
    deviance = 2 * (
        _deviance_term(total, expected)
        + _deviance_term(count - total, count - expected)
    )
    rate_z = F.signum(total - expected) * F.sqrt(F.greatest(deviance, F.lit(0.0)))

    raw_z = F.when(F.col("measure").isin(*_rate_metrics()), rate_z).otherwise(
        magnitude_z
    )
    return F.when(
        baseline_count >= min_baseline_count, raw_z / F.sqrt(1 + count / baseline_count)
    )


def _deviance_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
