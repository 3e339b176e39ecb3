"""An absorbing Markov chain for the probability that a disposition leads to a promise to pay."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dialtone.analytics.customers import group_calls_by_customer
from dialtone.operators.ordered import closest
from dialtone.session import materialize

_SUCCESS, _FAILURE = "PTP", "DNC"

# Validation allows seven codes. A far higher cardinality indicates invalid data and is rejected.
_MAX_CODES = 1000


def compute_promise_probabilities(calls: DataFrame) -> DataFrame:
    """Return each code's call count and probability of reaching PTP before DNC or the sequence ends.

    Transitions between disposition codes are counted over every customer's sequence of calls.
    """
    transitions = materialize(
        group_calls_by_customer(calls)
        .after(next_code=closest(F.col("disposition_code")))
        .rows.groupBy("disposition_code", "next_code")
        .count()
    )
    code_counts = transitions.groupBy("disposition_code").agg(
        F.sum("count").alias("calls")
    )
    if code_counts.count() > _MAX_CODES:
        raise ValueError(
            f"Over {_MAX_CODES} disposition codes: validate the calls first."
        )
    probabilities = _solve_absorption_probabilities(transitions.collect())
    probability_map = F.create_map(
        *[F.lit(item) for entry in probabilities.items() for item in entry]
    )
    return code_counts.withColumn(
        "reach_ptp", probability_map[F.col("disposition_code")]
    )


def _solve_absorption_probabilities(transitions: list[Row]) -> dict[str, float]:
    """Solve ``p = transition_matrix @ p`` exactly. Every sequence ends, so the solution is unique."""
    codes = sorted({row.disposition_code for row in transitions} | {_SUCCESS, _FAILURE})
    index = {code: i for i, code in enumerate(codes)}
    coefficients = np.zeros((len(codes), len(codes)))
    for code, next_code, count in transitions:
        coefficients[index[code], index[code]] += count
        if next_code is not None:
            coefficients[index[code], index[next_code]] -= count
    identity = np.eye(len(codes))
    for absorbing_code in (_SUCCESS, _FAILURE):
        coefficients[index[absorbing_code]] = identity[index[absorbing_code]]
    probabilities = np.linalg.solve(coefficients, identity[index[_SUCCESS]]).clip(0, 1)
    return {**dict(zip(codes, probabilities.tolist())), _SUCCESS: 1.0, _FAILURE: 0.0}
