"""Estimate agent connect rates, adjusted for customer reachability.

The connect probability is modelled as the overall rate plus an agent effect and a phone effect,
fitted by ridge regression. Given the agent effects, the optimal phone effects are shrunken means,
which reduces the problem to a linear system in the agent effects. It is solved by preconditioned
conjugate gradients, with two joins over the agent-phone pairs per iteration. Agent and phone data
stay distributed throughout; only a few scalar aggregates are collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dialtone.functions.calls import is_connected
from dialtone.operators.skew import Salting
from dialtone.session import materialize_table

_MAX_ITERATIONS = 500


def compute_adjusted_rates(
    calls: DataFrame, penalty: float = 10.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return each agent's call count, raw connect rate and adjusted connect rate.

    The adjusted rate is the overall rate plus the agent's effect. The solver converges once no
    agent effect needs a correction larger than ``tolerance``.
    """
    pair_stats = _AgentPhoneStats(calls, penalty)
    agents = materialize_table(
        pair_stats.agents_at_start().withColumn("direction", _residual_correction())
    )
    for _ in range(_MAX_ITERATIONS):
        agents, error = _update_effects(pair_stats.with_response(agents))
        if error <= tolerance**2 * penalty:
            return agents.select(
                "agent_id",
                "total_calls",
                (F.col("connected") / F.col("total_calls")).alias("raw_rate"),
                (pair_stats.overall_rate + F.col("effect")).alias("adjusted_rate"),
            )
    raise ArithmeticError(
        f"The agent effects did not settle in {_MAX_ITERATIONS} steps."
    )


def _residual_correction() -> Column:
    """Return the Jacobi update, which zeroes an agent's residual with all other agents fixed."""
    return F.col("residual") / F.col("stiffness")


def _update_effects(agents: DataFrame) -> tuple[DataFrame, float]:
    """Run one conjugate gradient step and return the updated agents and the remaining error."""
    direction = F.col("direction")
    residual = F.col("residual")
    response = F.col("response")
    observation = Observation()
    agents = materialize_table(
        agents.observe(
            observation,
            F.sum(residual * _residual_correction()).alias("error"),
            F.sum(response * direction).alias("curvature"),
            F.sum(response * _residual_correction()).alias("overlap"),
            F.sum(response * response / F.col("stiffness")).alias("response_size"),
        )
    )
    metrics = observation.get
    if not (error := metrics["error"]):
        return agents, 0.0
    step_size = error / metrics["curvature"]
    next_error = max(
        error
        - 2 * step_size * metrics["overlap"]
        + step_size**2 * metrics["response_size"],
        0.0,
    )
    updated = agents.withColumns(
        {
            "effect": F.col("effect") + step_size * direction,
            "residual": residual - step_size * response,
        }
    )
    return (
        updated.withColumn(
            "direction", _residual_correction() + next_error / error * direction
        ),
        next_error,
    )


class _AgentPhoneStats:
    """Total and connected call counts per agent-phone pair, and the aggregates the solver needs."""

    def __init__(self, calls: DataFrame, penalty: float) -> None:
        self._penalty = penalty
        self._rows = materialize_table(
            calls.groupBy("agent_id", "customer_phone").agg(
                F.count("*").alias("calls"),
                F.count_if(is_connected()).alias("connected"),
            )
        )
        pair_count, rate = self._rows.agg(
            F.count("*"), F.sum("connected") / F.sum("calls")
        ).first()
        self.overall_rate = rate or 0.0
        self._by_agent = Salting.measure(
            self._rows, ["agent_id"], ["customer_phone"], pair_count
        )
        self._by_phone = Salting.measure(
            self._rows, ["customer_phone"], ["agent_id"], pair_count
        )

    def agents_at_start(self) -> DataFrame:
        """Return the initial solver state, with every agent effect set to zero.

        ``residual`` is the number of connects the model does not yet explain. ``stiffness`` is the
        diagonal of the system matrix: the connects explained per unit of the agent's own effect.
        """
        calls = F.col("calls")
        excess_connects = F.col("connected") - self.overall_rate * calls
        return (
            self._with_phone_effect(self._rows, excess_connects)
            .groupBy("agent_id")
            .agg(
                F.sum(calls).alias("total_calls"),
                F.sum("connected").alias("connected"),
                F.sum(excess_connects - calls * F.col("phone_effect")).alias(
                    "residual"
                ),
                (F.sum(calls * (1 - calls / F.col("evidence"))) + self._penalty).alias(
                    "stiffness"
                ),
                F.lit(0.0).alias("effect"),
            )
        )

    def with_response(self, agents: DataFrame) -> DataFrame:
        """Add ``response``, the product of the system matrix and ``direction``.

        This is the decrease in each residual per unit step, with the phone effects refitted.
        """
        calls = F.col("calls")
        direction = F.col("direction")
        pairs = self._by_agent.join(
            self._rows, agents.select("agent_id", "direction"), "inner"
        )
        absorbed = (
            self._with_phone_effect(pairs, calls * direction)
            .groupBy("agent_id")
            .agg(F.sum(calls * F.col("phone_effect")).alias("absorbed"))
        )
        response = (F.col("total_calls") + self._penalty) * direction - F.col(
            "absorbed"
        )
        return (
            agents.join(absorbed, "agent_id")
            .withColumn("response", response)
            .drop("absorbed")
        )

    def _with_phone_effect(self, pairs: DataFrame, value: Column) -> DataFrame:
        """Join each agent-phone pair to its phone's shrunken per-call mean of ``value``."""
        penalized_count = F.sum("calls") + self._penalty
        phone_effects = pairs.groupBy("customer_phone").agg(
            penalized_count.alias("evidence"),
            (F.sum(value) / penalized_count).alias("phone_effect"),
        )
        return self._by_phone.join(self._rows, phone_effects, "inner")
