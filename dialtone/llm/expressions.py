"""Array expressions that scale near-linearly with text length."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once. Spark doesn't reuse subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's prefix scan (e.g. running sum or max), doubling the stride each pass."""
    passes = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    return F.aggregate(passes, values, scan_step)


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that adds one node to the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
