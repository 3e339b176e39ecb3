"""Top rows per group, with map-side reduction to shrink hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.operators.columns import named

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], sort_key: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the full row with the greatest ``sort_key`` per key, plus the named aggregates."""
    non_key_cols = F.struct(*[named(name) for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(non_key_cols, sort_key).alias("_best"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .select(*keys, "_best.*", *aggregates)
    )


def invert_order(column: Column | str) -> Column:
    """Return a sort key that reverses integer order. Unlike negation, it cannot overflow."""
    return F.bitwise_not(column)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark also applies a small enough limit map-side, so a group shuffles at most ``n`` rows per
    task. Larger limits would lose that guarantee and raise ``ValueError``.
    """
    threshold = int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING))
    if n > threshold:
        raise ValueError(
            f"Cannot keep {n} rows per group: {_GROUP_LIMIT_SETTING} is {threshold}."
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
