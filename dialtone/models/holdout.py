"""Time-based train/test splits, for evaluating models on held-out days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_latest_days(df: DataFrame, days: int) -> Column:
    """Return a predicate for the ``days`` calendar days ending on the latest ``call_date``.

    The date is computed eagerly, so the predicate uses a literal and can be pushed down to Parquet.
    """
    max_date = df.agg(F.max("call_date")).first()[0]
    return F.col("call_date") > F.date_sub(F.lit(max_date).cast("date"), days)
