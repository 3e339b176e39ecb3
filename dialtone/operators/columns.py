"""Helpers that control where Spark evaluates expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_columns_once(
    df: DataFrame, columns: Mapping[str, Column], allow_pruning: bool = False
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Spark pushes a filter below a projection by inlining the projected expressions, which repeats
    a JSON parse or a regular expression for every reference. Generator output cannot be inlined.
    Filters on the other columns are still pushed down to the scan.

    With ``allow_pruning``, unused columns are not evaluated at all: unpivoting a constant also
    blocks predicate pushdown, but permits column pruning. Avoid it with self-joins and self-unions,
    where the second reference would lose predicate pushdown and miss the cache.
    """
    new_cols = [column.alias(name) for name, column in columns.items()]
    if allow_pruning:
        id_cols = [*map(named, df.columns), *new_cols]
        return df.unpivot(id_cols, F.lit(0).alias("_"), "_name", "_zero").drop(
            "_name", "_zero"
        )
    return df.select("*", F.inline(F.array(F.struct(*new_cols))))
