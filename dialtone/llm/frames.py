"""DataFrame helpers that avoid column name collisions and spread skewed keys across tasks.

All key comparisons are null-safe: rows with a null key form one group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.operators.skew import shuffle_partition_count


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in the struct ``row`` so helper columns cannot collide with them.

    Do not use ``explode`` or ``inline`` on packed rows: Spark 4.1 can lose struct fields when it
    prunes them across a generator.
    """
    helper_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *helper_cols)


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the packed columns and append ``result_cols``, replacing any of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*[F.col("row")[name].alias(name) for name in fields], *result_cols)


def text_or_empty(name: str = "text") -> Column:
    """Return the text column ``name``, with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def document_identity() -> Column:
    """Build a composite key that handles null or duplicate ids and sorts null ids last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: Column,
    **totals: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add per-``key`` aggregates to every row, like a window partitioned by ``key``.

    Each total is a pair of an aggregate function and the value to aggregate. The function must be
    able to merge its own partial results, like ``F.sum`` or ``F.min``. Groups are salted by
    ``salt_by``, so the final aggregation merges only one partial result per salt.
    """
    salted = _with_salted_key(df, key, salt_by)
    partial_aggs = salted.groupBy("_lane").agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in totals.items()]
    )
    window = Window.partitionBy("_lane.key")
    total_cols = [
        agg_func(name).over(window).alias(name)
        for name, (agg_func, _) in totals.items()
    ]
    return salted.join(partial_aggs.select("_lane", *total_cols), "_lane").drop("_lane")


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join ``lookup`` (one row per ``key``), replicating each row to its key's salts."""
    salted = _with_salted_key(df, key, salt_by)
    salted_keys = salted.select("_lane").distinct()
    replicated = salted_keys.join(
        lookup, F.col("_lane.key").eqNullSafe(F.col(key))
    ).drop(key)
    return salted.join(replicated, "_lane", "left").drop("_lane")


def _with_salted_key(df: DataFrame, key: str, salt_by: Column) -> DataFrame:
    salt = F.pmod(
        F.xxhash64(salt_by), F.lit(2 * shuffle_partition_count(df.sparkSession))
    )
    return df.withColumn("_lane", F.struct(F.col(key).alias("key"), salt.alias("salt")))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    *,
    key: Column,
    stretch: Column,
    order: Sequence[Column | str],
    amount: Column | None = None,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``amount`` (default 1) within each key.

    ``stretch`` splits a key's rows into range buckets, each handled by one task, and must be
    non-decreasing in ``order``. Tied rows are summed sequentially. ``df`` is scanned twice.
    ``per_key``, a table with one row per ``key``, is left-joined without another shuffle of ``df``.
    """
    amount = F.lit(1) if amount is None else amount
    bucketed = df.withColumns(
        {
            "_piece": F.struct(key.alias("key"), stretch.alias("stretch")),
            "_amount": amount.cast("long"),
        }
    )
    totals = bucketed.groupBy("_piece").agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        "_piece",
        _exclusive_prefix_sum("_piece.key", ["_piece.stretch"]).alias("_start"),
    )
    if per_key is not None:
        join_condition = F.col("_piece.key").eqNullSafe(F.col("key"))
        offsets = offsets.join(per_key, join_condition, "left").drop("key")
    return (
        bucketed.join(offsets, "_piece")
        .withColumn(
            output_col, F.col("_start") + _exclusive_prefix_sum("_piece", order)
        )
        .drop("_piece", "_amount", "_start")
    )


def _exclusive_prefix_sum(group_col: str, order: Sequence[Column | str]) -> Column:
    window = (
        Window.partitionBy(group_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - F.col("_amount")


def hash_range_bucket(spark: SparkSession, hash_col: Column | str) -> Column:
    """Bucket a 64-bit hash by its leading bits into equal ranges, a few per shuffle partition."""
    return F.shiftright(hash_col, 63 - shuffle_partition_count(spark).bit_length())
