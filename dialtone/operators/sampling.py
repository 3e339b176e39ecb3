"""Exact-size sampling and random ordering, deterministic regardless of input partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.draws import DEFAULT_SEED, ticket
from dialtone.operators.skew import shuffle_partition_count

_BITS_PER_PASS = 10
_MAX_SORTED_ROWS = 10_000


def sample_size(count: int, fraction: float) -> int:
    """Return ``floor(count * fraction)`` exactly; in floating point, 100 * 0.29 is below 29."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A rate must lie between 0 and 1, not {fraction}.")
    return math.floor(count * Fraction(str(fraction)))


def pick_exactly(
    rows: DataFrame,
    key: str,
    size: int,
    seed: int = DEFAULT_SEED,
    purpose: str = "sample",
    max_sorted_rows: int = _MAX_SORTED_ROWS,
) -> Column:
    """Return a predicate matching exactly ``size`` uniformly sampled rows; ``key`` must be unique.

    The rows with the lowest seeded hashes are selected. Histograms of the hashes' leading bits
    narrow the search for the cutoff, a thousandfold per pass, until few enough rows remain to sort.
    Only the key column is read, and the rows themselves are never shuffled.
    """
    if size == 0:
        return F.lit(False)
    row_hash = ticket(seed, purpose, key)
    candidates = rows.select(row_hash.alias("_ticket"), key)
    remaining = size
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        leading_bits = F.shiftright("_ticket", shift)
        for bucket, count in sorted(candidates.groupBy(leading_bits).count().collect()):
            if remaining <= count:
                candidates = candidates.filter(leading_bits == bucket)
                break
            remaining -= count
        else:
            raise ValueError(f"Cannot draw {size} rows from {size - remaining}.")
        if count <= max_sorted_rows:
            break
    cutoff_hash, cutoff_key = (
        candidates.orderBy("_ticket", key).offset(remaining - 1).first()
    )
    return (row_hash < cutoff_hash) | (
        (row_hash == cutoff_hash) & (F.col(key) <= cutoff_key)
    )


def exact_sample_condition(
    rows: DataFrame,
    key: str,
    fraction: float,
    seed: int = DEFAULT_SEED,
    purpose: str = "sample",
) -> Column:
    """Return a predicate matching exactly ``fraction`` of the rows, rounded down."""
    return pick_exactly(rows, key, sample_size(rows.count(), fraction), seed, purpose)


def sample_exact_fraction(
    rows: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded down, uniformly without replacement."""
    return rows.filter(exact_sample_condition(rows, key, fraction, seed))


def shuffle_rows(
    rows: DataFrame, id_cols: Sequence[str], output_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Put rows into a uniformly random order and number them from 1 in ``output_col``.

    Rows are ordered by a seeded hash. Each partition sorts one hash range and offsets its row
    numbers by the total size of the preceding partitions. Output partitions follow the new order.
    """
    row_hash = ticket(seed, "order", *id_cols)
    max_partitions = shuffle_partition_count(rows.sparkSession)
    bits = max_partitions.bit_length() + 4
    bucket = F.shiftright(row_hash, 64 - bits) + (1 << (bits - 1))
    histogram = dict(rows.groupBy(bucket).count().collect())

    num_partitions = min(
        max_partitions, sum(histogram.values()) // _MAX_SORTED_ROWS + 1
    )
    partition_sizes = [0] * num_partitions
    for bucket_id, count in histogram.items():
        partition_sizes[bucket_id * num_partitions >> bits] += count
    offset = F.lit(list(accumulate(partition_sizes, initial=0)))[F.col("_task")].cast(
        "long"
    )
    row_number = F.row_number().over(
        Window.partitionBy("_task").orderBy(row_hash, *id_cols)
    )
    return (
        rows.withColumn(
            "_task", F.shiftright(bucket * num_partitions, bits).cast("int")
        )
        .repartitionById(num_partitions, "_task")
        .withColumn(output_col, offset + row_number)
        .drop("_task")
    )
