"""Hot key detection and salted joins for skewed data.

A key is hot if its row count exceeds one *slice*: a quarter of the rows a task receives in an
evenly distributed shuffle. Hot keys are detected from a small sample. The sample only affects
partitioning; every row is processed, and results never depend on which rows were sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.draws import DEFAULT_SEED, ticket, uniform_int

# Minimum slice size in rows. Smaller groups are not worth splitting.
MIN_SLICE_SETTING = "spark.dialtone.minSliceRows"
_MIN_SLICE_ROWS = 2000

_SLICES_PER_TASK = 4
_MAX_SLICES = 16384
_SAMPLE_ROWS_PER_SLICE = 32


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(initial_partitions or 0),
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type to 64 bits. A collision only splits a key unnecessarily."""
    return F.xxhash64(F.lit(0), *keys)


@dataclass(frozen=True)
class SkewSample:
    """A uniform sample in which ``per_slice`` rows represent one slice of the input."""

    rows: DataFrame
    per_slice: int
    max_findings: int


def probe(
    df: DataFrame, id_cols: Sequence[str], total_rows: int | None = None
) -> SkewSample | None:
    """Sample ``df`` for skew detection, or return None if it fits in a single slice.

    ``id_cols`` distinguishes rows that share a key. Sampling on these columns alone lets Spark
    filter before computing expensive keys. ``total_rows`` avoids a count and may be approximate.
    """
    spark = df.sparkSession
    row_count = df.count() if total_rows is None else total_rows
    num_slices = min(_SLICES_PER_TASK * shuffle_partition_count(spark), _MAX_SLICES)
    slice_rows = max(
        row_count // num_slices,
        int(spark.conf.get(MIN_SLICE_SETTING, str(_MIN_SLICE_ROWS))),
    )
    if row_count <= slice_rows:
        return None
    per_slice = min(_SAMPLE_ROWS_PER_SLICE, slice_rows)
    hash_threshold = 2**64 * per_slice // slice_rows - 2**63 - 1
    sampled_df = df.filter(ticket(DEFAULT_SEED, "probe", *id_cols) <= hash_threshold)
    return SkewSample(sampled_df, per_slice, max_findings=4 * num_slices)


@dataclass(frozen=True)
class Salting:
    """Salting parameters that distribute hot keys across tasks. Reusable across joins."""

    keys: Sequence[str]
    identity: Sequence[str]
    hot_hashes: Sequence[int] = ()
    salts: int = 1

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        id_cols: Sequence[str],
        total_rows: int | None = None,
    ) -> "Salting":
        """Detect hot ``keys`` in ``df``. ``id_cols`` distinguishes rows that share a key."""
        sample = probe(df, id_cols, total_rows)
        if sample is None:
            return cls(keys, id_cols)
        key_counts = sample.rows.groupBy(key_hash(keys)).count()
        hot_counts = dict(
            key_counts.filter(F.col("count") > sample.per_slice).take(
                sample.max_findings
            )
        )
        return cls(
            keys,
            id_cols,
            tuple(hot_counts),
            max(hot_counts.values(), default=0) // sample.per_slice + 1,
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to a ``lookup_df`` with one row per key; ``how`` is an inner or left join.

        Hot key rows are distributed across salts, and the lookup row is replicated for each salt.
        Spark's skew join optimization is no substitute: it skips joins against an aggregate.
        """
        if not self.hot_hashes:
            return df.join(lookup_df, list(self.keys), how)
        is_hot = key_hash(self.keys).isin(*self.hot_hashes)
        salt = uniform_int(
            ticket(DEFAULT_SEED, "salt", *self.identity), 0, self.salts - 1
        )
        all_salts = F.sequence(
            F.lit(0).cast("long"), F.when(is_hot, self.salts - 1).otherwise(0)
        )
        return (
            df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
            .join(
                lookup_df.withColumn("_salt", F.explode(all_salts)),
                [*self.keys, "_salt"],
                how,
            )
            .drop("_salt")
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "left",
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Detect skew in ``df`` and run a single salted join to ``lookup_df``; see :class:`Salting`.

    If ``df`` is expensive, pass a cheaper DataFrame with the same keys as ``shaped_like``.
    """
    df_to_sample = df if shaped_like is None else shaped_like
    return Salting.measure(df_to_sample, keys, id_cols).join(df, lookup_df, how)
