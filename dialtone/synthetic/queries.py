"""Queries that derive test data from a dataset. Each takes a SparkSession and the dataset path."""

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators.sampling import (
    exact_sample_condition,
    shuffle_rows,
    sample_exact_fraction,
)
from dialtone.schema import CALL_FIELDS
from dialtone.sources.dataset import read_calls, read_valid_calls
from dialtone.synthetic.calls import generate_calls
from dialtone.synthetic.damage import DamageRates, add_copies, blank_fields, break_times


def synthetic_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic calls as are stored, for load tests without customer data."""
    return generate_calls(spark, read_calls(spark, data_dir).count())


def sample_exact(
    spark: SparkSession, data_dir: str, fraction: float = 0.15
) -> DataFrame:
    """Return a reproducible, exact-size uniform sample of the stored calls."""
    return sample_exact_fraction(read_calls(spark, data_dir), "call_id", fraction)


def inject_malformed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records with one malformed timestamp in exactly 3% of them."""
    records = read_valid_calls(spark, data_dir)
    is_sampled = exact_sample_condition(
        records, "seq", DamageRates.malformed, purpose="broken time"
    )
    return break_times(records, "seq", is_sampled)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records with one field set to null in exactly 15% of them."""
    records = read_valid_calls(spark, data_dir)
    is_sampled = exact_sample_condition(
        records, "seq", DamageRates.missing, purpose="blank field"
    )
    return blank_fields(records, "seq", is_sampled)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records plus identical duplicates of exactly 5% of them."""
    records = read_valid_calls(spark, data_dir)
    is_sampled = exact_sample_condition(
        records, "seq", DamageRates.duplicate, purpose="copy"
    )
    return add_copies(records, is_sampled).select("seq", "copy_no", *CALL_FIELDS)


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the accepted records a new, reproducible random arrival order."""
    shuffled = shuffle_rows(read_valid_calls(spark, data_dir), ["seq"], "new_seq")
    return shuffled.select("seq", "new_seq", *CALL_FIELDS)
