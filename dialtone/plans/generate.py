"""Generate a test feed with injected data quality errors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.draws import DEFAULT_SEED
from dialtone.functions.json_text import KEEP_NULLS
from dialtone.operators.sampling import sample_size
from dialtone.schema import CALL_FIELDS, REPORTED_CALL
from dialtone.sources import files
from dialtone.sources.array_writer import write_json_arrays
from dialtone.sources.records import (
    read_enveloped_rows,
    read_raw_records,
    write_raw_records,
)
from dialtone.synthetic.calls import generate_calls
from dialtone.synthetic.damage import DamageRates, build_dirty_feed
from dialtone.validation.profile import count_call_ids

_FEED_NAME = "call_logs.json"


@dataclass(frozen=True)
class Feed:
    """A test feed stored at ``path`` as JSON in arrival order, ingested as a single input file."""

    spark: SparkSession
    path: str

    @property
    def records(self) -> DataFrame:
        """The saved records: ``seq`` and the ten call fields."""
        return read_enveloped_rows(self.spark, self.path, REPORTED_CALL)

    @property
    def summary(self) -> DataFrame:
        """Counts of total rows, distinct call IDs and duplicate rows."""
        return count_call_ids(self.records)

    def save_as_array(self, path: str) -> None:
        """Write a copy of the feed as a single JSON array file, the format source systems send."""
        write_json_arrays(read_raw_records(self.spark, self.path, "envelopes"), path)


def write_feed(
    calls: DataFrame,
    output_folder: str,
    rates: DamageRates = DamageRates(),
    seed: int = DEFAULT_SEED,
    num_duplicates: int | None = None,
) -> Feed:
    """Inject errors into well-formed raw calls and overwrite ``<output_folder>/call_logs``."""
    feed = build_dirty_feed(calls, rates, seed, num_duplicates).select(
        "seq",
        F.lit(_FEED_NAME).alias("input_file"),
        F.to_json(F.struct(*CALL_FIELDS), KEEP_NULLS).alias("payload"),
    )
    path = files.join_path(output_folder, "call_logs")
    write_raw_records(feed, path)
    return Feed(calls.sparkSession, path)


def run_generate(
    spark: SparkSession,
    output_folder: str,
    total_records: int,
    rates: DamageRates = DamageRates(),
    seed: int = DEFAULT_SEED,
) -> Feed:
    """Write a feed of exactly ``total_records`` synthetic records, including duplicates."""
    num_duplicates = sample_size(total_records, rates.duplicate)
    calls = generate_calls(spark, total_records - num_duplicates, seed)
    return write_feed(calls, output_folder, rates, seed, num_duplicates)
