"""Stage 2: deduplicate calls, derive the report columns and write the result as JSON."""

from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession

from dialtone.cleaning.enrich import with_text_times
from dialtone.cleaning.stage import clean_calls, cleaning_metrics
from dialtone.schema import DURATION_BUCKETS, REPORTED_CALL
from dialtone.session import run_concurrently
from dialtone.sources import files
from dialtone.sources.records import read_typed_records, write_json_lines


@dataclass(frozen=True)
class CleanOutput:
    """Output path and metrics of a cleaning run."""

    path: str
    records_in: int
    records_out: int
    duplicates_removed: int
    amounts_imputed: int
    bucket_counts: dict[str, int]


def run_clean(spark: SparkSession, source: str, output_folder: str) -> CleanOutput:
    """Clean the valid records at ``source`` and overwrite ``<output_folder>/clean_records``.

    Fields outside the schema are preserved.
    """
    path = files.join_path(output_folder, "clean_records")
    records = read_typed_records(spark, source, REPORTED_CALL)
    observation = Observation()
    calls = with_text_times(
        clean_calls(records).observe(observation, *cleaning_metrics())
    )
    # An observation before the shuffle would double-count rows recomputed after executor loss.
    records_in, _ = run_concurrently(
        spark, records.count, lambda: write_json_lines(calls, path)
    )
    metrics = observation.get
    return CleanOutput(
        path=path,
        records_in=records_in,
        records_out=metrics["records_out"],
        duplicates_removed=records_in - metrics["records_out"],
        amounts_imputed=metrics["amounts_imputed"],
        bucket_counts={name: metrics[name] for name in DURATION_BUCKETS},
    )
