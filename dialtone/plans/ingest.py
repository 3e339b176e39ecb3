"""Stage 1: validate raw records and write the valid records, quarantine and run logs."""

from pyspark.sql import SparkSession

from dialtone.session import run_concurrently
from dialtone.sources.records import delivered_files, read_raw_records
from dialtone.validation.audit import run_logs
from dialtone.validation.outputs import IngestOutput
from dialtone.validation.verdicts import validated


def run_ingest(
    spark: SparkSession, source: str, output_folder: str, layout: str | None = None
) -> IngestOutput:
    """Validate the records at ``source``, treating each input file as one run.

    The three outputs under ``output_folder`` are overwritten only after all input has been read,
    so a missing or unparsable file leaves the existing outputs unchanged.
    """
    output = IngestOutput(spark, output_folder)
    with validated(
        read_raw_records(spark, source, layout), ["call_id"]
    ) as validated_df:
        input_files = delivered_files(spark, source, layout)
        run_concurrently(
            spark,
            lambda: output.write_valid_with_ids(validated_df),
            lambda: output.write_quarantine(validated_df),
            lambda: output.write_logs(run_logs(validated_df, delivered=input_files)),
        )
    return output
