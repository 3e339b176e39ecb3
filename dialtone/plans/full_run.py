"""End-to-end job that runs all four stages, from raw JSON to updated tables and reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.cleaning.enrich import enrich
from dialtone.loading.conform import audit_rows
from dialtone.operators.ranking import max_row_per_key
from dialtone.plans.report import run_reports
from dialtone.schema import CALL_FIELDS
from dialtone.session import cached, run_concurrently
from dialtone.sources import files
from dialtone.sources.keyed_table import PreparedUpsert
from dialtone.sources.records import delivered_files, read_raw_records
from dialtone.sources.warehouse import Warehouse
from dialtone.validation.audit import run_logs
from dialtone.validation.outputs import IngestOutput
from dialtone.validation.verdicts import validate


def run_all(
    source: str, warehouse: Warehouse, output_folder: str
) -> dict[str, DataFrame]:
    """Run the ingest, clean, load and report stages, and return the saved reports.

    Records are parsed once and passed between stages as DataFrames. The quarantine, run logs and
    reports are written under ``output_folder``. If several files contain a valid record for a call,
    the last to arrive is kept. Table upserts are committed only after ingest and cleaning succeed,
    and reports are written only after those commits.
    """
    spark = warehouse.spark
    output = IngestOutput(spark, output_folder)

    def log_runs(validated_df: DataFrame) -> PreparedUpsert:
        logs = run_logs(validated_df, delivered=delivered_files(spark, source))
        output.write_logs(logs)
        return warehouse.ingestion_log.prepare_upsert(audit_rows(logs))

    def prepare_calls_upsert(validated_df: DataFrame) -> PreparedUpsert:
        valid_df = validated_df.filter("is_valid").select("seq", *CALL_FIELDS)
        return warehouse.calls.prepare_upsert(
            enrich(max_row_per_key(valid_df, ["call_id"], "seq"))
        )

    # Only quarantined records need the raw payload.
    payload = F.when(~F.col("is_valid"), F.col("payload")).alias("payload")
    required_cols = [
        "seq",
        "input_file",
        *CALL_FIELDS,
        "is_valid",
        "validation_errors",
        payload,
    ]
    with cached(
        validate(read_raw_records(spark, source)).select(required_cols)
    ) as validated_df:
        steps = [
            partial(step, validated_df)
            for step in (output.write_quarantine, log_runs, prepare_calls_upsert)
        ]
        _, audit_upsert, calls_upsert = run_concurrently(spark, *steps)
    calls_upsert.commit()
    audit_upsert.commit()
    return run_reports(warehouse, files.join_path(output_folder, "reports"))
