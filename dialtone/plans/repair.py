"""Repair and reprocess rejected records that have minor validation errors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.cleaning.enrich import enrich
from dialtone.functions.lists import format_reasons
from dialtone.schema import CALL_COLUMNS, CALL_FIELDS, QUARANTINE
from dialtone.session import materialize_table, run_concurrently
from dialtone.sources import files
from dialtone.sources.records import (
    detect_layout,
    read_json_lines,
    read_raw_records,
    unknown_keys,
    write_json_lines,
)
from dialtone.sources.warehouse import Warehouse
from dialtone.validation.outputs import IngestOutput
from dialtone.validation.repair import repair_records
from dialtone.validation.rules import has_rule_violations
from dialtone.validation.verdicts import with_validation_result

_LOADED_RECOVERIES = "loaded_recoveries"


@dataclass(frozen=True)
class RepairOutput:
    """Output paths of a repair run, and a ``report`` with one row per record examined."""

    recovered_path: str
    quarantine_path: str
    report: DataFrame


def run_repair(spark: SparkSession, source: str, output_folder: str) -> RepairOutput:
    """Repair and revalidate the invalid raw records at ``source``.

    Recovered records are written in repaired form to a table the cleaning stage can read. The rest
    are quarantined again with their original payload and remaining validation errors.

    ``source`` may be a quarantine written by ingest. In that case, the valid and previously
    recovered records in its parent directory identify calls that do not need recovery.
    """
    recovered_path = files.join_path(output_folder, "recovered_records")
    output = IngestOutput(spark, output_folder)
    is_quarantine = detect_layout(spark, source) == "quarantine"
    accepted_ids = _read_accepted_ids(spark, source) if is_quarantine else None
    repaired_df = repair_records(read_raw_records(spark, source), accepted_ids)

    def write_recovered() -> None:
        recovered_df = repaired_df.filter("recovered").select(
            "seq", *CALL_FIELDS, unknown_keys()
        )
        with files.replacing(spark, recovered_path) as target:
            recovered_df.write.parquet(target)

    # A record that now passes every rule but was not recovered is a duplicate.
    validated_df = with_validation_result(
        repaired_df, ~has_rule_violations() & ~F.col("recovered")
    )
    if is_quarantine:
        # Records rejected only as duplicates have nothing to repair and stay unchanged.
        duplicates = read_json_lines(spark, source, QUARANTINE).join(
            repaired_df, "seq", "left_anti"
        )
        duplicates = duplicates.withColumn("is_valid", F.lit(False))
        validated_df = validated_df.select(duplicates.columns).union(duplicates)
    run_concurrently(
        spark, write_recovered, lambda: output.write_quarantine(validated_df)
    )
    remaining_errors = format_reasons("faults").alias("remaining_errors")
    report = repaired_df.select(
        "seq", "call_id", "repaired_fields", remaining_errors, "recovered"
    )
    return RepairOutput(recovered_path, output.quarantine_path, report)


def run_recovery(quarantine_path: str, warehouse: Warehouse) -> DataFrame:
    """Repair records quarantined by ingest and upsert the recovered calls into the warehouse.

    Returns the recovered calls as stored, preceded by their original ``seq`` and ``input_file`` and
    a ``replaced`` flag marking overwrites. Other rejects stay in the quarantine unchanged. A record
    is removed only after it is loaded and added to the recovery log next to the quarantine, so the
    job can be safely rerun after a failure at any point.
    """
    spark = warehouse.spark
    lineage_cols = ["seq", "input_file"]
    rejects = read_json_lines(
        spark, files.require_exists(spark, quarantine_path, "quarantine"), QUARANTINE
    )
    accepted_ids = _read_accepted_ids(spark, quarantine_path)
    repaired_df = repair_records(rejects.select(*lineage_cols, "payload"), accepted_ids)
    existing_ids = (
        warehouse.calls.create().read().select("call_id", F.lit(True).alias("replaced"))
    )
    recovered_df = materialize_table(
        repaired_df.filter("recovered")
        .select(*lineage_cols, *CALL_FIELDS)
        .join(existing_ids, "call_id", "left")
        .fillna({"replaced": False})
    )
    warehouse.calls.upsert(enrich(recovered_df))
    log_path = files.join_path(_parent_path(spark, quarantine_path), _LOADED_RECOVERIES)
    recovered_df.select(*lineage_cols, "call_id").write.mode("append").parquet(log_path)
    write_json_lines(
        rejects.join(spark.read.parquet(log_path), lineage_cols, "left_anti"),
        quarantine_path,
    )
    loaded_df = recovered_df.select(*lineage_cols, "replaced", "call_id")
    return warehouse.calls.look_up(loaded_df).select(
        *lineage_cols, "replaced", *CALL_COLUMNS
    )


def _parent_path(spark: SparkSession, path: str) -> str:
    return files.qualify_path(spark, path).rpartition("/")[0]


def _read_accepted_ids(spark: SparkSession, quarantine_path: str) -> DataFrame:
    folder = _parent_path(spark, quarantine_path)
    ids = IngestOutput(spark, folder).read_valid_ids()
    for name in ("recovered_records", _LOADED_RECOVERIES):
        if files.exists(spark, recovered_path := files.join_path(folder, name)):
            ids = ids.union(spark.read.schema(ids.schema).parquet(recovered_path))
    return ids
