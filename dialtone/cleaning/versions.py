"""Deduplication by call id, and detection of conflicting versions and calls resent with new ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.lists import join_matching_names
from dialtone.functions.times import written_clock
from dialtone.operators.columns import named, with_columns_once
from dialtone.operators.components import connected_components
from dialtone.operators.ordered import least, ordered_groups
from dialtone.operators.ranking import max_row_per_key, invert_order
from dialtone.operators.skew import salted_join
from dialtone.schema import CALL_FIELDS, TIME_FIELDS


def get_latest_versions(records: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest record per call id by start time, unchanged; the lowest ``seq`` wins ties.

    Start times are compared as parsed wall-clock values, so different formats can tie. Records with
    a malformed timestamp are dropped first. ``count_as`` names an optional column for the number of
    candidate records per call id.
    """
    start, end = (written_clock(F.col(field)) for field in TIME_FIELDS)
    timestamps = {"_start": start, "_end": end}
    parsed = (
        with_columns_once(records, timestamps)
        .dropna(subset=list(timestamps))
        .drop("_end")
    )
    counts = {count_as: F.count("*")} if count_as else {}
    latest = max_row_per_key(
        parsed, ["call_id"], F.struct("_start", invert_order("seq")), **counts
    )
    return latest.select(*map(named, records.columns), *counts)


def find_conflicting_versions(records: DataFrame) -> DataFrame:
    """Find call ids with conflicting records, where deduplication would discard information."""
    fields = [field for field in CALL_FIELDS if field != "call_id"]
    versions = records.groupBy("call_id", *fields).agg(
        F.count("*").alias("records"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    # min != max detects a conflict without collecting values; the count catches partly null fields.
    differs = {
        f: (F.min(f) != F.max(f)) | F.count(f).between(1, F.count("*") - 1)
        for f in fields
    }
    return (
        versions.groupBy("call_id")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("versions"),
            join_matching_names(differs).alias("differing_fields"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
        )
        .filter(F.col("versions") > 1)
    )


def cluster_resent_calls(records: DataFrame) -> DataFrame:
    """Cluster call ids that refer to the same call, using the lowest id as the cluster id.

    Two ids are linked if they have records with the same agent, phone and start time. A correction
    can give an id a second start time, so links are followed transitively to any depth.
    """
    start = written_clock(F.col("start_time"))
    parsed = with_columns_once(records, {"start": start}).dropna(subset=["start"])
    match_keys = ["agent_id", "customer_phone", "start"]
    # Link each id only to the lowest id in its group to keep the edge count linear.
    edges = (
        ordered_groups(
            parsed, match_keys, ["call_id", "seq"], total_rows=records.count()
        )
        .before(lowest_id=least(F.col("call_id")))
        .rows.select("call_id", "lowest_id")
    )
    members = connected_components(edges).toDF("call_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = salted_join(
        members, cluster_sizes, ["cluster_id"], ["call_id"]
    ).unionByName(cluster_sizes.withColumn("call_id", F.col("cluster_id")))
    return (
        records.select("call_id")
        .distinct()
        .join(clustered, "call_id", "left")
        .select(
            "call_id",
            F.coalesce("cluster_id", "call_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
