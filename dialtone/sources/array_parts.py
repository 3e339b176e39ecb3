"""Store deliveries of any size as size-bounded JSON array files, all written by Spark tasks::

<path>/arrays/part=<id>/part-*.txt    an array of consecutive records from one delivery
<path>/manifest/part-*.parquet        each part's ``input_file`` and ``first_position``
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.operators.ordered import ordered_groups, total
from dialtone.session import materialize_table
from dialtone.sources import files
from dialtone.sources.array_reader import WHOLE_FILE_BYTES, read_json_arrays

PART_BYTES = WHOLE_FILE_BYTES // 4

_ARRAYS_FOLDER = "arrays"
_MANIFEST_FOLDER = "manifest"


def write_json_array_parts(
    records: DataFrame, path: str, part_bytes: int = PART_BYTES
) -> None:
    """Overwrite ``path`` with each ``input_file``'s payloads in ``seq`` order, split into parts.

    Each part holds at most ``part_bytes`` plus one record. ``records`` is read more than once.
    """
    file_groups = ordered_groups(records, ["input_file"], ["seq"])
    with_offsets = file_groups.before(
        position=total(F.lit(1)), start=total(F.octet_length("payload") + 2)
    )
    part_id = F.sha2(
        F.to_json(F.struct("input_file", F.floor(F.col("start") / part_bytes))), 256
    )
    indexed_df = materialize_table(
        with_offsets.rows.select(
            "input_file", "position", "payload", part_id.alias("part")
        )
    )
    position = F.col("position")
    part_window = Window.partitionBy("part")
    line = F.concat(
        F.when(position == F.min(position).over(part_window), "[").otherwise(""),
        "payload",
        F.when(position == F.max(position).over(part_window), "]").otherwise(","),
    )
    lines = (
        indexed_df.select("part", "position", line.alias("line"))
        .sortWithinPartitions("part", "position")
        .drop("position")
    )
    manifest = indexed_df.groupBy("part", "input_file").agg(
        F.min(position).alias("first_position")
    )
    with files.replacing(records.sparkSession, path) as target:
        writer = lines.write.option("maxRecordsPerFile", 0).partitionBy("part")
        writer.text(files.join_path(target, _ARRAYS_FOLDER))
        manifest.write.parquet(files.join_path(target, _MANIFEST_FOLDER))


def read_json_array_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read parts like :func:`read_json_arrays`, with ``position`` relative to the full delivery."""
    manifest = spark.read.parquet(
        files.require_exists(spark, files.join_path(path, _MANIFEST_FOLDER), "manifest")
    )
    records = read_json_arrays(spark, files.join_path(path, _ARRAYS_FOLDER))
    part_id = F.regexp_extract("input_file", r"\Apart=(\w+)/", 1).alias("part")
    position = (F.col("first_position") + F.col("position")).alias("position")
    joined_df = records.select("file", part_id, "position", "payload").join(
        manifest, "part"
    )
    return joined_df.select("file", "input_file", position, "payload")
