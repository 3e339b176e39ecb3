"""Write records in the senders' delivery format: one JSON array per file."""

from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.operators.skew import salted_join
from dialtone.session import materialize_table
from dialtone.sources import files
from dialtone.sources.positions import encode_file_name


def write_json_arrays(records: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON array file per ``input_file``, ordered by ``seq``.

    ``records`` is read more than once. If the file system supports concatenation, which HDFS does
    without copying, a large delivery is written as parallel parts and then concatenated. Otherwise
    each file is streamed by a single writer.
    """
    spark = records.sparkSession
    seq_bounds = materialize_table(
        records.groupBy("input_file").agg(
            F.min("seq").alias("first"), F.max("seq").alias("last")
        )
    )
    line = F.concat(
        F.when(F.col("seq") == F.col("first"), "[").otherwise(""),
        "payload",
        F.when(F.col("seq") == F.col("last"), "]").otherwise(","),
    )
    concat_fs = _get_concat_filesystem(spark, path)
    lines = (
        salted_join(records, seq_bounds, ["input_file"], ["seq"])
        .select(
            encode_file_name(F.col("input_file")).alias("name"),
            "seq",
            line.alias("line"),
        )
        .repartitionByRange(*(["name"] if concat_fs is None else ["name", "seq"]))
        .sortWithinPartitions("name", "seq")
        .drop("seq")
    )
    with files.replacing(spark, path) as target:
        parts_folder = files.join_path(target, "_parts")
        lines.write.option("maxRecordsPerFile", 0).partitionBy("name").text(
            parts_folder
        )
        _merge_part_files(spark, parts_folder, target, concat_fs)


def _get_concat_filesystem(spark: SparkSession, path: str) -> Any:
    """Return the file system of ``path`` if it supports concatenation, otherwise None."""
    fs, hadoop_path = files.resolve_path(spark, path)
    # The local file system supports concatenation only beneath its checksum wrapper.
    for candidate_fs in [fs, *(fs.getChildFileSystems() or [])]:
        if candidate_fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat"):
            return candidate_fs
    return None


def _merge_part_files(
    spark: SparkSession, parts_folder: str, target: str, concat_fs: Any
) -> None:
    """Merge the part files of each partition written by this run into one file in ``target``."""
    fs, root = files.resolve_path(spark, parts_folder)
    for partition in fs.globStatus(root.suffix("/name=*")):
        folder = partition.getPath()
        part_paths = sorted(
            (part.getPath() for part in fs.listStatus(folder)), key=_task_number
        )
        merged_path = part_paths[0]
        if len(part_paths) > 1:
            merged_path = folder.suffix("/joined")
            concat_fs.create(merged_path).close()
            concat_fs.concat(merged_path, files.path_array(spark, part_paths))
        name = unquote(folder.getName().removeprefix("name="))
        if not fs.rename(merged_path, root.getParent().suffix(f"/{name}")):
            raise OSError(f"Could not create {files.join_path(target, name)}")
    fs.delete(root, True)
    files.publish_small_file(spark, target, files.SUCCESS_MARKER, "")


def _task_number(part: Any) -> int:
    return int(part.getName().split("-")[1])
