"""Helpers for a row's source file and position within it. Use these directly on a file scan."""

from pyspark.sql import Column, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from dialtone.sources import files


def recursive_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that includes files in subfolders, which Spark silently skips by default."""
    return spark.read.option("recursiveFileLookup", True)


def row_index_in_partition() -> Column:
    """Return the zero-based row index in the partition: the low 33 bits of Spark's monotonic ID."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def order_in_file() -> Column:
    """Return a non-consecutive sort key that increases with the row's position in its text file.

    A split has fewer rows than bytes, so its offset plus the row index never overlaps the next one.
    """
    return F.col("_metadata.file_block_start") + row_index_in_partition()


def encode_file_name(input_file: Column) -> Column:
    """Return ``input_file`` if it is a safe file name, otherwise ``@`` plus its URL encoding."""
    is_safe = input_file.rlike(r"\A[A-Za-z0-9][\w.-]*\z")
    return F.when(is_safe, input_file).otherwise(
        F.concat(F.lit("@"), F.url_encode(input_file))
    )


def decoded_input_file(spark: SparkSession, root: str) -> Column:
    """Return the row's file path relative to ``root``, reversing :func:`encode_file_name`."""
    depth = files.resolve_path(spark, root)[1].depth() - files.is_file(spark, root)
    root_pattern = rf"\A[^/]*+(?://[^/]*+)?+/(?:[^/]++/){{{depth}}}"
    relative_path = F.regexp_replace("_metadata.file_path", root_pattern, "")
    # Spark reports paths as URIs, where a plus sign is literal rather than an encoded space.
    name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    decoded = F.when(name.startswith("@"), F.try_url_decode(F.substr(name, F.lit(2))))
    return F.coalesce(decoded, name)
