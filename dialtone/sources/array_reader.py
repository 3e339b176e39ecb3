"""Read files that each contain one JSON array, the format in which senders deliver records.

Spark's JSON reader processes such a file in a single task and discards each record's position and
raw text. This reader works on *chunks*: small JSON arrays of consecutive records. A small file is
a single chunk and needs no shuffle. A large file is split into chunks in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.json_text import json_type, parse_strict
from dialtone.operators.columns import with_columns_once
from dialtone.operators.ordered import ordered_groups, total
from dialtone.session import materialize
from dialtone.sources import files
from dialtone.sources.array_chunks import (
    split_into_chunks,
    filter_by_files,
    raise_parse_error,
)
from dialtone.sources.positions import recursive_reader, decoded_input_file

WHOLE_FILE_BYTES = 32 << 20
_CHUNKS_PER_WHOLE_FILE = 1024
_MAX_NESTING_DEPTH = 32

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _element_pattern() -> str:
    """Build a regex that matches one element of a valid JSON array without backtracking."""
    nested = "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        nested = rf'[\[{{](?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN}|{nested})*+[\]}}]'
    return rf'\G\s*+[\[,]\s*+({nested}|{_JSON_STRING_PATTERN}|[^\s,"\[\]{{}}]++)'


def read_json_arrays(
    spark: SparkSession,
    path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    file_filter: DataFrame | None = None,
) -> DataFrame:
    """Return ``file``, ``input_file``, zero-based ``position`` and ``payload`` per array element.

    The payload is the element's verbatim text, or compact JSON if its chunk is nested more than 32
    levels deep. ``file_filter`` optionally lists each ``file`` to read. Missing input raises
    immediately. A file that is not a JSON array raises an error naming it on evaluation.
    """
    scan = (
        recursive_reader(spark)
        .format("binaryFile")
        .load(files.require_exists(spark, path, "JSON input"))
    )
    scan = scan.withColumns(
        {
            "file": F.col("_metadata.file_path"),
            "input_file": decoded_input_file(spark, path),
        }
    )
    records = _split_chunks(
        filter_by_files(
            scan.filter(F.col("length") <= whole_file_bytes), file_filter
        ).select(
            "file",
            "input_file",
            F.col("content").cast("string").alias("text"),
            F.lit(0).cast("long").alias("first_position"),
        )
    )
    if _max_file_size(scan, path) > whole_file_bytes:
        records = records.unionByName(
            _read_large_files(spark, path, whole_file_bytes, file_filter)
        )
    return records.select(
        "*", F.posexplode("payloads").alias("index", "payload")
    ).select(
        "file",
        "input_file",
        (F.col("first_position") + F.col("index")).alias("position"),
        "payload",
    )


def _read_large_files(
    spark: SparkSession, path: str, threshold_bytes: int, file_filter: DataFrame | None
) -> DataFrame:
    chunk_bytes = threshold_bytes // _CHUNKS_PER_WHOLE_FILE + 1
    chunks = _split_chunks(
        split_into_chunks(spark, path, threshold_bytes, chunk_bytes, file_filter)
    )
    file_groups = ordered_groups(materialize(chunks), ["file"], ["chunk"])
    return file_groups.before(first_position=total(F.size("payloads"))).rows.drop(
        "chunk"
    )


def _max_file_size(scan: DataFrame, path: str) -> int:
    """Return the largest file size. Raises on empty files, which scans would silently skip."""
    file_count = len(scan.inputFiles())
    if not file_count and not files.is_finished_output(scan.sparkSession, path):
        raise FileNotFoundError(f"No JSON files in {path}")
    non_empty_count, max_size = scan.agg(F.count("*"), F.max("length")).first()
    if non_empty_count < file_count:
        raise ValueError(
            f"Not a JSON array: {file_count - non_empty_count} empty file(s) in {path}"
        )
    return max_size or 0


def _split_chunks(chunks: DataFrame) -> DataFrame:
    """Validate each chunk's ``text`` with the JSON parser and replace it with its ``payloads``."""
    parsed_df = with_columns_once(
        chunks,
        {
            "expected": F.array_size(
                parse_strict(F.try_validate_utf8("text"), "array<string>")
            ),
            "found": F.regexp_extract_all("text", F.lit(_element_pattern())),
        },
    )
    payloads = F.coalesce(
        F.when(F.col("expected") == F.size("found"), F.col("found")),
        F.when(F.col("expected").isNotNull(), _compact_elements(F.col("text"))),
        raise_parse_error(),
    )
    return parsed_df.withColumn("payloads", payloads).drop("text", "expected", "found")


def _compact_elements(text: Column) -> Column:
    """Serialize each array element as compact JSON, preserving key order."""

    def serialize_element(compact: Column, value: Column) -> Column:
        quoted = F.when(json_type(value) == "string", F.to_json(value))
        return F.coalesce(quoted, compact, F.lit("null"))

    texts = parse_strict(text, "array<string>")
    values = parse_strict(text, "array<variant>")
    return F.zip_with(texts, values, serialize_element)
