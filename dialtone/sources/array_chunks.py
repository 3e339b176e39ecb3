"""Split JSON array files of any size into small arrays, reading each file in parallel.

Files are read as fragments delimited by closing braces, so Spark can start reading at any offset.
A brace ends a record only if it is outside a string and returns to the top-level array depth.
Running counts of quotes and brackets identify these record boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.operators.ordered import greatest, ordered_groups, total
from dialtone.session import materialize_table
from dialtone.sources.positions import (
    recursive_reader,
    decoded_input_file,
    order_in_file,
)


def raise_parse_error() -> Column:
    """Return an expression that fails the job with an error naming the row's ``file``."""
    return F.raise_error(F.concat(F.lit("Not a JSON array: "), "file"))


def filter_by_files(df: DataFrame, file_filter: DataFrame | None) -> DataFrame:
    """Return the rows whose ``file`` is in ``file_filter``, or all rows if it is None."""
    return df if file_filter is None else df.join(file_filter, "file", "left_semi")


def split_into_chunks(
    spark: SparkSession,
    path: str,
    threshold_bytes: int,
    chunk_bytes: int,
    file_filter: DataFrame | None,
) -> DataFrame:
    """Split files larger than ``threshold_bytes`` into chunks.

    Returns ``file``, ``input_file``, ``chunk`` and ``text``. If the file is a valid JSON array,
    each ``text`` is a JSON array of consecutive records.
    """
    fragments = _with_offsets(
        filter_by_files(_read_fragments(spark, path, threshold_bytes), file_filter)
    )
    # An unbalanced file never closes its record. Fail on its last fragment to avoid a huge chunk.
    is_valid = (F.col("end") < F.col("size")) | F.col("closes_file")
    chunk_id = F.when(is_valid, F.floor(F.col("record_start") / chunk_bytes)).otherwise(
        raise_parse_error()
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("piece", "value")))
    chunks = fragments.groupBy(
        "file", "input_file", "size", chunk_id.alias("chunk")
    ).agg(
        F.array_join(sorted_fragments["value"], "}").alias("body"),
        F.max("end").alias("end"),
    )

    # Replace each chunk's leading comma with an opening bracket, and close all but the last chunk.
    # A file truncated right after a record stays unclosed, so it fails to parse.
    continuation_body = F.regexp_replace("body", r"\A\s*+(?:,(?!\s*\])|(?=\]))", "[")
    prefixed_body = F.when(F.col("chunk") == 0, F.col("body")).otherwise(
        continuation_body
    )
    suffix = F.when(F.col("end") < F.col("size"), "}]").when(
        F.col("end") == F.col("size"), "}"
    )
    text = F.concat_ws("", prefixed_body, suffix)
    return chunks.select("file", "input_file", "chunk", text.alias("text"))


def _read_fragments(spark: SparkSession, path: str, threshold_bytes: int) -> DataFrame:
    scan = recursive_reader(spark).text(path, lineSep="}")
    return materialize_table(
        scan.filter(F.col("_metadata.file_size") > threshold_bytes).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("size"),
            decoded_input_file(spark, path).alias("input_file"),
            order_in_file().alias("piece"),
            "value",
            *_quote_and_depth_stats(F.col("value")),
        )
    )


def _quote_and_depth_stats(fragment: Column) -> list[Column]:
    """Return the unescaped quote count, and depth deltas starting outside and inside a string."""
    delimiters = F.concat(
        F.regexp_replace(fragment, r'\\.|[^"\\\[\]{]++', ""), F.lit("}")
    )

    def count_chars(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    def compute_depth_delta(text: Column) -> Column:
        brackets = F.regexp_replace(text, '"[^"]*+"?', "")
        return count_chars(brackets, "[{") - count_chars(brackets, "]}")

    return [
        count_chars(delimiters, '"').alias("quotes"),
        compute_depth_delta(delimiters).alias("if_outside"),
        compute_depth_delta(F.concat(F.lit('"'), delimiters)).alias("if_inside"),
    ]


def _with_offsets(fragments: DataFrame) -> DataFrame:
    """Add the byte offsets of each fragment's ``end`` and the preceding ``record_start``."""
    length = F.octet_length("value") + 1
    quotes_before = F.col("quotes_before")
    end = F.col("start") + length
    starts_outside_string = quotes_before % 2 == 0
    ends_outside_string = (quotes_before + F.col("quotes")) % 2 == 0
    depth_delta = F.when(starts_outside_string, F.col("if_outside")).otherwise(
        F.col("if_inside")
    )
    ends_record = ends_outside_string & (F.col("depth") + depth_delta == 1)
    # The text after the last brace is counted as if it ended in one, so the final depth is -1.
    closes_file = ends_outside_string & (F.col("depth") + depth_delta == -1)
    return (
        ordered_groups(fragments, ["file"], ["piece"])
        .before(start=total(length), quotes_before=total(F.col("quotes")))
        .before(depth=total(depth_delta))
        .before(record_start=greatest(F.when(ends_record, end)))
        .rows.withColumns({"end": end, "record_start": F.zeroifnull("record_start")})
        .withColumn("closes_file", closes_file)
    )
