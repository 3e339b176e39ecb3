"""Read and write RFC 4180 CSV so that every value round-trips unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dialtone.operators.columns import named
from dialtone.session import temporary_folder
from dialtone.sources import files
from dialtone.sources.positions import row_index_in_partition

_LINE_END = "\r\n"
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV part files, each with a header and named in row order.

    Lines are rendered by ``to_csv`` and written as text, because Spark's CSV writer would convert
    line feeds inside values to CRLF. Nulls are written as empty fields and empty strings as ``""``.
    """
    _write_with_header(df, _to_csv_line([named(name) for name in df.columns]), path)


def _write_with_header(df: DataFrame, line: Column, path: str) -> None:
    header = _to_csv_line([F.lit(name) for name in df.columns])
    lines = F.when(
        row_index_in_partition() == 0, F.concat(header, F.lit(_LINE_END), line)
    )
    spark = df.sparkSession
    with files.replacing(spark, path) as target:
        _write_lines(df.select(lines.otherwise(line)), target)
        if files.size_in_bytes(spark, target) == 0:
            _write_lines(spark.range(0, 1, numPartitions=1).select(header), target)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a single CSV file, preserving row order. For small results only.

    Intended for spreadsheets: numbers avoid scientific notation, and quoting is minimal.
    """
    spark = df.sparkSession
    parts_folder = files.join_path(temporary_folder(spark, "csv"), "parts")
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    sorted_df = indexed_df.coalesce(1).sortWithinPartitions("_place").drop("_place")
    _write_with_header(
        sorted_df, F.concat_ws(",", *map(_format_field, df.schema)), parts_folder
    )
    part_paths = [
        files.join_path(parts_folder, name)
        for name in files.list_visible_names(spark, parts_folder)
    ]
    [part] = [part for part in part_paths if files.size_in_bytes(spark, part)]
    with files.replacing(spark, path) as target:
        files.copy_file(spark, part, target)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed row."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        files.require_exists(spark, path, "CSV files"),
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep=_LINE_END,
        # Empty fields are always null. A sentinel that never occurs stops "" from becoming null.
        nullValue="\x00no value\x00",
    )


def read_csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the raw text of each record in small CSV files. Each file's header is record 0."""
    records = F.regexp_extract_all("value", F.lit(r'((?:[^"\r]++|"[^"]*+")*+)\r\n'))
    return spark.read.text(paths, wholetext=True).select(
        "_metadata.file_name", F.posexplode(records).alias("record_no", "record_text")
    )


def _format_field(field: StructField) -> Column:
    text = named(field.name).cast("string")
    if field.dataType == DoubleType():
        decimal_text = F.call_function(
            "format_number", named(field.name), F.lit("0.0" + "#" * 30)
        )
        text = F.when(text.contains("E"), decimal_text).otherwise(text)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))


def _to_csv_line(values: list[Column]) -> Column:
    return F.to_csv(
        F.struct(*[value.alias(f"_{i}") for i, value in enumerate(values)]),
        _CSV_OPTIONS,
    )


def _write_lines(lines: DataFrame, path: str) -> None:
    # Write one file per partition, since only a partition's first line includes the header.
    lines.write.mode("append").option("maxRecordsPerFile", 0).text(
        path, lineSep=_LINE_END
    )
