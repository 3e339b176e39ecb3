"""CSV export and output verification for the reports and the calls table."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from dialtone.reports.business import REPORTS
from dialtone.session import run_concurrently
from dialtone.sources import files
from dialtone.sources.csv_files import read_csv, write_csv_file
from dialtone.sources.positions import row_index_in_partition

_FREE_TEXT_COLUMNS = ("call_id", "agent_id", "customer_phone")


def save_reports(calls: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite ``<folder>/<name>.csv`` for each report and return the reports as read back."""
    spark = calls.sparkSession

    def save_report(name: str) -> DataFrame:
        report = REPORTS[name](calls)
        path = files.join_path(folder, f"{name}.csv")
        # Reports are small (at most one row per date), so each is written as a single file.
        write_csv_file(report, path)
        return read_csv(spark, path, report.schema)

    return dict(
        zip(
            REPORTS,
            run_concurrently(spark, *[partial(save_report, name) for name in REPORTS]),
        )
    )


def unpivot_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Unpivot saved reports into a single DataFrame with one row per cell."""

    def build_cell_struct(field: StructField) -> Column:
        value = F.col(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (F.lit(None) if is_numeric else value).cast("string").alias("text_value"),
            (value if is_numeric else F.lit(None)).cast("double").alias("number_value"),
        )

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        # Each report is one file read by one task, so row order is preserved.
        numbered_df = report.withColumn(
            "row_no", (row_index_in_partition() + 1).cast("int")
        )
        cells = F.inline(F.array(*map(build_cell_struct, report.schema)))
        return numbered_df.select(F.lit(name).alias("report"), "row_no", cells)

    return reduce(
        DataFrame.union,
        [unpivot_report(name, report) for name, report in reports.items()],
    )


def compute_control_totals(calls: DataFrame) -> DataFrame:
    """Compute daily totals that detect rows, characters, nulls or microseconds lost on export."""
    text = F.concat(*_FREE_TEXT_COLUMNS)
    return calls.groupBy("call_date").agg(
        F.count("*").alias("calls"),
        F.sum(F.length(text)).alias("text_chars"),
        F.count_if(text.rlike('[,"\r\n]')).alias("special_calls"),
        F.count_if(F.col("amount_promised").isNull()).alias("null_amounts"),
        F.zeroifnull(F.sum("amount_promised")).alias("amount_total"),
        F.max("end_time").alias("last_end"),
    )
