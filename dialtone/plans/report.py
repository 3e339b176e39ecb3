"""Stage 4: export the standard reports or the full calls table as CSV."""

from pyspark.sql import DataFrame

from dialtone.reports.export import compute_control_totals, save_reports
from dialtone.schema import CALLS
from dialtone.sources import files
from dialtone.sources.csv_files import read_csv, write_csv
from dialtone.sources.warehouse import Warehouse


def run_reports(warehouse: Warehouse, output_folder: str) -> dict[str, DataFrame]:
    """Write all six reports from one snapshot of the calls table and return the saved reports."""
    return save_reports(warehouse.calls.read(), output_folder)


def run_export(warehouse: Warehouse, output_folder: str) -> DataFrame:
    """Overwrite ``<output_folder>/calls.csv`` and return daily control totals computed from it."""
    path = files.join_path(output_folder, "calls.csv")
    write_csv(warehouse.calls.read(), path)
    return compute_control_totals(read_csv(warehouse.spark, path, CALLS))
