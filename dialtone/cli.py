"""The command line: one subcommand per job. Run with ``--help`` for the list."""

import argparse
import importlib
import inspect
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone import schema
from dialtone.functions.draws import DEFAULT_SEED
from dialtone.loading.journal import LoadJournal
from dialtone.plans.clean import run_clean
from dialtone.plans.full_run import run_all
from dialtone.plans.generate import run_generate, write_feed
from dialtone.plans.incremental import run_incremental
from dialtone.plans.ingest import run_ingest
from dialtone.plans.load import run_load
from dialtone.plans.repair import run_recovery, run_repair
from dialtone.plans.report import run_export, run_reports
from dialtone.session import build_session
from dialtone.sources import files
from dialtone.sources.records import LAYOUTS
from dialtone.sources.warehouse import Warehouse
from dialtone.streaming.live_reports import (
    AgentSessions,
    FaultMonitor,
    HourlyRates,
    OpenCallbacks,
)
from dialtone.streaming.stages import StreamingIngest, StreamingLoad
from dialtone.synthetic.calls import to_raw_calls
from dialtone.synthetic.damage import DamageRates

_QUERY_PACKAGES = (
    "analytics",
    "cleaning",
    "loading",
    "models",
    "plans",
    "reports",
    "streaming",
    "synthetic",
    "validation",
)

# Each streaming job, and the schema of the Parquet files that it watches for.
_STREAMS = {
    "ingest": (StreamingIngest, schema.CALL_LOGS),
    "load": (StreamingLoad, schema.CLEAN_RECORDS),
    "hourly-rates": (HourlyRates, schema.CALL_LOGS),
    "fault-monitor": (FaultMonitor, schema.CALL_LOGS),
    "agent-sessions": (AgentSessions, schema.CALLS),
    "open-callbacks": (OpenCallbacks, schema.CALLS),
}

_MAX_DISPLAY_ROWS = 100


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of a ``queries`` module, by name."""
    modules = [
        importlib.import_module(f"dialtone.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show(rows: DataFrame, title: str = "") -> None:
    print(title)
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_reports(saved: dict[str, DataFrame]) -> None:
    for name, report in saved.items():
        _show(report, name)


def _write_or_show(rows: DataFrame, save_to: str | None) -> None:
    if save_to:
        rows.write.parquet(save_to)
    else:
        _show(rows)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a damaged test feed."""
    rates = DamageRates(args.malformed_rate, args.missing_rate, args.duplicate_rate)
    if args.warehouse:
        calls = to_raw_calls(Warehouse(spark, args.warehouse).calls.read())
        feed = write_feed(calls, args.output, rates, args.seed)
    else:
        feed = run_generate(spark, args.output, args.records, rates, args.seed)
    if args.array:
        feed.save_as_array(files.join_path(args.output, "delivery"))
    _show(feed.summary, feed.path)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate raw records; write the valid ones, the quarantine and run logs."""
    logs = run_ingest(spark, args.input, args.output, args.layout).read_logs()
    counts = [
        F.sum(name).alias(name)
        for name in ("total_records", "valid_count", "invalid_count")
    ]
    _show(logs.agg(F.count("*").alias("files"), *counts))
    reasons = logs.select(F.explode("failure_breakdown").alias("category", "reasons"))
    _show(
        reasons.groupBy("category")
        .agg(F.sum("reasons").alias("reasons"))
        .orderBy("category")
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover raw records whose faults are trivial."""
    output = run_repair(spark, args.input, args.output)
    _show(output.report.groupBy("recovered").count(), output.recovered_path)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair a quarantine and load the recovered calls into the warehouse."""
    _show(
        run_recovery(args.input, Warehouse(spark, args.warehouse))
        .groupBy("replaced")
        .count()
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one version of each valid call and derive its report columns."""
    for name, value in asdict(run_clean(spark, args.input, args.output)).items():
        print(f"{name}: {value}")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert clean records and run logs into the warehouse."""
    _show(run_load(args.input, args.logs, Warehouse(spark, args.warehouse)))


def _journal_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a Parquet table of clean records so that each load_date can be rolled back."""
    records = spark.read.parquet(
        files.require_exists(spark, args.input, "clean records")
    )
    LoadJournal(Warehouse(spark, args.warehouse)).load(records)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withdraw one date's batch of journal-load, keeping later corrections."""
    outcomes = LoadJournal(Warehouse(spark, args.warehouse)).roll_back(args.load_date)
    _show(outcomes.groupBy("action").count())


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the six standing reports as CSV."""
    _show_reports(run_reports(Warehouse(spark, args.warehouse), args.output))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the whole calls table as CSV."""
    _show(
        run_export(Warehouse(spark, args.warehouse), args.output).orderBy("call_date")
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, clean, load and report in one job."""
    _show_reports(run_all(args.input, Warehouse(spark, args.warehouse), args.output))


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, clean and load only the files that are not finished yet."""
    print(
        f"files loaded: {run_incremental(args.input, Warehouse(spark, args.warehouse))}"
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over a folder into which Parquet files arrive."""
    job, columns = _STREAMS[args.job]
    arrivals = spark.readStream.schema(columns).option("recursiveFileLookup", True)
    stream = arrivals.parquet(files.require_exists(spark, args.input, "input"))
    job(spark, args.output).start(stream, args.every).awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the tables calls and ingestion_log."""
    _write_or_show(Warehouse(spark, args.warehouse).sql(args.statement), args.save_to)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a dataset or warehouse folder."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.save_to)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each sets ``command`` to the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="dialtone", description="Call records on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *locations: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for location in locations:
            sub.add_argument(f"--{location}", required=True, metavar="PATH")
        return sub

    generate = add(_generate, "output")
    origin = generate.add_mutually_exclusive_group()
    origin.add_argument(
        "--records", type=int, default=500, help="invent a feed of this size"
    )
    origin.add_argument(
        "--warehouse", metavar="PATH", help="damage these stored calls instead"
    )
    generate.add_argument(
        "--array", action="store_true", help="also write one JSON array file"
    )
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for kind, rate in asdict(DamageRates()).items():
        generate.add_argument(f"--{kind}-rate", type=float, default=rate)

    add(_ingest, "input", "output").add_argument("--layout", choices=LAYOUTS)
    add(_repair, "input", "output")
    add(_recover, "input", "warehouse")
    add(_clean, "input", "output")
    add(_load, "input", "logs", "warehouse")
    add(_journal_load, "input", "warehouse")
    add(_roll_back, "warehouse").add_argument("load_date", type=date.fromisoformat)
    add(_report, "warehouse", "output")
    add(_export, "warehouse", "output")
    add(_run, "input", "warehouse", "output")
    add(_catch_up, "input", "warehouse")

    stream = add(_stream, "input", "output")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    sql = add(_sql, "warehouse")
    query = add(_query, "data")
    sql.add_argument("statement")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    for sub in (sql, query):
        sub.add_argument(
            "--save-to", metavar="PATH", help="write all rows to a new Parquet folder"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    args = build_parser().parse_args(arguments)
    try:
        args.command(build_session(), args)
    except (FileNotFoundError, ValueError) as problem:
        return _fail(str(problem))
    except (PySparkException, Py4JJavaError) as problem:
        # Bad input that a task found arrives buried in a Java stack trace.
        if complaint := re.search(
            r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE", str(problem), re.S
        ):
            return _fail(complaint[1])
        raise
    return 0


def _fail(message: str) -> int:
    print(f"dialtone: {message}", file=sys.stderr)
    return 1
