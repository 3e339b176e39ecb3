"""Build well-formed raw calls, either synthetic or converted from stored calls to source format."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.calls import reported_promise_amount
from dialtone.functions.draws import DEFAULT_SEED, ticket, uniform_choice, uniform_int
from dialtone.functions.times import (
    timestamp_ntz_literal,
    format_iso_timestamp,
    ist_to_utc,
    seconds,
)
from dialtone.schema import ALLOWED_VALUES, CALL_FIELDS, TIME_FIELDS

# Generation parameters for synthetic calls. Ranges are inclusive.
LATEST_START = datetime(2026, 7, 18, 10, 0, 0)
START_DAYS_BACK = 30
DURATION_SECONDS = (10, 900)
AGENT_NUMBERS = (1, 100)
MOBILE_NUMBERS = (6_000_000_000, 9_999_999_999)
PROMISE_ELIGIBLE_OUTCOMES = ("connected", "callback_requested")
PROMISE_PERCENT = 60
PROMISE_RUPEES = (500, 50_000)


def generate_calls(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` valid calls. Each row depends only on the seed and its row number."""

    def row_hash(purpose: str) -> Column:
        return ticket(seed, purpose, "id")

    age_seconds = uniform_int(row_hash("start"), 0, START_DAYS_BACK * 86_400)
    start = timestamp_ntz_literal(LATEST_START) - seconds(age_seconds)
    categories = {
        f: uniform_choice(row_hash(f), values) for f, values in ALLOWED_VALUES.items()
    }
    has_promise = categories["call_outcome"].isin(*PROMISE_ELIGIBLE_OUTCOMES) & (
        uniform_int(row_hash("promise"), 1, 100) <= PROMISE_PERCENT
    )
    amount_rupees = F.bround(uniform_int(row_hash("amount"), *PROMISE_RUPEES), -2)
    fields = {
        "call_id": F.format_string("CALL_%05d", "id"),
        "agent_id": F.format_string(
            "AGT_%03d", uniform_int(row_hash("agent"), *AGENT_NUMBERS)
        ),
        "customer_phone": F.concat(
            F.lit("+91"), uniform_int(row_hash("phone"), *MOBILE_NUMBERS)
        ),
        "start_time": format_iso_timestamp(start),
        "end_time": format_iso_timestamp(
            start + seconds(uniform_int(row_hash("length"), *DURATION_SECONDS))
        ),
        **categories,
        "amount_promised": F.when(has_promise, amount_rupees.cast("double")),
        "retry_flag": uniform_choice(row_hash("retry"), (True, False)),
    }
    return spark.range(1, count + 1).withColumns(fields).select(*CALL_FIELDS)


def to_raw_calls(calls: DataFrame) -> DataFrame:
    """Restore the ten raw call fields, with UTC timestamp strings and imputed amounts nulled."""
    times = {
        field: format_iso_timestamp(ist_to_utc(F.col(field))) for field in TIME_FIELDS
    }
    return calls.withColumns(
        {**times, "amount_promised": reported_promise_amount()}
    ).select(*CALL_FIELDS)
