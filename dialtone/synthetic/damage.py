"""Corrupt an exact number of valid records to test how ingest handles them.

Each step takes a condition from :mod:`dialtone.operators.sampling` that selects the rows to
corrupt. The record's unique ``key`` and the seed determine how each one is corrupted.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.draws import DEFAULT_SEED, ticket, uniform_choice
from dialtone.operators.sampling import pick_exactly, shuffle_rows, sample_size
from dialtone.schema import CALL_FIELDS, TIME_FIELDS
from dialtone.session import run_concurrently

# Cases covered: out of range, day first, slash-separated, free text, empty, invalid UTC offset.
MALFORMED_TIMESTAMPS = (
    "2026-13-01T25:61:00",
    "18-07-2026 10:00:00",
    "2026/07/18 10:00",
    "not_a_timestamp",
    "",
    "2026-07-18T10:00:00+ZZ",
)

_NULLABLE_FIELDS = tuple(field for field in CALL_FIELDS if field != "call_id")


@dataclass(frozen=True)
class DamageRates:
    """The rate of each corruption type as a fraction of the final feed, including duplicates."""

    malformed: float = 0.03
    missing: float = 0.15
    duplicate: float = 0.05

    def __post_init__(self) -> None:
        if not 0 <= self.duplicate <= 0.5:
            raise ValueError(
                "A record is copied at most once, so at most half a feed is copies."
            )

    def copies_for(self, num_originals: int) -> int:
        """Return how many duplicates to add to ``num_originals`` rows to reach the target rate."""
        rate = Fraction(str(self.duplicate))
        return math.floor(num_originals * rate / (1 - rate))


def break_times(
    records: DataFrame, key: str, picked: Column, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replace the start or end time of each sampled record with one of ``MALFORMED_TIMESTAMPS``."""
    target_field = F.when(
        picked, uniform_choice(ticket(seed, "which time", key), TIME_FIELDS)
    )
    malformed = uniform_choice(ticket(seed, "which text", key), MALFORMED_TIMESTAMPS)
    return records.withColumns(
        {
            f: F.when(target_field == f, malformed).otherwise(F.col(f))
            for f in TIME_FIELDS
        }
    )


def blank_fields(
    records: DataFrame, key: str, picked: Column, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Null one field other than ``call_id`` per sampled record and name it in ``nulled_field``."""
    target_field = F.when(
        picked, uniform_choice(ticket(seed, "which field", key), _NULLABLE_FIELDS)
    )
    return records.withColumn("nulled_field", target_field).withColumns(
        {
            f: F.when(~F.col("nulled_field").eqNullSafe(f), F.col(f))
            for f in _NULLABLE_FIELDS
        }
    )


def add_copies(records: DataFrame, picked: Column) -> DataFrame:
    """Duplicate the sampled records. ``copy_no`` is 0 for originals and 1 for duplicates."""
    return records.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), picked.cast("int")))
    )


def build_dirty_feed(
    calls: DataFrame,
    rates: DamageRates = DamageRates(),
    seed: int = DEFAULT_SEED,
    num_duplicates: int | None = None,
) -> DataFrame:
    """Corrupt, duplicate and shuffle calls with unique IDs into a feed numbered by ``seq``.

    Duplicates are added after corruption, so a corrupted record may appear twice.
    ``num_duplicates`` overrides the duplicate count when the feed must have an exact size.
    """
    num_originals = calls.count()
    num_duplicates = (
        rates.copies_for(num_originals) if num_duplicates is None else num_duplicates
    )
    sizes = {
        "broken time": sample_size(num_originals + num_duplicates, rates.malformed),
        "blank field": sample_size(num_originals + num_duplicates, rates.missing),
        "copy": num_duplicates,
    }
    samplers = [
        partial(pick_exactly, calls, "call_id", n, seed, kind)
        for kind, n in sizes.items()
    ]
    should_malform, should_null, should_duplicate = run_concurrently(
        calls.sparkSession, *samplers
    )
    corrupted = (
        calls.transform(break_times, "call_id", should_malform, seed)
        .transform(blank_fields, "call_id", should_null, seed)
        .transform(add_copies, should_duplicate)
    )
    return shuffle_rows(corrupted, ["call_id", "copy_no"], "seq", seed).select(
        "seq", *CALL_FIELDS
    )
