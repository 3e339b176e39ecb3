"""Validation and deduplication of raw records.

Within a run, the first record for a call id that has no rule violations is accepted. Every later
record with that id is a duplicate, whether or not it passes the rules. An earlier invalid record
never causes a valid one to be rejected.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.lists import format_reasons
from dialtone.operators.ordered import OrderedGroups, least, ordered_groups
from dialtone.operators.ranking import max_row_per_key, invert_order
from dialtone.operators.sieve import KeySieve
from dialtone.schema import CALL_FIELDS
from dialtone.session import cached
from dialtone.validation.fields import typed_call_fields, with_call_fields
from dialtone.validation.rules import Rule, has_rule_violations, with_rule_violations

# Each input file is a separate run, so a call id can be accepted once per file.
_DEDUP_KEYS = ("input_file", "call_id")


def check_records(
    raw: DataFrame, rules: Sequence[Rule] | None = None, on_demand: bool = False
) -> DataFrame:
    """Add ``is_object``, the ten typed call fields and rule violations (``faults``); no shuffle.

    ``on_demand`` returns the same rows, but avoids computing unused columns for callers that read
    the result only once.
    """
    checked_df = with_rule_violations(
        with_call_fields(raw, on_demand=on_demand), rules, on_demand
    )
    return checked_df.select(*raw.columns, "is_object", *typed_call_fields(), "faults")


def validate(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Check every record, then add ``validation_errors`` and ``is_valid``, in one shuffle."""
    return _flag_duplicates(_group_by_dedup_keys(check_records(raw, rules), raw))


@contextmanager
def validated(
    raw: DataFrame, fields: Sequence[str] = CALL_FIELDS
) -> Iterator[DataFrame]:
    """Yield the :func:`validate` results with the given call ``fields``, cached for the block.

    Every record is parsed once and cached in its input partition. Only records whose id may be
    duplicated within their file are shuffled.
    """
    columns = dict.fromkeys(["seq", *_DEDUP_KEYS, "payload", *fields, "faults"])
    with cached(check_records(raw).select(*columns)) as checked_df:
        candidates_df, unique_df = KeySieve.of_repeats(checked_df, _DEDUP_KEYS).split(
            checked_df
        )
        groups = ordered_groups(candidates_df, _DEDUP_KEYS, ["seq"])
        with cached(_flag_duplicates(groups).drop("accepted")) as flagged_df:
            yield with_validation_result(unique_df, F.lit(False)).unionByName(
                flagged_df
            )


def _group_by_dedup_keys(checked_df: DataFrame, raw: DataFrame) -> OrderedGroups:
    keys_df = with_call_fields(raw, ["call_id"])
    return ordered_groups(
        checked_df, _DEDUP_KEYS, ["seq"], raw.count(), shaped_like=keys_df
    )


def _flag_duplicates(groups: OrderedGroups) -> DataFrame:
    windowed_df = groups.before(
        accepted=least(F.when(~has_rule_violations(), F.col("seq")))
    ).rows
    return with_validation_result(windowed_df, F.col("accepted").isNotNull())


def with_validation_result(checked_df: DataFrame, is_duplicate: Column) -> DataFrame:
    """Add ``validation_errors`` (rule violations, then any duplicate error) and ``is_valid``."""
    duplicate_error = F.concat(F.lit("duplicate call_id: "), "call_id")
    errors = F.when(is_duplicate, F.array_append("faults", duplicate_error)).otherwise(
        F.col("faults")
    )
    return checked_df.withColumns(
        {"validation_errors": errors, "is_valid": F.size(errors) == 0}
    )


def build_validation_report(results_df: DataFrame) -> DataFrame:
    """Return one row per record with its source, validation status and any errors."""
    errors = format_reasons("validation_errors").alias("validation_errors")
    return results_df.select("seq", "input_file", "call_id", "is_valid", errors)


def get_accepted_calls(raw: DataFrame) -> DataFrame:
    """Return the typed valid records; cheaper than :func:`validate`, which keeps rejected ones."""
    columns = ["seq", "input_file", *CALL_FIELDS]
    passing_df = check_records(raw).filter(~has_rule_violations()).select(*columns)
    return max_row_per_key(passing_df, _DEDUP_KEYS, invert_order("seq")).select(
        *columns
    )


def find_duplicate_records(raw: DataFrame) -> DataFrame:
    """Return each record rejected as a duplicate, with the ``seq`` of the accepted record."""
    # Comparing SHA-256 digests keeps the payloads out of the shuffle.
    checked_df = check_records(raw).select(
        "seq",
        *_DEDUP_KEYS,
        has_rule_violations().alias("has_own_faults"),
        F.sha2("payload", 256).alias("digest"),
    )
    accepted = least(F.when(~F.col("has_own_faults"), F.struct("seq", "digest")))
    return (
        _group_by_dedup_keys(checked_df, raw)
        .before(accepted=accepted)
        .rows.filter(F.col("accepted").isNotNull())
        .select(
            "seq",
            *_DEDUP_KEYS,
            F.col("accepted.seq").alias("accepted_seq"),
            "has_own_faults",
            (F.col("digest") == F.col("accepted.digest")).alias("is_exact_copy"),
        )
    )
