"""Record-level validation rules.

A rule is a pair of column expressions over the parsed fields, so adding one needs no UDF::

    call_rules() + [Rule("amount_promised", "negative amount", amount < 0)]

The category strings are part of the output contract: run logs group their counts by them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.lists import filter_non_empty
from dialtone.functions.times import written_offset
from dialtone.operators.columns import with_columns_once
from dialtone.schema import ALLOWED_VALUES, REQUIRED_FIELDS, TIME_FIELDS
from dialtone.validation.fields import wall_clock_time_of, json_type_of


@dataclass(frozen=True)
class Rule:
    """A check on ``subject`` that fails when ``broken`` is true. Its reason includes ``value``."""

    subject: str
    category: str
    broken: Column
    value: Column | None = None

    @property
    def reason(self) -> Column:
        """``<category>`` or ``<category>: <value>`` if the rule is violated, otherwise null."""
        if self.value is None:
            return F.when(self.broken, self.category)
        return F.when(self.broken, F.concat(F.lit(f"{self.category}: "), self.value))


def get_reason_category(reason: Column | str) -> Column:
    """Extract the category from a failure reason: the text before the first colon."""
    return F.substring_index(reason, ":", 1)


def presence_rules() -> list[Rule]:
    """Require a value in every field except the amount. False, 0 and whitespace count as values."""
    return [Rule(f, "missing field", _is_missing(f), F.lit(f)) for f in REQUIRED_FIELDS]


def _is_missing(field: str) -> Column:
    is_empty = F.coalesce(F.col(field).cast("string"), F.lit("")) == ""
    # Check the type first: casting a variant to string is slow, and nearly every flag is a boolean.
    return (
        (json_type_of(field) != "boolean") & is_empty
        if field == "retry_flag"
        else is_empty
    )


def type_rules() -> list[Rule]:
    """Require a JSON boolean for the flag and a number or boolean for the amount. Nulls pass."""
    is_valid_flag = json_type_of("retry_flag").isin("absent", "null", "boolean")
    is_valid_amount = json_type_of("amount_promised").isin(
        "absent", "null", "boolean", "number"
    )
    return [
        Rule("retry_flag", "retry_flag is not a boolean", ~is_valid_flag),
        Rule("amount_promised", "amount_promised is not a number", ~is_valid_amount),
    ]


def category_rules() -> list[Rule]:
    """Require outcome, language and disposition to match an allowed value exactly. Nulls pass."""
    return [
        Rule(field, f"invalid {field}", ~F.col(field).isin(*allowed), F.col(field))
        for field, allowed in ALLOWED_VALUES.items()
    ]


def time_rules() -> list[Rule]:
    """Require well-formed timestamps, with the end after the start in UTC. Nulls pass."""
    format_rules = [
        Rule(
            field,
            f"malformed {field}",
            wall_clock_time_of(field).isNull(),
            F.col(field),
        )
        for field in TIME_FIELDS
    ]
    wall_clock_diff = wall_clock_time_of("end_time") - wall_clock_time_of("start_time")
    offset_diff = written_offset(F.col("end_time")) - written_offset(
        F.col("start_time")
    )
    order_rule = Rule(
        "order", "end_time is not after start_time", wall_clock_diff <= offset_diff
    )
    return [*format_rules, order_rule]


def call_rules() -> list[Rule]:
    """Return all rules in the order their violations are reported."""
    return [*presence_rules(), *type_rules(), *category_rules(), *time_rules()]


def with_rule_violations(
    parsed: DataFrame, rules: Sequence[Rule] | None = None, on_demand: bool = False
) -> DataFrame:
    """Add ``faults``, an array of failure reasons. Rules are evaluated without short-circuiting."""
    reasons = [rule.reason for rule in rules or call_rules()]
    return with_columns_once(parsed, {"faults": filter_non_empty(*reasons)}, on_demand)


def has_rule_violations() -> Column:
    """Return whether a record violates any record-level rule."""
    return F.size("faults") > 0


def explode_rule_violations(parsed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per record and violated rule, with the rule's ``subject`` and ``reason``."""
    results = [
        F.struct(F.lit(rule.subject).alias("subject"), rule.reason.alias("reason"))
        for rule in rules
    ]
    return parsed.select("*", F.inline(F.array(*results))).filter(
        F.col("reason").isNotNull()
    )
