"""Repair invalid values with an unambiguous fix, such as ``"hindi "`` or a quoted ``"true"``."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.json_text import json_string, json_type
from dialtone.functions.lists import join_matching_names
from dialtone.operators.columns import with_columns_once
from dialtone.schema import ALLOWED_VALUES, CALL_FIELDS
from dialtone.session import materialize_table
from dialtone.validation.fields import typed_call_fields, with_call_fields
from dialtone.validation.rules import has_rule_violations, with_rule_violations
from dialtone.validation.verdicts import check_records


def repair_records(raw: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Return the records with rule violations, repaired where possible and revalidated.

    Adds the repaired, typed call fields, ``repaired_fields``, the remaining ``faults`` and
    ``recovered``. A record is recovered if it is now the first valid one for a call that had none.
    ``accepted`` optionally lists each ``call_id`` that has a valid record outside ``raw``.
    """
    checked = materialize_table(
        check_records(raw).select(
            "call_id",
            F.when(
                has_rule_violations(), F.struct("seq", "input_file", "payload")
            ).alias("faulty"),
        )
    )
    invalid = checked.filter(F.col("faulty").isNotNull()).select("faulty.*")
    repaired = materialize_table(
        with_rule_violations(_apply_repairs(with_call_fields(invalid))).select(
            *invalid.columns, *typed_call_fields(), "repaired_fields", "faults"
        )
    )
    valid_ids = checked.filter(F.col("faulty").isNull()).select("call_id")
    if accepted is not None:
        valid_ids = valid_ids.union(accepted.select("call_id"))
    recovered = (
        repaired.filter(~has_rule_violations())
        .groupBy("call_id")
        .agg(F.min("seq").alias("seq"))
        .join(valid_ids.distinct(), "call_id", "anti")
        .select("seq", F.lit(True).alias("recovered"))
    )
    return repaired.join(recovered, "seq", "left").fillna({"recovered": False})


def _apply_repairs(parsed: DataFrame) -> DataFrame:
    repairs = {field: _match_allowed_value(field) for field in ALLOWED_VALUES}
    repairs["amount_promised"] = _parse_quoted_value(
        "amount_promised", r"\A[0-9]+\z", "double"
    )
    repairs["retry_flag"] = _parse_quoted_value(
        "retry_flag", r"\A(?:true|false)\z", "boolean"
    )

    fixed = {
        field: F.col(f"_fixed_{field}") for field in CALL_FIELDS if field in repairs
    }
    return (
        with_columns_once(
            parsed, {f"_fixed_{field}": value for field, value in repairs.items()}
        )
        .withColumns(
            {field: F.coalesce(value, field) for field, value in fixed.items()}
        )
        .withColumns(
            {
                "amount_promised_type": json_type(F.col("amount_promised")),
                "retry_flag_type": json_type(F.col("retry_flag")),
                "repaired_fields": join_matching_names(
                    {f: v.isNotNull() for f, v in fixed.items()}
                ),
            }
        )
    )


def _match_allowed_value(field: str) -> Column:
    """Map an invalid value to an allowed one, ignoring surrounding spaces and ASCII case.

    Returns null if the value is already valid or has no match.
    """
    allowed = ALLOWED_VALUES[field]
    lookup = F.create_map(
        *[F.lit(text) for value in allowed for text in (value.lower(), value)]
    )
    normalized = F.translate(
        F.trim(field), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(~F.col(field).isin(*allowed), F.try_element_at(lookup, normalized))


def _parse_quoted_value(field: str, pattern: str, data_type: str) -> Column:
    """Parse a JSON string matching ``pattern`` into a ``data_type`` variant, or return null."""
    text = json_string(F.col(field))
    return F.when(text.rlike(pattern), text.cast(data_type).cast("variant"))
