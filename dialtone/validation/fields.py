"""Extract call fields from raw JSON payloads in a single parse, preserving their JSON types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.json_text import (
    restore_number_notation,
    json_type,
    parse_strict,
)
from dialtone.functions.times import written_clock
from dialtone.operators.columns import with_columns_once
from dialtone.schema import CALL_FIELDS, TIME_FIELDS

# Only in these fields could a string be mistaken for a valid value of another type: "true" is not
# a boolean and "500" is not a number. In the other fields, a serialized number, array or object
# never matches an allowed value or a timestamp.
_VARIANT_FIELDS = ("amount_promised", "retry_flag")

# Codegen emits one method per step, and the JVM does not JIT-compile methods over 8,000 bytes.
_FIELDS_PER_STEP = 5


def json_type_of(field: str) -> Column:
    """Return the JSON type column that :func:`with_call_fields` adds for the amount or flag."""
    return F.col(f"{field}_type")


def wall_clock_time_of(field: str) -> Column:
    """Return the start or end wall-clock time parsed by :func:`with_call_fields`, or null."""
    return F.col(f"{field}_clock")


def with_call_fields(
    raw: DataFrame, fields: Sequence[str] = CALL_FIELDS, on_demand: bool = False
) -> DataFrame:
    """Add ``is_object`` and the top-level ``fields`` of each ``payload`` to a batch or stream.

    The amount and the retry flag are variants. The other fields are strings: JSON strings are kept
    as is, and other values become compact JSON. Fields are null if the payload is not an object.
    """
    field_types = ",".join(
        f"{f}:{'variant' if f in _VARIANT_FIELDS else 'string'}" for f in fields
    )
    record = F.col("_record")
    parsed = raw.withColumn(
        "_record", parse_strict(F.col("payload"), f"struct<{field_types}>")
    )
    columns = {"is_object": record.isNotNull()}
    for index, field in enumerate(fields):
        if index and index % _FIELDS_PER_STEP == 0:
            parsed = with_columns_once(parsed, columns, on_demand)
            columns = {}
        columns[field] = record[field]
        if field in _VARIANT_FIELDS:
            columns[f"{field}_type"] = json_type(record[field])
        else:
            columns[field] = restore_number_notation(
                record[field], F.col("payload"), field
            )
        if field in TIME_FIELDS:
            columns[f"{field}_clock"] = written_clock(record[field])
    return with_columns_once(parsed, columns, on_demand).drop("_record")


def typed_call_fields() -> list[Column]:
    """Return the ten typed call fields of a valid record. An amount of ``true`` is cast to 1."""
    typed = {
        "amount_promised": F.col("amount_promised").try_cast("double"),
        "retry_flag": F.col("retry_flag").try_cast("boolean"),
    }
    return [typed.get(field, F.col(field)).alias(field) for field in CALL_FIELDS]
