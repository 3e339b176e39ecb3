"""Schemas for each pipeline stage and allowed values for the categorical fields."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed values for the three categorical fields.
ALLOWED_VALUES = {
    "call_outcome": ("connected", "no_answer", "dropped", "callback_requested"),
    "language": ("Hindi", "English", "Marathi"),
    "disposition_code": ("PTP", "RTP", "WN", "NI", "DNC", "BUSY", "SWITCHED_OFF"),
}

# Call duration buckets, shortest first.
DURATION_BUCKETS = ("short", "medium", "long")


def table_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The ten call fields sent by source systems; timestamps are ISO-8601 strings.
REPORTED_CALL = table_schema(
    call_id=StringType(),
    agent_id=StringType(),
    customer_phone=StringType(),
    start_time=StringType(),
    end_time=StringType(),
    call_outcome=StringType(),
    language=StringType(),
    disposition_code=StringType(),
    amount_promised=DoubleType(),
    retry_flag=BooleanType(),
)
CALL_FIELDS = tuple(REPORTED_CALL.names)
REQUIRED_FIELDS = tuple(name for name in CALL_FIELDS if name != "amount_promised")
TIME_FIELDS = ("start_time", "end_time")

# Intermediate schema for cleaned calls, with timestamps and the date as strings.
CLEAN_CALL = table_schema(
    REPORTED_CALL,
    call_duration_seconds=LongType(),
    call_hour=IntegerType(),
    call_date=StringType(),
    is_weekend=BooleanType(),
    duration_bucket=StringType(),
    is_amount_imputed=BooleanType(),
)

# Warehouse table schema. Timestamps are timezone-naive and represent IST local time.
_STORED_TYPES = {
    "start_time": TimestampNTZType(),
    "end_time": TimestampNTZType(),
    "call_date": DateType(),
}
CALLS = table_schema(
    **{f.name: _STORED_TYPES.get(f.name, f.dataType) for f in CLEAN_CALL}
)
CALL_COLUMNS = tuple(CALLS.names)

# ``seq`` is the arrival order. It may have gaps, and determines which record deduplication keeps.
_SEQ_SCHEMA = table_schema(seq=LongType())

CALL_LOGS = table_schema(
    _SEQ_SCHEMA,
    input_file=StringType(),
    received_at=TimestampNTZType(),
    payload=StringType(),
)
VALID_RECORDS = table_schema(_SEQ_SCHEMA, REPORTED_CALL, notes=StringType())
CLEAN_RECORDS = table_schema(
    _SEQ_SCHEMA, table_schema(load_date=DateType()), CLEAN_CALL, notes=StringType()
)
RUN_LOGS = table_schema(_SEQ_SCHEMA, payload=StringType())

QUARANTINE = table_schema(
    _SEQ_SCHEMA,
    input_file=StringType(),
    call_id=StringType(),
    payload=StringType(),
    validation_errors=ArrayType(StringType()),
)
RUN_LOG = table_schema(
    run_timestamp=TimestampNTZType(),
    input_file=StringType(),
    total_records=LongType(),
    valid_count=LongType(),
    invalid_count=LongType(),
    failure_breakdown=MapType(StringType(), LongType()),
)
INGESTION_LOG = table_schema(
    run_timestamp=TimestampNTZType(),
    input_file=StringType(),
    records_processed=LongType(),
    valid_count=LongType(),
    rejected_count=LongType(),
)
