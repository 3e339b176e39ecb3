"""ISO-8601 parsing and formatting, and wall-clock timestamp arithmetic.

All helpers operate on ``timestamp_ntz`` with casts and plain interval arithmetic. ``date_format``,
``date_trunc`` and ``timestamp_diff`` use the session time zone, so they return incorrect results
for timestamps that fall into one of its daylight-saving gaps.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

IST_MINUTES = 330
IST_SUFFIX = "+05:30"

# Accepted formats. A plain cast is too lenient: it accepts '2026', '2026-7-8' and padded text.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_OFFSET = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A({_DATE}(?:\z|[T ]{_TIME}))(?:{_OFFSET})?\z"
_ISO_DATE = rf"\A{_DATE}\z"


def seconds(count: int | Column) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr("INTERVAL 1 SECOND") * count


def minutes(count: int | Column) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` as a wall-clock literal, independent of the Python or session time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def written_clock(text: Column) -> Column:
    """Parse ISO text as ``timestamp_ntz``, ignoring its offset; null if malformed or invalid."""
    # A non-match must yield null, not an empty string: every failed cast incurs an exception.
    return F.get(F.regexp_extract_all(text, F.lit(_ISO_TIME), 1), 0).try_cast(
        "timestamp_ntz"
    )


def written_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` text as a date; null for anything else."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def written_offset(text: Column) -> Column:
    """Parse the UTC offset of well-formed ISO text as an interval; zero for ``Z`` or no offset."""
    sign = F.substring(text, -6, 1)
    abs_minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    has_offset = sign.isin("+", "-") & (F.substring(text, -3, 1) == ":")
    return minutes(
        F.when(
            has_offset, abs_minutes * F.when(sign == "-", -1).otherwise(1)
        ).otherwise(0)
    )


def utc_to_ist(timestamp: Column) -> Column:
    """Convert a timestamp from UTC to IST."""
    return timestamp + minutes(IST_MINUTES)


def ist_to_utc(timestamp: Column) -> Column:
    """Convert a timestamp from IST to UTC."""
    return timestamp - minutes(IST_MINUTES)


def format_iso_timestamp(timestamp: Column, suffix: str = "") -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, then six fractional digits if nonzero, then ``suffix``."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    dot_position = F.instr(text, ".")
    width = F.when(dot_position > 0, dot_position + 6).otherwise(F.length(text))
    return F.concat(F.rpad(text, width, "0"), F.lit(suffix))


def whole_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, truncated toward zero."""
    return interval.cast("long")


def exact_seconds(interval: Column) -> Column:
    """Convert an interval to decimal seconds with microsecond precision."""
    return interval.cast("decimal(18,6)")


def to_ordinal_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the start of year 1, for use as a sort key."""
    return whole_seconds(timestamp - timestamp_ntz_literal(datetime.min))


def floor_timestamp(timestamp: Column, step_minutes: int) -> Column:
    """Round ``timestamp`` down to the start of its ``step_minutes`` period, aligned to midnight."""
    periods = F.floor(to_ordinal_seconds(timestamp) / (60 * step_minutes))
    return timestamp_ntz_literal(datetime.min) + minutes(periods * step_minutes)
