"""Business definitions shared by reports, as expressions over the calls table."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_connected() -> Column:
    """True if the customer was reached."""
    return F.col("call_outcome") == "connected"


def is_callback() -> Column:
    """True if the customer requested a callback."""
    return F.col("call_outcome") == "callback_requested"


def is_long() -> Column:
    """True if the call lasted over five minutes."""
    return F.col("duration_bucket") == "long"


def is_promise_to_pay() -> Column:
    """True if the agent recorded a promise to pay, with or without an amount."""
    return F.col("disposition_code") == "PTP"


def is_do_not_call() -> Column:
    """True if the customer asked not to be called again."""
    return F.col("disposition_code") == "DNC"


def reported_promise_amount() -> Column:
    """Return the reported amount, or null where cleaning imputed a zero."""
    return F.when(~F.col("is_amount_imputed"), F.col("amount_promised"))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * (F.col(part) if isinstance(part, str) else part), total)


def rate_pct(part: Column | str, total: Column | str) -> Column:
    """Return a percentage for reports, rounded half up to two decimals."""
    return F.round(percent(part, total), 2)
