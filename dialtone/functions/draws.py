"""Deterministic random values that depend only on a seed, a salt and the row key.

``F.rand`` depends on a row's position in its partition, so results can change between clusters and
even on task retry. A hash of the row key is stable.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def ticket(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Hash the key columns to a uniform 64-bit value, independent across seeds and salts."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *key_columns)


def uniform_int(hash_value: Column, low: int, high: int) -> Column:
    """Map a hash from :func:`ticket` to an integer between ``low`` and ``high``, inclusive."""
    return F.pmod(hash_value, F.lit(high - low + 1)) + low


def uniform_choice(hash_value: Column, values: Sequence[str | bool]) -> Column:
    """Map a hash from :func:`ticket` to one of ``values``."""
    return F.lit(list(values))[uniform_int(hash_value, 0, len(values) - 1).cast("int")]
