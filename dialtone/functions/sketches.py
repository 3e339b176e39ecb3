"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8% and use at most 16 KiB per sketch.
_REGISTER_BITS = 14


def distinct_sketch(column: Column | str) -> Column:
    """Build a HyperLogLog sketch, hashing first so that nulls and empty strings are not skipped."""
    return F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS)
