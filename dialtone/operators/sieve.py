"""Bloom filtering to avoid shuffling wide rows when only a few of their keys are needed.

The filter is stored as a table of 64-bit words that is small enough to broadcast. It has no false
negatives, but its false positive rate grows with the number of keys. It must be followed by an
exact join or aggregation, so that results never depend on the filter.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.operators.skew import key_hash
from dialtone.session import materialize_table

# The bit array is at most 4 MiB. Each key sets three bits in a single word.
_NUM_WORDS = 1 << 19
_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class KeySieve:
    """A Bloom filter over ``keys``. Key types must match between the build and probe sides."""

    keys: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "KeySieve":
        """Eagerly build a filter from the keys in ``df``."""
        return cls(keys, _build_bloom_words(df.select(key_hash(keys).alias("hash"))))

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> "KeySieve":
        """Eagerly build a filter from the duplicate keys in ``df``. Null counts as a value."""
        hash_counts = df.groupBy(key_hash(keys).alias("hash")).count()
        return cls(keys, _build_bloom_words(hash_counts.filter(F.col("count") > 1)))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Each result rescans ``df``."""
        word_index, mask = _place(key_hash(self.keys))
        join_cond = [
            word_index == F.col("_word"),
            F.col("_bits").bitwiseAND(mask) == mask,
        ]
        words = F.broadcast(self.words)
        return df.join(words, join_cond, "left_semi"), df.join(
            words, join_cond, "left_anti"
        )


def _build_bloom_words(hashes: DataFrame) -> DataFrame:
    word_index, mask = _place(F.col("hash"))
    return materialize_table(
        hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )


def _place(hash_col: Column) -> tuple[Column, Column]:
    positions = [
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return F.pmod(hash_col, F.lit(_NUM_WORDS)), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )
