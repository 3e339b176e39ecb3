"""Running aggregates over ordered groups of any size.

A window sorts each group in one task, so a hot key such as a placeholder phone or a stuck call id
creates a straggler. Here, oversized groups are range-partitioned into slices by their sort order.
Each slice runs its own window, and a small table of partial aggregates carries state across slice
boundaries. Without hot groups the plan is an ordinary window with one shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dialtone.operators.columns import with_columns_once
from dialtone.operators.skew import key_hash, probe

_SLICE_COLUMN = "_slice"
_CROSS_SLICE_PREFIX = "_far_"
_BOUNDARY_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Measure:
    """An aggregate that can be computed per slice and merged. Null values are ignored.

    ``fold`` is the aggregate function, or None to take the nearest value. ``merge`` combines the
    result from a row's own slice with the result carried over from earlier or later slices.
    """

    value: Column
    fold: Callable[[Column], Column] | None
    merge: Callable[[Column, Column], Column]

    def running(self, value: Column, window: WindowSpec) -> Column:
        """Return the running aggregate of ``value`` over ``window``."""
        return (
            self.fold(value) if self.fold else F.last(value, ignorenulls=True)
        ).over(window)

    def of_slice(self, order_by: Sequence[str], backward: bool) -> Column:
        """Return the partial aggregate that a slice passes to the next one in the given direction."""
        if self.fold:
            return self.fold(self.value)
        sort_key = F.when(self.value.isNotNull(), F.struct(*order_by))
        return (F.min_by if backward else F.max_by)(self.value, sort_key)


def total(value: Column) -> Measure:
    """Return a measure for the sum of the values, or 0 if there are none."""
    return Measure(
        value, F.sum, lambda local, carried: F.zeroifnull(local) + F.zeroifnull(carried)
    )


def least(value: Column) -> Measure:
    """Return a measure for the minimum value."""
    return Measure(value, F.min, F.least)


def greatest(value: Column) -> Measure:
    """Return a measure for the maximum value."""
    return Measure(value, F.max, F.greatest)


def closest(value: Column) -> Measure:
    """Return a measure for the nearest non-null value: a lag, a lead or an as-of lookup."""
    return Measure(value, None, F.coalesce)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Create with :func:`ordered_groups`."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None

    @property
    def rows(self) -> DataFrame:
        """The input rows with every measure added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def before(self, **measures: Measure) -> "OrderedGroups":
        """Add each measure, computed over the strictly preceding rows of the group."""
        return replace(self, _rows=self._measured(measures, backward=False))

    def after(self, **measures: Measure) -> "OrderedGroups":
        """Add each measure, computed over the strictly following rows of the group."""
        return replace(self, _rows=self._measured(measures, backward=True))

    def _measured(self, measures: dict[str, Measure], backward: bool) -> DataFrame:
        partition_cols = (
            self.keys if self.is_hot is None else [*self.keys, _SLICE_COLUMN]
        )
        window = _preceding_rows_window(partition_cols, self.order, backward)
        df = self._rows.withColumns(
            {n: m.running(m.value, window) for n, m in measures.items()}
        )
        if self.is_hot is None:
            null_col = F.lit(None)
            return df.withColumns(
                {n: m.merge(F.col(n), null_col) for n, m in measures.items()}
            )

        carried = self._carried(measures, backward)
        join_cond = [
            F.col(name).eqNullSafe(F.col(_CROSS_SLICE_PREFIX + name))
            for name in partition_cols
        ]
        # One row per slice of a hot group, so the number of boundaries limits the broadcast size.
        return (
            df.join(F.broadcast(carried), join_cond, "left")
            .withColumns(
                {
                    n: m.merge(F.col(n), F.col(_CROSS_SLICE_PREFIX + n))
                    for n, m in measures.items()
                }
            )
            .drop(*carried.columns)
        )

    def _carried(self, measures: dict[str, Measure], backward: bool) -> DataFrame:
        """For each slice of a hot group, aggregate all earlier slices (later ones if ``backward``)."""
        window = _preceding_rows_window(self.keys, [_SLICE_COLUMN], backward)
        carried = (
            self._rows.filter(self.is_hot)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *[
                    m.of_slice(self.order, backward).alias(n)
                    for n, m in measures.items()
                ]
            )
            .withColumns({n: m.running(F.col(n), window) for n, m in measures.items()})
        )
        return carried.toDF(*[_CROSS_SLICE_PREFIX + name for name in carried.columns])


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], backward: bool
) -> WindowSpec:
    # An unbounded following frame takes quadratic time, so reverse the sort order instead.
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if backward else F.asc, order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    total_rows: int | None = None,
    shaped_like: DataFrame | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for running aggregates. If ``keys`` is empty, all rows form one group.

    ``order_by`` must be unique within a group. ``df`` is read eagerly once to detect hot groups,
    so it should be a scan or a materialized result. Otherwise pass a cheaper DataFrame with a
    similar distribution of keys and sort values as ``shaped_like``. ``total_rows`` avoids a count.
    """
    bounds = _find_slice_boundaries(
        df if shaped_like is None else shaped_like, keys, order_by, total_rows
    )
    if not bounds:
        return OrderedGroups(df, keys, order_by, None)

    # Testing the first key on its own lets Spark drop most rows before it computes the others.
    is_hot = key_hash(keys[:1]).isin(*{bound.first_key for bound in bounds})
    is_hot &= key_hash(keys).isin(*{bound.group for bound in bounds})
    return OrderedGroups(
        _with_slice_id(df, _point(keys, order_by), bounds, is_hot),
        keys,
        order_by,
        is_hot,
    )


def _with_slice_id(
    df: DataFrame, sort_key: Column, bounds: list[Row], is_hot: Column
) -> DataFrame:
    """Add each hot row's slice id (the count of boundaries up to it) by unrolled binary search."""
    # Embed the boundaries as one literal so that every pass assigns the same slice ids.
    bounds_json = F.lit("[" + ",".join(bound.point for bound in bounds) + "]")
    bounds_type = ArrayType(df.select(sort_key).schema[0].dataType)
    sorted_bounds = F.sort_array(
        F.from_json(bounds_json, bounds_type, _BOUNDARY_JSON_OPTIONS)
    )

    slice_id = F.col("_passed")
    df = df.withColumns({"_point": sort_key, "_passed": F.when(is_hot, 0)})
    for bit in reversed(range(len(bounds).bit_length())):
        can_advance = F.get(sorted_bounds, slice_id + (1 << bit) - 1) <= F.col("_point")
        df = df.withColumn(
            "_passed", slice_id + F.when(can_advance, 1 << bit).otherwise(0)
        )
    # Stop the optimizer from inlining the steps, which would grow the expression exponentially.
    return with_columns_once(df.drop("_point"), {_SLICE_COLUMN: slice_id}).drop(
        "_passed"
    )


def _point(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.struct(key_hash(keys).alias("_group"), *order_by)


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], total_rows: int | None
) -> list[Row]:
    """Return one boundary per full slice of a group, with its key hashes and JSON sort key."""
    sample = probe(df, order_by, total_rows)
    if sample is None:
        return []
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("point"))
    return (
        sample.rows.select(
            key_hash(keys[:1]).alias("first_key"),
            key_hash(keys).alias("group"),
            _point(keys, order_by).alias("point"),
        )
        .withColumn("ends_slice", row_number % sample.per_slice == 0)
        .filter("ends_slice")
        .withColumn("point", F.to_json("point", _BOUNDARY_JSON_OPTIONS))
        .take(sample.max_findings)
    )
