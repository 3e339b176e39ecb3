"""Partition rows into shards of similar byte size using a k-d tree over their metadata.

All nodes of a level are split together, each along its widest dimension at the exact weighted
median. Medians are found by iterative histogram refinement, which avoids sorting or shuffling the
input rows and collects only one row per node.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dialtone.llm.expressions import literal_array
from dialtone.llm.frames import (
    hash_range_bucket,
    pack_rows,
    text_or_empty,
    unpack_rows,
    with_group_totals,
    with_prefix_sum,
)
from dialtone.operators.columns import with_columns_once
from dialtone.session import materialize_table

# A row's position on a dimension packs its coordinate and tiebreak bits into one integer.
_COORDINATE_BITS = 16
_GROUP_BITS = 28
_ROW_BITS = 18
_TIEBREAK_BITS = _GROUP_BITS + _ROW_BITS
_POSITION_UPPER_BOUND = 1 << (_COORDINATE_BITS + _TIEBREAK_BITS)
_HISTOGRAM_BINS = 1024

# Per-document storage overhead for the id.
_ID_BYTES = 8


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the size of the id."""
    return F.octet_length(text_or_empty()).cast("long") + _ID_BYTES


@dataclass(frozen=True)
class _Split:
    """A node split. Rows at or above ``cut`` have their shard index offset by ``left_shards``."""

    dimension: int = 0
    cut: int = _POSITION_UPPER_BOUND
    left_shards: int = 0


@dataclass(frozen=True)
class _MedianSearch:
    """Search state: the median is in ``[low, high]``, with ``weight`` of that range below it."""

    dimension: int
    low: int
    high: int
    weight: int


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column],
    *,
    size: Column,
    identity: Column,
    group: Column | None = None,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Slots order a shard's rows pseudorandomly.

    The shard count is ``shards`` if given, and is otherwise derived from ``target_bytes``. Shard
    sizes differ from the mean by at most roughly the size of the largest row.

    Numeric ``dimensions`` keep their order, with null and non-finite values lowest; other types
    are ordered by hash. Ties are broken by ``identity``, so a median can split any number of tied
    rows, and only those that also share an identity are guaranteed to stay together.
    All rows in a ``group`` use the coordinates of its first row. They share a shard unless the
    group is larger than the largest row and a median falls inside it. Null sizes count as 0, some
    shards are empty if there are too few rows, and empty input produces empty output.
    """
    spark = df.sparkSession
    df = _with_coordinates(df, dimensions, size, identity, group)
    points = materialize_table(df.drop("row"))
    stats = points.agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
        F.max("size").alias("largest"),
        *_bounds("coordinates", len(dimensions)),
    ).first()
    shards = max(1, ceil(stats.bytes / target_bytes)) if shards is None else shards
    if shards < 1:
        raise ValueError("There must be at least one shard.")

    positions = {"positions": _scale_coordinates(stats)}
    levels = _build_kd_tree(
        with_columns_once(points, positions), shards, len(dimensions)
    )
    df = with_prefix_sum(
        df.withColumns(positions).withColumn("shard", _route_to_node(levels, shards)),
        "slot",
        key=F.col("shard"),
        stretch=hash_range_bucket(spark, "identity"),
        order=["identity", "group"],
    )
    return unpack_rows(df, "shard", "slot")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` as one Parquet folder per shard, in slot order."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder)


def _with_coordinates(
    df: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    identity: Column,
    group: Column | None,
) -> DataFrame:
    def to_coordinate(dimension: Column) -> Column:
        if not isinstance(df.select(dimension).schema[0].dataType, NumericType):
            return F.xxhash64(dimension).cast("double")
        value = dimension.cast("double")
        return F.when(F.abs(value) < float("inf"), value)

    df = pack_rows(
        df,
        size=F.greatest(size, F.lit(0)).cast("long"),
        identity=F.xxhash64(identity),
        group=F.xxhash64(identity if group is None else group),
        coordinates=F.array(*map(to_coordinate, dimensions)),
    )
    if group is None:
        return df.withColumn("group_size", F.col("size"))
    df = with_group_totals(
        df,
        "group",
        F.col("identity"),
        group_size=(F.sum, F.col("size")),
        first=(F.min, F.struct("identity", "coordinates")),
    )
    return df.withColumn("coordinates", F.col("first.coordinates")).drop("first")


def _bounds(array_column: str, length: int) -> list[Column]:
    values = [F.col(array_column)[i] for i in range(length)]
    return [
        F.array(*map(F.min, values)).alias("low"),
        F.array(*map(F.max, values)).alias("high"),
    ]


def _scale_coordinates(stats: Row) -> Column:
    """Min-max scale all dimensions so their widths are comparable, and append tiebreak bits."""
    is_splittable = F.col("group_size") > F.lit(stats.largest)
    tiebreaker = F.shiftleft(
        F.shiftrightunsigned("group", 64 - _GROUP_BITS), _ROW_BITS
    ) + F.when(is_splittable, F.pmod("identity", F.lit(1 << _ROW_BITS))).otherwise(0)

    def to_position(index: int, low: float | None, high: float | None) -> Column:
        scaled = F.try_divide(
            F.col("coordinates")[index] - F.lit(low), F.lit(high) - F.lit(low)
        )
        quantized = F.floor(
            F.coalesce(scaled, F.lit(0.0)) * ((1 << _COORDINATE_BITS) - 1)
        )
        return F.shiftleft(quantized, _TIEBREAK_BITS) + tiebreaker

    return F.array(
        *[
            to_position(i, *bounds)
            for i, bounds in enumerate(zip(stats.low, stats.high))
        ]
    )


def _route_to_node(levels: list[dict[int, _Split]], shards: int) -> Column:
    """Traverse ``levels`` and return each row's node, identified by its first shard index."""

    def descend(node: Column, splits: Column) -> Column:
        goes_right = F.col("positions")[splits[node].dimension] >= splits[node].cut
        return F.when(goes_right, node + splits[node].left_shards).otherwise(node)

    node_splits = [
        [vars(splits.get(node, _Split())) for node in range(shards)]
        for splits in levels
    ]
    tree = literal_array(
        node_splits, "array<struct<dimension: int, cut: long, left_shards: int>>"
    )
    return F.aggregate(tree, F.lit(0), descend)


def _build_kd_tree(
    points: DataFrame, shards: int, num_dims: int
) -> list[dict[int, _Split]]:
    """Compute the splits for each level. Nodes with an odd shard count are split proportionally."""
    levels, open_nodes = [], {0: shards} if shards > 1 else {}
    while open_nodes:
        routed = with_columns_once(points, {"shard": _route_to_node(levels, shards)})
        node_stats = routed.groupBy("shard").agg(
            F.sum("size"), *_bounds("positions", num_dims)
        )
        searches = {}
        for node, weight, low, high in node_stats.collect():
            if count := open_nodes.get(node):
                widths = [
                    (b >> _TIEBREAK_BITS) - (a >> _TIEBREAK_BITS)
                    for a, b in zip(low, high)
                ]
                widest = widths.index(max(widths))
                left_weight = weight * (count // 2) // count
                searches[node] = _MedianSearch(
                    widest, low[widest], high[widest], left_weight
                )
        splits = {
            node: _Split(searches[node].dimension, split_point, open_nodes[node] // 2)
            for node, split_point in _find_weighted_medians(
                routed, searches, shards
            ).items()
        }
        levels.append(splits)
        children = {}
        for node, split in splits.items():
            children[node] = split.left_shards
            children[node + split.left_shards] = open_nodes[node] - split.left_shards
        open_nodes = {node: count for node, count in children.items() if count > 1}
    return levels


def _find_weighted_medians(
    points: DataFrame, searches: dict[int, _MedianSearch], shards: int
) -> dict[int, int]:
    """Narrow each search range to the position where the cumulative weight crosses the target."""
    split_points = dict.fromkeys(searches, _POSITION_UPPER_BOUND)
    while searches:
        next_searches = {}
        for node, low, high, weight, target in _find_median_bins(
            points, searches, shards
        ).collect():
            if low < high:
                next_searches[node] = _MedianSearch(
                    searches[node].dimension, low, high, target
                )
            else:
                split_points[node] = low + 1 if 2 * target > weight else low
        searches = next_searches
    return split_points


def _find_median_bins(
    points: DataFrame, searches: dict[int, _MedianSearch], shards: int
) -> DataFrame:
    """Return the bounds, weight and remaining target weight of each node's median bin."""
    node_searches = [
        vars(searches[node]) if node in searches else None for node in range(shards)
    ]
    search = literal_array(
        node_searches, "struct<dimension: int, low: long, high: long, weight: long>"
    )[F.col("shard")]
    position = F.col("positions")[search.dimension]
    bin_width = (
        F.call_function("div", search.high - search.low, F.lit(_HISTOGRAM_BINS)) + 1
    )
    bounds = F.min(position).alias("low"), F.max(position).alias("high")
    bins = (
        points.filter(position.between(search.low, search.high))
        .groupBy(
            "shard",
            F.call_function("div", position - search.low, bin_width).alias("bin"),
        )
        .agg(*bounds, F.sum("size").alias("size"))
    )
    prefix_sum = F.sum("size").over(Window.partitionBy("shard").orderBy("bin")) - F.col(
        "size"
    )
    bins = bins.select(
        "shard", "low", "high", "size", (search.weight - prefix_sum).alias("wanted")
    )
    return bins.filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("size")))
