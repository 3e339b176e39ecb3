import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from dialtone.llm.queries import document_shards
from dialtone.llm.sharding import assign_shards, document_size, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import frame

POINT_SCHEMA = "id long, x double, y double, bytes long"


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in shards.values()
    )
    return shards


def shard_points(spark, points, **kwargs):
    df = frame(spark, points, POINT_SCHEMA)
    dimensions = [F.col("x"), F.col("y")]
    return assign_shards(
        df, dimensions, size=F.col("bytes"), identity=F.col("id"), **kwargs
    )


def reference_tree(
    points: list[tuple], first_shard: int, num_shards: int
) -> dict[int, int]:
    """Map point IDs to shards with a sort-based k-d tree. Assumes no ties and equal axis ranges."""
    if num_shards == 1:
        return {point[0]: first_shard for point in points}
    widths = [
        max(p[axis] for p in points) - min(p[axis] for p in points) for axis in (1, 2)
    ]
    points = sorted(points, key=lambda point: point[1 + widths.index(max(widths))])
    target_bytes = sum(point[3] for point in points) * (num_shards // 2) // num_shards
    split = min(
        range(len(points)),
        key=lambda i: abs(sum(p[3] for p in points[:i]) - target_bytes),
    )
    left = reference_tree(points[:split], first_shard, num_shards // 2)
    return left | reference_tree(
        points[split:], first_shard + num_shards // 2, num_shards - num_shards // 2
    )


def test_kd_tree_matches_reference_and_has_disjoint_bounding_boxes(spark):
    rng = random.Random(0)
    xs, ys = ([0, 65535, *rng.sample(range(1, 65535), 598)] for _ in range(2))
    points = [(n, x, y, rng.randint(1, 500)) for n, (x, y) in enumerate(zip(xs, ys))]
    target = sum(point[3] for point in points) // 7 + 1
    rows = shard_points(spark, points, target_bytes=target).collect()
    assert {row.id: row.shard for row in rows} == reference_tree(points, 0, 7)
    for (_, low), (_, high) in combinations(sorted(group_by_shard(rows).items()), 2):
        assert any(
            max(row[axis] for row in low) < min(row[axis] for row in high)
            for axis in "xy"
        )


def test_median_splits_balance_tied_null_and_non_finite_coordinates(spark):
    xs = [None, float("nan"), float("inf"), 5.0, 5.0, 5.0]
    rows = shard_points(
        spark, [(n, xs[n % 6], None, 10) for n in range(400)], shards=4
    ).collect()
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(4), 100)


def test_splits_only_oversized_groups_and_preserves_edge_case_rows(
    spark, like_a_cluster, tmp_path
):
    pairs = [(n, f"text {n // 2:03d}" * 10, None, f"source{n % 7}") for n in range(400)]
    skewed = [(n, "x" * 80, None, None) for n in range(400, 800)]
    edge_cases = [(None, None), (None, ""), pairs[0], (900, "y" * 400)]
    docs = with_clashing_columns(
        documents(spark, pairs + skewed + edge_cases)
    ).withColumn("shard", F.lit("?"))
    sharded_df = assign_shards(
        docs,
        [F.col("source")],
        size=document_size(),
        identity=docs.doc_id,
        group=docs.text,
        shards=4,
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert len(rows) == 804
    assert_clashing_columns_preserved(rows)
    sizes = [
        sum(len(row.text or "") + 8 for row in group)
        for group in group_by_shard(rows).values()
    ]
    assert all(abs(size - sum(sizes) / 4) <= 408 for size in sizes)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        "x" * 80
    ]


def test_too_few_rows_leave_shards_empty(spark):
    assert shard_points(spark, [], shards=3).collect() == []
    rows = shard_points(spark, [(1, 0, 0, 10**12), (2, 1, 1, None)], shards=3).collect()
    assert len(rows) == 2 and set(group_by_shard(rows)) <= {0, 1, 2}


def test_query_balances_bytes_across_shards(spark, medium_data):
    rows = document_shards(spark, medium_data).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(medium_data, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = {
        shard: sum(row.size for row in group)
        for shard, group in group_by_shard(rows).items()
    }
    mean_shard_size = sum(sizes.values()) / 24
    max_doc_size = max(row.size for row in rows)
    assert sorted(sizes) == list(range(24))
    assert all(abs(size - mean_shard_size) <= max_doc_size for size in sizes.values())
