"""Tests comparing generic operators with brute-force results, with and without group splitting."""

import random
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialtone.operators.components import connected_components
from dialtone.operators.ordered import closest, greatest, least, ordered_groups, total
from dialtone.operators.ranking import max_row_per_key, invert_order, top_n_per_group
from dialtone.operators.sampling import (
    pick_exactly,
    shuffle_rows,
    sample_exact_fraction,
    sample_size,
)
from dialtone.operators.skew import Salting, salted_join
from tests.support import frame, get_physical_plan, session_settings, collect_tuples

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def make_skewed_rows(count: int = 600) -> list[tuple]:
    """Return (key, position, value) rows, about a third with a hot key and a third with null."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randint(0, 80)}"]),
            n,
            rng.choice([None, None, n % 17]),
        )
        for n in rng.sample(range(count), count)
    ]


def brute_force_measures(rows) -> dict:
    expected = {}
    for key, position, _ in rows:
        group = sorted((p, v) for k, p, v in rows if k == key and v is not None)
        preceding = [v for p, v in group if p < position]
        following = [v for p, v in group if p > position]
        expected[position] = (
            sum(preceding),
            min(preceding, default=None),
            preceding[-1] if preceding else None,
            max(following, default=None),
            following[0] if following else None,
        )
    return expected


def compute_measures(spark, rows) -> dict:
    value = F.col("value")
    df = frame(spark, rows, "key string, pos long, value long")
    groups = ordered_groups(df, ["key"], ["pos"])
    result = groups.before(a=total(value), b=least(value), c=closest(value))
    result = result.after(d=greatest(value), e=closest(value)).rows
    return {row[1]: row[3:] for row in collect_tuples(result)}


def test_running_aggregates_on_unsplit_groups(spark):
    assert compute_measures(spark, make_skewed_rows()) == brute_force_measures(
        make_skewed_rows()
    )


def test_running_aggregates_on_split_groups(spark, like_a_cluster):
    assert compute_measures(spark, make_skewed_rows()) == brute_force_measures(
        make_skewed_rows()
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "", None]), st.none() | st.integers(-9, 9))
    )
)
def test_running_aggregates_on_arbitrary_rows(spark, like_a_cluster, entries):
    rows = [(key, position, value) for position, (key, value) in enumerate(entries)]
    assert compute_measures(spark, rows) == brute_force_measures(rows)


def test_value_propagates_across_all_null_slices(spark, like_a_cluster):
    rows = [("hot", n, 5 if n == 150 else None) for n in range(300)]
    assert compute_measures(spark, rows) == brute_force_measures(rows)


def test_hot_key_is_split_evenly_when_timestamps_tie(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"),
        F.lit("2026-03-08 02:30:00").cast("timestamp_ntz").alias("time"),
        "id",
    )
    sliced_df = ordered_groups(df, ["key"], ["time", "id"])._rows
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 20_000
    )


def test_query_planning_is_fast_with_thousands_of_slice_boundaries(
    spark, like_a_cluster
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4096"}):
        groups = ordered_groups(spark.range(30_000), [], ["id"])
        df = groups.before(n=total(F.lit(1))).before(m=total(F.col("n"))).rows
        start_time = time.monotonic()
        assert "Window" in get_physical_plan(df)
        assert time.monotonic() - start_time < 30


def test_plan_has_one_shuffle_and_no_join_without_skew(spark):
    df = spark.range(50_000).withColumn("key", F.col("id") % 5000)
    plan = get_physical_plan(
        ordered_groups(df, ["key"], ["id"]).before(n=total(F.lit(1))).rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, like_a_cluster, how):
    skewed_df = frame(spark, make_skewed_rows(), "key string, pos long, value long")
    lookup_df = frame(
        spark, [("hot", 1), ("k3", 2), ("unused", 3)], "key string, found int"
    )
    salted_df = salted_join(skewed_df, lookup_df, ["key"], ["pos"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert Counter(collect_tuples(salted_df)) == Counter(
        collect_tuples(skewed_df.join(lookup_df, "key", how))
    )


def test_only_hot_keys_are_salted(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    salting = Salting.measure(
        spark.range(300_000).withColumn("key", key), ["key"], ["id"]
    )
    assert len(salting.hot_hashes) == 1 and salting.salts >= 8


def test_max_row_per_key_preserves_full_rows_with_dotted_column_names(spark):
    rows = [("a", -(2**63), None), ("a", 5, "later"), (None, 1, "no key")]
    df = frame(spark, rows, "k string, n long, `x.y` string")
    result_df = max_row_per_key(df, ["k"], invert_order("n"))
    assert Counter(collect_tuples(result_df)) == Counter([rows[0], rows[2]])


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert "2, Partial" in get_physical_plan(top_df)
    assert sorted(collect_tuples(top_df)) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    with pytest.raises(ValueError):
        top_n_per_group(df, ["key"], ["id"], 1_000_000)


def test_sample_size_rounds_down_without_float_error():
    assert [sample_size(100, 0.29), sample_size(19, 0.05), sample_size(20, 0.05)] == [
        29,
        0,
        1,
    ]
    with pytest.raises(ValueError):
        sample_size(100, 1.5)


@pytest.mark.parametrize("size", [0, 1, 4999, 5000])
def test_sample_has_exact_requested_size(spark, size):
    df = spark.range(5000)
    assert df.filter(pick_exactly(df, "id", size)).count() == size


def test_sample_larger_than_input_raises(spark):
    with pytest.raises(ValueError, match="Cannot draw 11 rows from 10"):
        pick_exactly(spark.range(10), "id", 11)


def test_sample_depends_only_on_seed(spark):
    df = spark.range(20_000)
    sample = set(collect_tuples(sample_exact_fraction(df, "id", 0.15)))
    assert len(sample) == 3000
    assert (
        set(collect_tuples(sample_exact_fraction(df.repartition(7), "id", 0.15)))
        == sample
    )
    assert (
        set(collect_tuples(df.filter(pick_exactly(df, "id", 3000, max_sorted_rows=1))))
        == sample
    )
    assert (
        len(set(collect_tuples(sample_exact_fraction(df, "id", 0.15, seed=1))) & sample)
        < 600
    )


def test_shuffle_rows_is_deterministic_regardless_of_partitioning(spark):
    df = spark.range(45_000)
    permutation = collect_tuples(shuffle_rows(df, ["id"], "place"))
    assert [position for _, position in permutation] == list(range(1, 45_001))
    assert sorted(row_id for row_id, _ in permutation) == list(range(45_000))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_tuples(shuffle_rows(df.repartition(5), ["id"], "place"))
            == permutation
        )
    assert collect_tuples(shuffle_rows(df, ["id"], "place", seed=1)) != permutation


def brute_force_roots(edges) -> dict:
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def test_connected_components_on_chain_star_and_random_graphs(spark, like_a_cluster):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(100)] + [(1999, n) for n in range(1000, 1150)]
    edges += [(rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(80)]
    edges += [(5000, 5000), (1, 0), (1, 0)]
    components = collect_tuples(
        connected_components(frame(spark, edges, "a long, b long"))
    )
    assert sorted(components) == sorted(brute_force_roots(edges).items())
