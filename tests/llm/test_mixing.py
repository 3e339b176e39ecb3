import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dialtone.llm.mixing import (
    BlockConfig,
    build_capped_targets,
    mix_sources,
    schedule_documents,
    build_weighted_targets,
)
from dialtone.llm.queries import source_mix
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import get_physical_plan, session_settings


def make_corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, "x" * (n % 9), None, source) for n, source in enumerate(sources)]
    )


def assert_earliest_deadline_first(rows, shares: dict) -> None:
    """Assert that every slot follows earliest-deadline-first scheduling, using exact arithmetic."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    blocks = {row.slot: row for row in rows if row.in_mix}
    assert blocks and sorted(blocks) == list(range(len(blocks)))
    assert len({(row.source, row.block) for row in rows if row.in_mix}) == len(blocks)
    scheduled = Counter()
    for slot, row in sorted(blocks.items()):
        released = [
            source for source in weights if scheduled[source] // weights[source] <= slot
        ]
        deadlines = {
            source: math.ceil((scheduled[source] + 1) / weights[source])
            for source in released
        }
        assert row.deadline == deadlines[row.source] == min(deadlines.values())
        assert row.release <= slot < row.deadline and row.block == scheduled[row.source]
        assert row.target_weight == pytest.approx(weights[row.source])
        scheduled[row.source] += 1
        assert all(
            abs(scheduled[source] - w * (slot + 1)) < 1 for source, w in weights.items()
        )


@pytest.mark.parametrize(
    "shares",
    [
        {"a": 5, "b": 3, None: 2},
        # Sorting by deadline alone would schedule the large source far ahead of its target share.
        {"large": 30, **{f"small{n}": 1 for n in range(30)}},
        {"a": 17, "b": 11, "c": 11, "d": 7, "e": 3, "f": 3, "g": 3, "h": 1},
        {"only": 1},
    ],
)
def test_sources_stay_within_one_block_of_target_share(spark, shares):
    docs = make_corpus(
        spark, {source: 7 * share + 5 for source, share in shares.items()}
    )
    rows = schedule_documents(
        docs, build_weighted_targets(docs, shares, BlockConfig(2))
    ).collect()
    assert len({(row.source, row.block, row.offset) for row in rows}) == docs.count()
    assert_earliest_deadline_first(rows, shares)


def test_mix_matches_weights_and_preserves_columns(spark):
    docs = with_clashing_columns(make_corpus(spark, {"a": 300, "b": 30, "unwanted": 9}))
    docs = docs.withColumn("slot", F.lit("mine"))
    targets = build_weighted_targets(
        docs, {"a": 0.5, "b": 0.25, "absent": 0.25}, BlockConfig(1)
    )
    mixed_df = mix_sources(docs, targets)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert [row.source for row in rows] == ["a", "a", "b"] * 30
    assert_clashing_columns_preserved(rows)
    assert {row.slot for row in rows} == {"mine"}


def test_cap_downsamples_only_dominant_source_regardless_of_partitioning(spark):
    docs = make_corpus(spark, {"hot": 400, "b": 40, "c": 37, None: 1})
    mixes = []
    for partitions in ("2", "13"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            mixes.append(mix_sources(docs, build_capped_targets(docs)).collect())
    assert mixes[0] == mixes[1]
    assert Counter(row.source for row in mixes[0]) == {
        "hot": 124,
        "b": 40,
        "c": 37,
        None: 1,
    }


def test_sources_below_cap_are_fully_retained_across_periods(spark):
    small_sources = {"a": 2999, "b": 2500, "c": 1001, "d": 5, None: 1}
    docs = make_corpus(spark, {"hot": 11_500, **small_sources})
    targets = build_capped_targets(docs, blocks=BlockConfig(1))
    rows = schedule_documents(docs, targets).where("in_mix").collect()
    assert targets.periods == 3
    assert Counter(row.source for row in rows) == {"hot": 3001, **small_sources}
    assert len({row.slot for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_uncapped_source_retains_trailing_empty_documents(spark):
    docs = documents(spark, [(n, "" if n else "x" * 10, None, "a") for n in range(30)])
    targets = build_capped_targets(docs, blocks=BlockConfig(10, F.octet_length("text")))
    assert mix_sources(docs, targets).count() == 30


def test_block_sizing_by_bytes_handles_null_and_duplicate_rows(spark):
    edge_cases = [
        (None, None, None, "a"),
        (1, "", None, "a"),
        (2, "x" * 100_000, None, "b"),
    ]
    docs = documents(spark, edge_cases + [(7, "x" * 500, None, "a")] * 20)
    targets = build_weighted_targets(
        docs, {"a": 1, "b": 1}, BlockConfig(1000, F.octet_length("text"))
    )
    rows = schedule_documents(docs, targets).collect()
    assert len(rows) == 23 and targets.periods == 10
    positions = sorted((row.block, row.offset) for row in rows if row.doc_id == 7)
    assert positions == [(block, offset) for block in range(10) for offset in (0, 500)]


def test_rejects_invalid_weights(spark):
    docs = make_corpus(spark, {"a": 1, "b": 1})
    with pytest.raises(ValueError, match="negative"):
        build_weighted_targets(docs, {"a": -1})
    with pytest.raises(ValueError, match="Round the weights"):
        schedule_documents(
            docs, build_weighted_targets(docs, {"a": 0.1234567, "b": 0.5})
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert schedule_documents(docs, build_capped_targets(docs)).collect() == []
    assert mix_sources(docs, build_weighted_targets(docs, {})).collect() == []


def test_query_schedules_all_documents_without_python_udfs(spark, small_data):
    result = source_mix(spark, small_data)
    rows = result.collect()
    assert len(rows) == spark.read.parquet(f"{small_data}/documents.parquet").count()
    blocks = {(row.source, row.block) for row in rows if row.in_mix}
    assert_earliest_deadline_first(rows, Counter(source for source, _ in blocks))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result))
