"""Tests for synthetic calls and injected corruption: exact counts, uniformity and reproducibility."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from dialtone.plans.queries import make_dirty_call_log
from dialtone.schema import ALLOWED_VALUES, CALL_FIELDS, TIME_FIELDS
from dialtone.sources.dataset import read_calls, read_valid_calls
from dialtone.synthetic import queries
from dialtone.synthetic.calls import to_raw_calls, generate_calls
from dialtone.synthetic.damage import (
    MALFORMED_TIMESTAMPS,
    DamageRates,
    build_dirty_feed,
)
from dialtone.validation.verdicts import check_records
from tests.support import collect_by_key, collect_tuples


@pytest.fixture(scope="module")
def originals(spark, medium_data):
    return collect_by_key(read_valid_calls(spark, medium_data), "seq")


def changes(before: dict, after: dict) -> dict:
    return {
        field: after[field] for field in CALL_FIELDS if after[field] != before[field]
    }


def test_synthetic_calls_match_expected_ranges_and_distributions(spark, medium_data):
    calls_pdf = queries.synthetic_calls(spark, medium_data).toPandas()
    assert list(calls_pdf.call_id) == [f"CALL_{n:05d}" for n in range(1, 10_001)]
    assert set(calls_pdf.agent_id) == {f"AGT_{n:03d}" for n in range(1, 101)}
    assert all(
        re.fullmatch(r"\+91[6-9]\d{9}", phone) for phone in calls_pdf.customer_phone
    )

    start, end = (calls_pdf[field].map(datetime.fromisoformat) for field in TIME_FIELDS)
    age = datetime(2026, 7, 18, 10) - start
    assert timedelta(0) <= age.min() < timedelta(hours=1)
    assert timedelta(days=29) < age.max() <= timedelta(days=30)
    assert ((end - start).min().seconds, (end - start).max().seconds) == (10, 900)

    for field, values in {**ALLOWED_VALUES, "retry_flag": (True, False)}.items():
        frequencies = calls_pdf[field].value_counts(normalize=True).to_dict()
        assert frequencies == pytest.approx(
            dict.fromkeys(values, 1 / len(values)), abs=0.02
        )
    promise_rates = (
        calls_pdf.amount_promised.notna()
        .groupby(calls_pdf.call_outcome)
        .mean()
        .to_dict()
    )
    assert promise_rates.pop("no_answer") == promise_rates.pop("dropped") == 0
    assert promise_rates == pytest.approx(
        {"connected": 0.6, "callback_requested": 0.6}, abs=0.04
    )
    assert set(calls_pdf.amount_promised.dropna()) <= set(range(500, 50_001, 100))


def test_synthetic_calls_pass_validation_and_long_ids_are_not_truncated(spark):
    calls_df = generate_calls(spark, 100_001)
    checked_df = check_records(
        calls_df.select(F.to_json(F.struct("*")).alias("payload"))
    )
    assert checked_df.agg(
        F.max(F.size("faults")), F.count_distinct("call_id")
    ).first() == (0, 100_001)


def test_exact_sample_is_uniformly_distributed(spark, medium_data):
    calls = collect_by_key(read_calls(spark, medium_data), "call_id")
    sample = collect_by_key(queries.sample_exact(spark, medium_data), "call_id")
    assert len(sample) == len(calls) * 15 // 100
    assert all(row == calls[call_id] for call_id, row in sample.items())
    for column in ("agent_id", "call_date"):
        sample_counts = Counter(row[column] for row in sample.values())
        for value, count in Counter(row[column] for row in calls.values()).items():
            assert abs(sample_counts[value] - 0.15 * count) <= 2.2 * math.sqrt(count)


def test_corrupts_one_timestamp_in_exact_fraction_of_rows(
    spark, medium_data, originals
):
    corrupted = collect_by_key(
        queries.inject_malformed_times(spark, medium_data), "seq"
    )
    assert corrupted.keys() == originals.keys()
    diffs = [
        tuple(diff.items())
        for seq in corrupted
        if (diff := changes(originals[seq], corrupted[seq]))
    ]
    assert len(diffs) == len(originals) * 3 // 100
    assert set(diffs) == {
        ((field, text),) for field in TIME_FIELDS for text in MALFORMED_TIMESTAMPS
    }


def test_nulls_one_field_in_exact_fraction_of_rows(spark, medium_data, originals):
    corrupted = collect_by_key(queries.inject_nulls(spark, medium_data), "seq")
    nulled_fields = {seq: row.pop("nulled_field") for seq, row in corrupted.items()}
    assert corrupted == {
        seq: row | ({nulled_fields[seq]: None} if nulled_fields[seq] else {})
        for seq, row in originals.items()
    }
    counts = Counter(filter(None, nulled_fields.values()))
    assert counts.total() == len(originals) * 15 // 100
    assert counts == pytest.approx(
        dict.fromkeys(CALL_FIELDS[1:], counts.total() / 9), rel=0.45
    )


def test_duplicates_exact_fraction_of_rows_once(spark, medium_data, originals):
    result_df = queries.inject_duplicates(spark, medium_data)
    assert (
        collect_by_key(result_df.where("copy_no = 0").drop("copy_no"), "seq")
        == originals
    )
    duplicates = collect_by_key(result_df.where("copy_no <> 0").drop("copy_no"), "seq")
    assert len(duplicates) == len(originals) * 5 // 100
    assert all(row == originals[seq] for seq, row in duplicates.items())


def test_shuffled_order_is_uncorrelated_with_original(spark, medium_data, originals):
    shuffled = collect_by_key(queries.seeded_shuffle(spark, medium_data), "seq")
    positions = [shuffled[seq].pop("new_seq") for seq in sorted(shuffled)]
    assert shuffled == originals and sorted(positions) == list(
        range(1, len(positions) + 1)
    )
    assert abs(np.corrcoef(positions, range(len(positions)))[0, 1]) < 4 / math.sqrt(
        len(positions)
    )


def test_dirty_feed_matches_corruption_rates_regardless_of_partitioning(
    spark, medium_data
):
    calls_df = to_raw_calls(read_calls(spark, medium_data))
    clean = collect_by_key(calls_df, "call_id")
    dirty = collect_by_key(make_dirty_call_log(spark, medium_data), "seq")
    assert collect_by_key(build_dirty_feed(calls_df.repartition(5)), "seq") == dirty

    duplicate_count = len(clean) // 19
    assert sorted(dirty) == list(range(1, len(clean) + duplicate_count + 1))
    record_counts = Counter(
        tuple(row[field] for field in CALL_FIELDS) for row in dirty.values()
    )
    assert Counter(record_counts.values()) == {
        1: len(clean) - duplicate_count,
        2: duplicate_count,
    }

    diffs = [
        changes(clean[values[0]], dict(zip(CALL_FIELDS, values)))
        for values in record_counts
    ]
    corruption_counts = Counter(value for diff in diffs for value in diff.values())
    assert set(corruption_counts) == {None, *MALFORMED_TIMESTAMPS}
    # An injected null can overwrite a malformed timestamp or an amount that is already null.
    assert 0.85 * 0.15 * len(dirty) < corruption_counts.pop(None) <= 0.15 * len(dirty)
    assert 0.9 * 0.03 * len(dirty) < corruption_counts.total() <= 0.03 * len(dirty)


def test_rejects_infeasible_corruption_rates(spark):
    with pytest.raises(ValueError):
        DamageRates(duplicate=0.6)
    with pytest.raises(ValueError, match="Cannot draw"):
        build_dirty_feed(generate_calls(spark, 100), DamageRates(missing=1.0))
