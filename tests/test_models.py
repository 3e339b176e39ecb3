"""Model tests using exact solutions, synthetic ground truth and holdout accuracy."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dialtone.models import (
    anomalies,
    forecast,
    predictions,
    promise_paths,
    queries,
    segments,
)
from dialtone.models.effects import EffectsModel
from dialtone.models.holdout import in_latest_days
from dialtone.sources.dataset import read_calls
from tests.support import MONDAY, collect_by_key, call, make_calls_df, collect_tuples


def read_stored_calls(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/calls.parquet")


def is_training(calls_pdf: pd.DataFrame, holdout_days: int) -> pd.Series:
    return calls_pdf.call_date <= calls_pdf.call_date.max() - timedelta(holdout_days)


def alter_recent_days(calls_df, days: int, column: str, value):
    altered_col = F.when(in_latest_days(calls_df, days), value).otherwise(F.col(column))
    return calls_df.withColumn(column, altered_col)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values("call_id")


def test_promise_probabilities_match_hand_computed_values(spark):
    paths = [["BUSY", "NI", "PTP"], ["BUSY", "DNC", "PTP"], ["NI"], ["WN", "WN"]]
    calls = [
        call(f"C{phone}{n}", n, customer_phone=str(phone), disposition_code=code)
        for phone, path in enumerate(paths)
        for n, code in enumerate(path)
    ]
    probabilities_df = promise_paths.compute_promise_probabilities(
        make_calls_df(spark, calls)
    ).drop("calls")
    expected = {"BUSY": 0.25, "NI": 0.5, "PTP": 1, "DNC": 0, "WN": 0}
    assert dict(collect_tuples(probabilities_df)) == pytest.approx(expected)


def test_connect_model_beats_base_rate_without_holdout_leakage(
    spark, medium_data, tmp_path
):
    calls = read_stored_calls(medium_data)
    train_mask = is_training(calls, 14)
    scored = to_sorted_pandas(queries.connect_propensity(spark, medium_data))
    assert list(scored.call_id) == sorted(calls.call_id[~train_mask])
    assert scored.probability.between(0, 1).all()
    base_rate = (calls.call_outcome[train_mask] == "connected").mean()
    brier_score = ((scored.connected - scored.probability) ** 2).mean()
    baseline_brier_score = ((scored.connected - base_rate) ** 2).mean()
    assert brier_score <= 0.96 * baseline_brier_score

    altered_df = alter_recent_days(
        read_calls(spark, medium_data), 14, "call_outcome", "dropped"
    )
    rescored = to_sorted_pandas(
        predictions.backtest_connect_model(altered_df, str(tmp_path))
    )
    np.testing.assert_allclose(rescored.probability, scored.probability)


def test_amount_model_beats_median_without_holdout_leakage(
    spark, medium_data, tmp_path
):
    calls = read_stored_calls(medium_data)
    train_mask = is_training(calls, 14)
    labelled_mask = ~calls.is_amount_imputed & (calls.amount_promised > 0)
    scored = to_sorted_pandas(queries.promise_amount_model(spark, medium_data))
    test_rows = scored[scored.role == "test"]
    imputed_rows = scored[scored.role == "fill"]
    assert list(test_rows.call_id) == sorted(calls.call_id[labelled_mask & ~train_mask])
    imputed_mask = calls.is_amount_imputed & (calls.disposition_code == "PTP")
    assert list(imputed_rows.call_id) == sorted(calls.call_id[imputed_mask])
    assert imputed_rows.actual_amount.isna().all()
    assert scored.predicted_amount.between(0, np.inf, "neither").all()
    median = calls.amount_promised[labelled_mask & train_mask].median()
    mae = (test_rows.actual_amount - test_rows.predicted_amount).abs().mean()
    baseline_mae = (test_rows.actual_amount - median).abs().mean()
    assert mae <= 0.85 * baseline_mae

    scaled_amount = F.col("amount_promised") * 10
    altered_df = alter_recent_days(
        read_calls(spark, medium_data), 14, "amount_promised", scaled_amount
    )
    rescored = to_sorted_pandas(predictions.estimate_amounts(altered_df, str(tmp_path)))
    np.testing.assert_allclose(rescored.predicted_amount, scored.predicted_amount)


def test_models_predict_without_training_data(spark, tmp_path):
    calls_df = make_calls_df(spark, [call("A")])
    scored_df = predictions.backtest_connect_model(calls_df, str(tmp_path / "a"))
    assert 0 <= scored_df.first().probability <= 1
    assert (
        predictions.estimate_amounts(calls_df, str(tmp_path / "b"))
        .first()
        .predicted_amount
        > 0
    )
    assert {
        row.forecast_calls for row in forecast.backtest_forecast(calls_df).collect()
    } == {0.0}


def test_best_hour_is_personalised_for_customers_with_distinct_patterns(
    spark, tmp_path
):
    rng = random.Random(1)
    calls = [call("new", customer_phone="new", call_outcome="no_answer")]
    for phone in range(40):
        connect_rates = (
            {9: 0.9, 14: 0.1, 19: 0.1} if phone < 10 else {9: 0.1, 14: 0.1, 19: 0.9}
        )
        for hour, connect_rate in {**connect_rates, 3: 1.0, 10: 0.0}.items():
            for day in range(12):
                start = MONDAY.replace(hour=hour) + timedelta(day)
                outcome = "connected" if rng.random() < connect_rate else "no_answer"
                overrides = {"customer_phone": str(phone), "call_outcome": outcome}
                calls.append(call(f"C{len(calls)}", start, **overrides))
    best_hours_df = predictions.predict_best_hours(
        make_calls_df(spark, calls), str(tmp_path), predictions.DAYTIME_PARTS
    )
    rows_by_phone = collect_by_key(best_hours_df, "customer_phone")
    assert {
        phone: (row["best_hour"], row["is_personal"])
        for phone, row in rows_by_phone.items()
    } == {
        "new": (19, False),
        **{str(phone): (9, True) if phone < 10 else (19, False) for phone in range(40)},
    }


def test_best_hour_is_not_limited_to_daytime_by_default(spark, tmp_path):
    calls = [
        call(
            f"C{hour}-{day}",
            MONDAY.replace(hour=hour) + timedelta(day),
            call_outcome=outcome,
        )
        for hour, outcome in {9: "no_answer", 19: "no_answer", 22: "connected"}.items()
        for day in range(20)
    ]
    assert (
        predictions.predict_best_hours(make_calls_df(spark, calls), str(tmp_path))
        .first()
        .best_hour
        == 22
    )


def test_holdout_connect_rate_is_higher_at_recommended_hour(
    spark, medium_data, tmp_path
):
    calls = read_stored_calls(medium_data)
    history_df = read_calls(spark, medium_data)
    best_hours_df = predictions.predict_best_hours(
        history_df.where(~in_latest_days(history_df, 21)), str(tmp_path)
    )
    holdout = calls[~is_training(calls, 21)].merge(
        best_hours_df.toPandas(), on="customer_phone"
    )
    rates = (
        (holdout.call_outcome == "connected")
        .groupby(holdout.call_hour == holdout.best_hour)
        .mean()
    )
    assert rates[True] > rates[False] + 0.08


def test_segments_explain_most_variance(spark, medium_data):
    agents = queries.agent_segments(spark, medium_data).toPandas().set_index("agent_id")
    calls = read_stored_calls(medium_data)
    assert (
        agents.segment.notna().to_dict()
        == (calls.agent_id.value_counts() >= 30).to_dict()
    )
    long_share = (calls.duration_bucket == "long").groupby(calls.agent_id).mean()
    assert agents.long_share.to_dict() == pytest.approx(long_share.to_dict())

    features = agents.dropna().drop(columns="segment")
    z_scores = (features - features.mean()) / features.std(ddof=0)
    residuals = z_scores - z_scores.groupby(agents.segment).transform("mean")
    assert set(agents.segment.dropna()) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.35 * (z_scores**2).to_numpy().sum()


def test_identical_agents_share_a_segment(spark):
    calls = [call(f"C{n}", agent_id=f"A{n % 3}") for n in range(90)]
    segments_df = segments.cluster_agents(make_calls_df(spark, calls))
    assert [row.segment for row in segments_df.collect()] == [0, 0, 0]


def test_forecast_beats_seasonal_naive_baseline_without_holdout_leakage(
    spark, medium_data
):
    group_cols = ["call_date", "call_hour", "language"]
    counts = read_stored_calls(medium_data).groupby(group_cols).size().to_dict()
    results = {
        row[:3]: row[3:]
        for row in collect_tuples(queries.hourly_volume_forecast(spark, medium_data))
    }
    assert len(results) == 7 * 24 * 3
    for key, (actual, predicted) in results.items():
        assert actual == counts.get(key, 0) and predicted >= 0
    last_week = {
        key: counts.get((key[0] - timedelta(7), *key[1:]), 0) for key in results
    }
    error = sum(abs(actual - predicted) for actual, predicted in results.values())
    assert error < 0.9 * sum(abs(results[key][0] - last_week[key]) for key in results)

    altered_df = alter_recent_days(
        read_calls(spark, medium_data), 7, "language", "Hindi"
    )
    rescored = {
        row[:3]: row[4]
        for row in collect_tuples(forecast.backtest_forecast(altered_df))
    }
    assert rescored == pytest.approx(
        {key: predicted for key, (_, predicted) in results.items()}
    )


@pytest.mark.parametrize("growth", [1.08, 1.3])
def test_forecast_tracks_trend_and_ignores_holiday_outlier(spark, growth):
    def get_daily_volume(day: int) -> int:
        return round((40 if day % 7 > 4 else 100) * growth ** (day // 7))

    calls = [
        call(f"C{day}-{n}", 1440 * day + 60 * (n % 4 == 0))
        for day in range(35)
        for n in range(get_daily_volume(day))
        if day != 23
    ]
    for row in forecast.backtest_forecast(make_calls_df(spark, calls)).collect():
        assert row.forecast_calls == pytest.approx(row.actual_calls, abs=1.5)


def test_effects_model_shrinks_group_means_towards_global_mean(spark, tmp_path):
    amounts = {"A": [1.0, 3.0], "B": [7.0, 9.0]}
    calls = [
        call("C", agent_id=k, amount_promised=v) for k in amounts for v in amounts[k]
    ]
    target = F.col("amount_promised")
    EffectsModel.fit(make_calls_df(spark, calls), target, [["agent_id"]], str(tmp_path))
    unscored_df = make_calls_df(
        spark, [call("C", agent_id=agent) for agent in ("A", "B", "unseen")]
    )
    scored_df = EffectsModel.load(spark, str(tmp_path)).predict(unscored_df)
    # Variance is 8 between agents and 2 within, so with two calls the group mean has weight 8/9.
    expected = {"A": 5 - 3 * 8 / 9, "B": 5 + 3 * 8 / 9, "unseen": 5}
    assert dict(
        collect_tuples(scored_df.select("agent_id", "prediction"))
    ) == pytest.approx(expected)


def test_flags_anomalous_agent_days_but_not_outages_or_high_agent_baselines(spark):
    rng, calls = random.Random(1), []
    for agent in range(12):
        for day in range(12):
            drop_rate = 0.8 if day == 5 or agent == 7 or (agent, day) == (2, 9) else 0.1
            median_amount = 40_000 if (agent, day) == (4, 3) else 2000
            calls += [
                call(
                    f"C{agent}-{day}-{n}",
                    1440 * day + n,
                    agent_id=f"A{agent}",
                    call_outcome="dropped" if rng.random() < drop_rate else "no_answer",
                    amount_promised=median_amount * rng.lognormvariate(0, 0.5),
                )
                for n in range(40)
            ]
    scored = anomalies.score_agent_days(make_calls_df(spark, calls)).collect()
    assert len(scored) == 12 * 12
    assert {
        (row.agent_id, row.call_date.day, row.measure)
        for row in scored
        if row.is_unusual
    } == {
        ("A2", MONDAY.day + 9, "drop_rate"),
        ("A4", MONDAY.day + 3, "promised_amount"),
    }
