"""Forecast model on synthetic series with known answers, and the backtest."""

from __future__ import annotations

import datetime as dt

import pytest

from tables import data_dir
from tillscope.operators import forecast
from tillscope.plans import facts


def _monthly(spark, series):
    rows = []
    for key, values in series.items():
        for i, v in enumerate(values):
            rows.append((dt.date(2022 + i // 12, i % 12 + 1, 1), key, float(v)))
    return spark.createDataFrame(rows, "period date, key string, amount double")


def test_linear_series_is_extended_exactly(spark):
    monthly = _monthly(spark, {"up": [100 + 5 * i for i in range(24)], "flat": [7] * 6})
    got = {(r.key, r.horizon): r for r in forecast.forecast_monthly(monthly, "key", 3).collect()}
    assert got[("up", 1)].forecast == pytest.approx(100 + 5 * 24)
    assert got[("up", 3)].forecast == pytest.approx(100 + 5 * 26)
    assert got[("up", 3)].period == dt.date(2024, 3, 1)
    assert got[("up", 1)].upper - got[("up", 1)].lower == pytest.approx(0.0, abs=1e-6)
    assert got[("flat", 2)].forecast == pytest.approx(7.0)
    assert got[("flat", 2)].n_months == 6


def test_single_month_series_gives_its_level(spark):
    monthly = _monthly(spark, {"one": [42]})
    [r] = forecast.forecast_monthly(monthly, "key", 1).collect()
    assert (r.forecast, r.lower, r.upper) == (42.0, 42.0, 42.0)


def test_backtest_scores_held_out_months(spark):
    monthly = _monthly(spark, {"up": [100 + 5 * i for i in range(24)]})
    [r] = forecast.backtest(monthly, "key", 6).collect()
    assert r.n_test == 6
    assert r.mape == pytest.approx(0.0, abs=1e-9)
    assert r.naive_mape > 0


def test_forecasts_start_after_the_latest_month_and_stay_above_zero(spark):
    falling = [max(100 - 5 * i, 0.5) for i in range(20)]
    monthly = _monthly(spark, {"falling": falling, "ended": [7] * 3, "long": [1] * 36})
    got = forecast.forecast_monthly(monthly, "key", 12).collect()
    assert {r.key for r in got} == {"falling", "long"}
    assert min(r.period for r in got) == dt.date(2025, 1, 1)
    assert min(r.lower for r in got) >= 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_month(spark, scale):
    monthly = facts.monthly_by_category(spark, data_dir(scale)).toPandas().astype({"amount": float})
    cutoff = sorted(monthly.period.unique())[-7]
    table = spark.createDataFrame(monthly)
    forecasts = forecast.forecast_monthly(table, "category", 24, train_until=str(cutoff)).toPandas()
    known = monthly[monthly.period <= cutoff].sort_values("period")
    last = known.groupby("category").amount.last().rename("last").reset_index()
    test = monthly[monthly.period > cutoff].merge(forecasts, on=["category", "period"]).merge(last, on="category")
    assert len(test) > 20
    assert (test.amount - test.forecast).abs().sum() < (test.amount - test["last"]).abs().sum()
