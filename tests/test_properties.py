"""Invariants of the index and growth rules on generated data."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillscope.operators import index, kpi, trends

MONTHS = [dt.date(2022, m, 1) for m in range(1, 13)] + [dt.date(2023, m, 1) for m in range(1, 7)]


def _turnover_cells(spark, series):
    rows = []
    for s, values in series.items():
        for col, (month, v) in enumerate(zip(MONTHS, values), start=1):
            rows.append((1, "turnover", 3, col, s, month.isoformat(), v, v is None))
    return spark.createDataFrame(
        rows, "upload_id bigint, role string, row_pos int, col_pos int, label string, "
              "header string, value double, blank boolean")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=1, max_value=1e6), min_size=18, max_size=18))
def test_base_year_index_averages_100(spark, values):
    cells = _turnover_cells(spark, {"S": values})
    parsed = index.parse_period_label(index.unpivot_turnover(cells))
    got = [r.sales_index for r in index.fixed_base_index(parsed, 2022).collect()
           if r.period.year == 2022]
    assert sum(got) / len(got) == pytest.approx(100.0, abs=0.05)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10_000), min_size=18, max_size=18),
       st.integers(min_value=2, max_value=50))
def test_growth_and_rebasing_ignore_scale(spark, amounts, factor):
    def cube(scale):
        rows = [(m, "Barang Lainnya", "X", "SPE", decimal.Decimal(a * scale),
                 decimal.Decimal(a * scale), 1, 0) for m, a in zip(MONTHS, amounts)]
        return spark.createDataFrame(
            rows, "period date, category string, subcategory string, classification string, "
                  "amount decimal(28,2), quantity decimal(28,2), n_rows bigint, null_amounts bigint")

    base, scaled = cube(1), cube(factor)
    k1 = {r.period: (r.yoy_pct, r.mom_pct) for r in kpi.kpi_history(base).collect()
          if r.kpi == "non_food"}
    k2 = {r.period: (r.yoy_pct, r.mom_pct) for r in kpi.kpi_history(scaled).collect()
          if r.kpi == "non_food"}
    assert k1.keys() == k2.keys()
    for p in k1:
        assert k1[p] == pytest.approx(k2[p])
    r1 = trends.rebase_category(trends.monthly_by(base, "category")).orderBy("period").collect()
    r2 = trends.rebase_category(trends.monthly_by(scaled, "category")).orderBy("period").collect()
    assert r1[0].rebased == 1.0
    assert [x.rebased for x in r1] == pytest.approx([x.rebased for x in r2])


def test_results_survive_repartitioning(spark):
    values = [float(100 + 7 * i % 13) for i in range(18)]
    cells = _turnover_cells(spark, {"A": values, "B": values[::-1]})
    parsed = index.parse_period_label(index.unpivot_turnover(cells))
    a = sorted(index.fixed_base_index(parsed, 2022).collect())
    b = sorted(index.fixed_base_index(parsed.repartition(7, "col_pos"), 2022).collect())
    assert a == b
