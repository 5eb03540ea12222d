"""Shape of the physical plans: no Python evaluation outside workbook decoding,
scans read only the columns they need, small id sets are broadcast."""

from __future__ import annotations

import contextlib
import io

import pytest

from tables import data_dir
from tillscope.operators import landing
from tillscope.plans import facts, wide_sheets
from tillscope.sources import read_landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    facts.kpi_report, facts.best_growth_history, facts.filtered_kpis, facts.preview,
    facts.rebase_subcategory, facts.forecast_turnover, wide_sheets.group_correlation,
    wide_sheets.wide_sheet_cells, wide_sheets.unpivot_benchmark,
])
def test_reports_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_summary_scan_reads_only_needed_columns(spark):
    t = read_landed(spark, data_dir("sf0.001"))
    plan = _plan(landing.upload_summary(t.scan_lines))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "kode_outlet" not in read_schema and "nama_barang" not in read_schema
    assert "loaded_at" not in read_schema
    assert plan.count("+- Exchange") == 1


def test_landing_broadcasts_the_accepted_ids(spark):
    root = data_dir("sf0.001")
    landed = landing.land_sales_facts(facts._clean(spark, root), facts._accepted_ids(spark, root))
    plan = _plan(landed)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "PushedFilters: [IsNotNull(kategori), IsNotNull(subkategori)" in plan
