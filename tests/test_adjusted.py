"""Adjusted turnover and upload revisions against their reference SQL."""

from __future__ import annotations

import pytest

from oracle import run_sql
from tables import data_dir
from tillscope.plans import adjusted

# Columns that identify a row.
JOBS = {
    "real_sales_index": ("period", "category"),
    "same_outlet_growth": ("period", "category"),
    "seasonal_adjustment": ("period", "category"),
    "upload_revisions": ("upload_id", "period", "category"),
    "turnover_vintages": ("vintage", "period", "category"),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, scale, job):
    root = data_dir(scale)
    columns, rows = run_sql(root, getattr(adjusted, f"{job.upper()}_SQL"))
    df = getattr(adjusted, job)(spark, root)
    assert df.columns == columns

    def by_key(found):
        keyed = {tuple(r[columns.index(k)] for k in JOBS[job]): r for r in found}
        assert len(keyed) == len(found)
        return keyed

    got, want = by_key(df.collect()), by_key(rows)
    assert got.keys() == want.keys()
    assert want or scale != "sf0.01"  # the smaller tables need not have such rows
    for key, row in want.items():
        for name, a, b in zip(columns, got[key], row):
            assert a == (pytest.approx(b, rel=1e-9, abs=1e-9) if isinstance(b, float) else b), (key, name)
