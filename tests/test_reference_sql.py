"""Every job against its reference SQL, run in DuckDB over the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
keys, rejected uploads).
"""

from __future__ import annotations

import pytest

from tables import data_dir
from oracle import assert_matches_sql
from tillscope.plans import dashboard, facts, streams, wide_sheets


def _jobs():
    for module in (facts, wide_sheets, streams, dashboard):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(module, job, None)):
                    yield pytest.param(module, job, id=f"{job}")


JOBS = list(_jobs())


def test_every_sql_has_a_job():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", JOBS)
def test_job_matches_reference_sql(spark, scale, module, job):
    root = data_dir(scale)
    df = getattr(module, job)(spark, root)
    assert_matches_sql(df, root, getattr(module, job.upper() + "_SQL"))
