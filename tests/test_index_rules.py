"""Fixed-base index, gap removal and correlation rules on small hand-built sheets."""

from __future__ import annotations

import datetime as dt

import pytest

from tables import header_row, sheet_rows, upload, write_tables
from tillscope.plans import wide_sheets as jobs

MONTHS = ["Jan-22", "Feb-22", "Mar-22", "Jan-23"]

# Made-up turnover and benchmark sheets for the test.
TURNOVER = [
    ["Inverse", 100, 200, 300, 400],
    ["Gappy", 50, None, 150, 200],
    ["Flat", 10, 10, 10, 10],
    ["ZeroBase", 0, 0, 0, 5],
    ["NoBase", None, None, None, 7],
    ["Tainted", 10, 20, 30, 40],
    ["Unmatched", 1, 2, 3, 4],
    [None, 9, 9, 9, 9],
]

BENCHMARK = [
    ["Inverse", 130, 120, 110, 100],
    ["Gappy", 90, 100.25, 110, 120],
    ["Flat", 100, 101, 102, 103],
    ["ZeroBase", 100, 101, 102, 103],
    ["NoBase", 100, 101, 102, 103],
    ["Tainted", 100, 101, 102, 103],
    ["Tainted", 100, None, 102, 103],
]

GROUPS = ["Inverse", "Gappy", "Flat", "ZeroBase", "NoBase"]


@pytest.fixture(scope="module")
def sheets(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index_small"))
    rows = [header_row(1)]
    rows += sheet_rows(1, 1, "Notes", [["made-up notes sheet for the test"]])
    rows += sheet_rows(1, 2, "RIIL", [["Turnover title"], None, ["Periode", *MONTHS], *TURNOVER])
    rows += sheet_rows(1, 3, "ipr", [["Indeks Penjualan Riil", *MONTHS], *BENCHMARK])
    tree = [{"subgroup_label": f"{g} sub", "group_label": g, "fact_category": g,
             "group_pos": i, "subgroup_pos": 1} for i, g in enumerate(GROUPS, start=1)]
    return write_tables(folder, [upload(1)], [], rows, tree)


def test_comparison_rows(spark, sheets):
    rows = jobs.compare_indices(spark, sheets).collect()
    assert len(rows) == 20
    by_series = {}
    for r in sorted(rows, key=lambda r: (r.series, r.period)):
        by_series.setdefault(r.series, []).append((r.sales_index, r.benchmark_index))
    assert set(by_series) == set(GROUPS)
    assert [s for s, _ in by_series["Inverse"]] == [50.0, 100.0, 150.0, 200.0]
    assert [s for s, _ in by_series["Gappy"]] == [50.0, None, 150.0, 200.0]
    assert [b for _, b in by_series["Gappy"]] == [90.0, 100.2, 110.0, 120.0]
    assert all(s is None for s, _ in by_series["ZeroBase"] + by_series["NoBase"])


def test_coverage_label(spark, sheets):
    [r] = jobs.coverage_range(spark, sheets).collect()
    assert r.label == "01/2022 - 01/2023"


def test_group_and_subgroup_correlation_null_rules(spark, sheets):
    groups = {r.series: (r.n_pairs, r.r) for r in jobs.group_correlation(spark, sheets).collect()}
    assert groups["Inverse"][1] == pytest.approx(-1.0)
    assert groups["Gappy"] == (3, pytest.approx(1.0))
    assert groups["Flat"][1] is None
    assert groups["ZeroBase"] == (0, None)
    assert groups["NoBase"] == (0, None)
    bands = {r.series: (r.strength, r.r_label)
             for r in jobs.correlation_strength(spark, sheets).collect()}
    assert bands["Gappy"] == ("Sangat Kuat", "r = 1.000")
    assert bands["Inverse"] == ("Sangat Lemah", "r = -1.000")
    assert bands["Flat"] == ("Sangat Lemah", "r = nan")


def test_gap_report_and_duplicates(spark, sheets):
    gaps = {r.label: (r.n_rows, r.blank_cells) for r in jobs.index_gap_report(spark, sheets).collect()}
    assert gaps == {"Tainted": (2, 1)}
    dups = [(r.role, r.label, r.n_rows) for r in jobs.duplicate_series_labels(spark, sheets).collect()]
    assert dups == [("benchmark", "Tainted", 2)]


def test_month_labels(spark, tmp_path):
    headers = ["Jan-68", "jan-69", "Mei-22", "DEC-99", dt.date(2021, 3, 15), "Jan-2022", " Feb-22"]
    rows = sheet_rows(1, 1, "Riil", [None, None, ["Periode", *headers], ["S", 1, 2, 3, 4, 5, 6, 7]])
    folder = write_tables(str(tmp_path), [upload(1)], [], rows)
    got = {r.period_label: r.period for r in jobs.parse_period_label(spark, folder).collect()}
    assert got["Jan-68"] == dt.date(2068, 1, 1)
    assert got["jan-69"] == dt.date(1969, 1, 1)
    assert got["DEC-99"] == dt.date(1999, 12, 1)
    assert got["2021-03-15"] == dt.date(2021, 3, 1)
    assert got["Mei-22"] is None and got["Jan-2022"] is None and got[" Feb-22"] is None
    unparsed = {r.header: r.n_columns for r in jobs.unparsed_period_labels(spark, folder).collect()}
    assert unparsed == {"Mei-22": 1, "Jan-2022": 1, " Feb-22": 1}


def test_rounding_is_half_even_on_the_scaled_double(spark, tmp_path):
    # 2139 on a base of 2000 is 106.95; scaling by 10 and rounding gives 107.0,
    # where rounding the decimal 106.95 half to even would give 106.9.
    rows = sheet_rows(1, 1, "Riil", [None, None, ["Periode", "Jan-22", "Jan-23"],
                                     ["S", 2000, 2139]])
    folder = write_tables(str(tmp_path), [upload(1)], [], rows)
    got = sorted(r.sales_index for r in jobs.fixed_base_index(spark, folder).collect())
    assert got == [100.0, 107.0]


def test_short_rows_and_missing_sheets(spark, tmp_path):
    rows = [header_row(1)]
    rows += sheet_rows(1, 1, "Riil ", [None, None, ["Periode", "Jan-22"], ["S", 1]])
    rows += sheet_rows(2, 1, "riil", [None, None, ["Periode", "Jan-22", "Feb-22"], ["S", 5]])
    folder = write_tables(str(tmp_path), [upload(1), upload(2, "g.xlsx")], [], rows)
    routes = {(r.upload_id, r.role): r.present
              for r in jobs.route_workbook_sheets(spark, folder).collect()}
    assert routes[(1, "turnover")] is False and routes[(2, "turnover")] is True
    cells = [(r.header, r.value) for r in jobs.wide_sheet_cells(spark, folder).collect()]
    assert sorted(cells, key=str) == [("Feb-22", None), ("Jan-22", 5.0)]
