"""Jobs on inputs that are odd, large or change between runs; all rows are made up."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tables import SCHEMAS, header_row, sales_row, sheet_rows, upload, write_table, write_tables
from tillscope.plans import facts, streams, wide_sheets



def test_bad_sheet_values_stay_in_their_cell(spark, tmp_path):
    months = ["Jan-22", "Feb-22", "Mar-22", "Apr-22", "May-22\n"]
    turnover = [["S", "12d", "NaN", "Infinity", "3", "7"], ["T", "1e30", "1", "1", "1", "1"]]
    rows = []
    for i in (1, 2):
        body = turnover if i == 1 else [["S", 1, 2, 3, 2, 9]]
        rows += sheet_rows(i, 1, "Riil", [None, None, ["Periode", *months], *body])
        rows += sheet_rows(i, 2, "IPR", [["Indeks Penjualan Riil", *months], *[[r[0], 5, 5, 5, 5, 5] for r in body]])
    root = write_tables(str(tmp_path), [upload(1), upload(2)], [], [header_row(1), header_row(2), *rows])
    got = {(r.upload_id, r.series, r.month): r.sales_index for r in wide_sheets.compare_indices(spark, root).collect()}
    assert [got[1, "S", m] for m in (1, 2, 3, 4)] == [None, None, None, 100.0]
    assert [got[2, "S", m] for m in (1, 2, 3, 4)] == [50.0, 100.0, 150.0, 100.0]
    assert got[1, "T", 1] == 400.0 and not any(m == 5 for _, _, m in got)


def test_large_hierarchy(spark, tmp_path):
    tree = [{"subgroup_label": f"s{i}", "group_label": f"g{i}", "fact_category": f"c{i}", "group_pos": i, "subgroup_pos": 1}
            for i in range(10_050)]
    rows = sheet_rows(1, 1, "Riil", [None, None, ["Periode", "Jan-22", "Feb-22"], ["g7", 1, 2]])
    rows += sheet_rows(1, 2, "IPR", [["Indeks Penjualan Riil", "Jan-22", "Feb-22"], ["g7", 3, 4]])
    sales = [sales_row(1, 1, 2023, 1, "c7", "x", "SPE", 1), sales_row(1, 2, 2023, 1, "other", "y", "SPE", 1)]
    root = write_tables(str(tmp_path), [upload(1)], sales, [header_row(1), *rows], tree)
    assert wide_sheets.group_series(spark, root).count() == 2
    assert wide_sheets.group_correlation(spark, root).count() == 10_050
    assert [r.subcategory for r in facts.subcategory_options(spark, root).collect()] == ["x"]
    assert [r.category for r in facts.filter_sales(spark, root).collect()] == ["c7"]


def test_current_facts_follow_late_rows_and_rejections(spark, tmp_path):
    files, head = [upload(1, "a.xlsx", 0), upload(2, "a.xlsx", 1)], [header_row(1), header_row(2)]
    sales = [sales_row(1, 1, 2023, 1, "c", "x", "SPE", 5), sales_row(2, 1, 2023, 1, "c", "x", "SPE", 6)]
    root = write_tables(str(tmp_path), files, sales, head)

    def current():
        return sorted((r.upload_id, r.row_num) for r in facts.upsert_latest_uploads(spark, root).collect())

    assert current() == [(2, 1)]
    write_table(root, "scan_lines", [*sales, sales_row(2, 2, 2023, 2, "c", "x", "SPE", 7)])
    assert current() == [(2, 1), (2, 2)]
    write_table(root, "scan_lines", [*sales, sales_row(2, 2, None, 2, "c", "x", "SPE", 7)])
    assert current() == [(1, 1)]


def test_streams_read_tables_that_are_folders(spark, tmp_path):
    sales = [sales_row(1, i, 2023, 1 + i % 3, "c", "x", "SPE", i + 1) for i in range(6)]
    root = write_tables(str(tmp_path), [upload(1)], [], [header_row(1)])
    os.remove(f"{root}/scan_lines.parquet")
    os.mkdir(f"{root}/scan_lines.parquet")
    for k in (0, 3):
        pq.write_table(pa.Table.from_pylist(sales[k : k + 3], schema=SCHEMAS["scan_lines"]), f"{root}/scan_lines.parquet/part-{k}.parquet")
    want = sorted(map(tuple, facts.monthly_by_category(spark, root).collect()))
    assert len(want) == 3
    assert sorted(map(tuple, streams.stream_monthly_by_category(spark, root).collect())) == want
    assert streams.stream_land_sales_facts(spark, root).count() == 6
