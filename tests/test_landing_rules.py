"""Landing rules on odd rows, and the single-pass summary against the direct
per-rule computations."""

from __future__ import annotations

from collections import Counter

import pytest

from tables import data_dir, header_row, sales_row, upload, write_tables
from tillscope import labels
from tillscope.operators import facts, landing
from tillscope.plans import facts as jobs
from tillscope.sources import read_landed

FOOD = labels.FOOD_CATEGORY


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summary_gives_the_same_verdicts_and_cube(spark, scale):
    t = read_landed(spark, data_dir(scale))
    direct = landing.upload_verdicts(t.files, t.scan_lines, t.workbook_rows)
    summary = landing.upload_summary(t.scan_lines)
    via_summary = landing.verdicts_from_stats(
        t.files, t.workbook_rows, landing.summary_stats(summary))
    assert _rows(direct) == _rows(via_summary)
    per_upload = facts.upload_cube(landing.clean_rows(t.scan_lines))
    assert _rows(per_upload) == _rows(landing.summary_cube(summary).select(*per_upload.columns))


def test_odd_values_are_typed_or_dropped(spark, tmp_path):
    rows = [
        sales_row(1, 1, 2023.9, 12.5, FOOD, "A", "SPE", -5),      # truncates to 2023-12
        sales_row(1, 2, 2023, 0, FOOD, "A", "SPE", 1),            # month 0: dropped
        sales_row(1, 3, 2023, 13, FOOD, "A", "SPE", 1),           # month 13: dropped
        sales_row(1, 4, 999.5, 1, FOOD, "A", "SPE", 1),           # year 999: dropped
        sales_row(1, 5, 2024, 1, FOOD + " ", "A", "spe", None),   # labels pass unchanged
        sales_row(1, 6, 2024, 1, FOOD, "Alat Musik ", None, 0),   # not exactly out of scope
    ]
    folder = write_tables(str(tmp_path), [upload(1)], rows, [header_row(1)])
    got = {r.row_num: r for r in jobs.land_sales_facts(spark, folder).collect()}
    assert sorted(got) == [1, 5, 6]
    assert (got[1].year, got[1].month, str(got[1].period), got[1].year_month) == (
        2023, 12, "2023-12-01", "2023-12")
    assert float(got[1].amount) == -5.0
    assert (got[5].category, got[5].classification, got[5].amount) == (FOOD + " ", "spe", None)
    [report] = jobs.load_quality_report(spark, folder).collect()
    assert (report.rows_in, report.bad_date, report.rows_kept) == (6, 3, 3)


def test_complete_header_without_rows_is_accepted(spark, tmp_path):
    folder = write_tables(str(tmp_path), [upload(1), upload(2, "b.xlsx")],
                          [sales_row(2, 1, 2024, 1, FOOD, "A", "SPE", 3)],
                          [header_row(1), header_row(2)])
    assert jobs.reject_uploads(spark, folder).count() == 0
    report = {r.upload_id: (r.rows_in, r.accepted) for r in
              jobs.load_quality_report(spark, folder).collect()}
    assert report == {1: (0, True), 2: (1, True)}


def test_header_names_repeated_or_blank(spark, tmp_path):
    names = ["tahun", "tahun", None, "bulan", "kategori", "subkategori", "klasifikasi",
             "total_expenditure", "total_quantity", "extra"]
    folder = write_tables(str(tmp_path), [upload(1)], [], [header_row(1, names)])
    present = {r.column_name: r.present for r in
               jobs.check_required_columns(spark, folder).collect()}
    assert all(present.values()) and len(present) == 7


def test_classification_filter_matches_null_only_through_a_null_member(spark):
    df = spark.createDataFrame([("SPE",), (None,), ("spe",)], "classification string")

    def keep(values):
        kept = df.filter(facts.member_of(df["classification"], values)).collect()
        return sorted((r.classification or "") for r in kept)

    assert keep(["SPE", None]) == ["", "SPE"]
    assert keep(["SPE"]) == ["SPE"]
    assert keep([]) == []
    assert keep(None) == ["", "SPE", "spe"]


def test_preview_ranks_only_the_blocks_it_starts_in(spark):
    size = landing.PREVIEW_BLOCK
    # Made-up row numbers: a long upload, one with a gap and a copy, a short one, and odd ones.
    numbers = {1: [*range(5000)], 2: [3, 9 * size, 9 * size, *range(20 * size, 30 * size)], 3: [7 * size], 4: [None, None, 1, 2, 900], None: [5, 6]}
    rows = [(u, k) for u, ks in numbers.items() for k in ks]
    blocks = spark.createDataFrame([(u, None if k is None else k // size) for u, k in rows], "upload_id long, block long")
    assert _rows(landing.first_blocks(blocks, 3)) == Counter([(1, 0), (2, 0), (2, 9), (3, 7), (4, None), (4, 0), (None, 0)])

    columns = "tahun double, bulan double, kategori string, subkategori string, klasifikasi string, total_expenditure decimal(18,2), " \
        "total_quantity decimal(18,2), kode_outlet string, nama_barang string"
    lines = spark.createDataFrame([(u, k, 2023.0, 1.0, "c", "s", None, None, None, None, None) for u, k in rows], "upload_id long, row_num int, " + columns)
    got = landing.preview(lines, 3).select("upload_id", "pos", "row_num")
    first = {u: sorted(ks, key=lambda k: -1 if k is None else k)[:3] for u, ks in numbers.items()}
    assert _rows(got) == Counter((u, i, k) for u, ks in first.items() for i, k in enumerate(ks, 1))
