"""Landing, KPI, growth and trend rules on a small hand-checked upload."""

from __future__ import annotations

import pytest

from tables import header_row, sales_row, upload, write_tables
from tillscope import labels
from tillscope.plans import facts as jobs

FOOD = labels.FOOD_CATEGORY
OTHER = "Barang Lainnya"
MUSIC = labels.EXCLUDED_SUBCATEGORIES[0]

# Made-up sales rows for the test, including rows every cleaning rule drops.
SALES = [
    (2022, 1, FOOD, "Drinks", "SPE", 100),
    (2022, 1, FOOD, "Drinks", None, 50),
    (2022, 1, FOOD, "Tobacco", "Non-SPE", 50),
    (2022, 1, OTHER, "Pharmacy", "SPE", 0),
    (2022, 12, FOOD, "Drinks", "SPE", 120),
    (2022, 12, FOOD, "Tobacco", "Non-SPE", 80),
    (2022, 12, OTHER, "Pharmacy", "SPE", 40),
    (2023, 1, FOOD, "Drinks", "SPE", 150),
    (2023, 1, FOOD, "Drinks", "SPE", None),
    (2023, 1, FOOD, "Tobacco", "Non-SPE", 100),
    (2023, 1, OTHER, "Pharmacy", "SPE", 30),
    (2023, 1, OTHER, MUSIC, "SPE", 999),
    (2023, 1, None, "Drinks", "SPE", 999),
    (2023, 1, OTHER, None, "SPE", 999),
    (2023, 13, FOOD, "Drinks", "SPE", 999),
]


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sales_small"))
    rows = [sales_row(1, i, *r) for i, r in enumerate(SALES, start=1)]
    return write_tables(folder, [upload(1)], rows, [header_row(1)])


def _kpi(spark, small, job):
    r = getattr(jobs, job)(spark, small).collect()
    assert len(r) == 1
    return r[0]


@pytest.mark.parametrize(
    "job,total,prev_year,prev_month,yoy,mom",
    [
        ("kpi_food", 250, 200, 200, 25.0, 25.0),
        ("kpi_non_food", 30, 0, 40, 0.0, -25.0),
        ("kpi_classified", 180, 100, 160, 80.0, 12.5),
        ("kpi_combined", 280, 200, 240, 40.0, 16.666667),
    ],
)
def test_headline_kpis(spark, small, job, total, prev_year, prev_month, yoy, mom):
    r = _kpi(spark, small, job)
    assert (float(r.total), float(r.prev_year_total), float(r.prev_month_total)) == (
        total, prev_year, prev_month)
    assert r.yoy_pct == pytest.approx(yoy)
    assert r.mom_pct == pytest.approx(mom)
    assert r.is_negative is (yoy < 0)
    assert str(r.period) == "2023-01-01"


def test_landing_keeps_eleven_rows(spark, small):
    assert jobs.land_sales_facts(spark, small).count() == 11
    report = jobs.load_quality_report(spark, small).collect()[0]
    assert (report.rows_in, report.null_key, report.excluded, report.bad_date, report.rows_kept) \
        == (15, 2, 1, 1, 11)


def test_share(spark, small):
    r = _kpi(spark, small, "classification_share")
    assert (float(r.primary_total), float(r.other_total)) == (180.0, 100.0)
    assert r.primary_pct == pytest.approx(64.285714)
    assert r.other_pct == pytest.approx(35.714286)


def test_group_growth(spark, small):
    cat = {r.category: (r.yoy_pct, r.mom_pct) for r in jobs.growth_by_category(spark, small).collect()}
    assert cat[FOOD] == pytest.approx((25.0, 25.0))
    assert cat[OTHER][0] is None and cat[OTHER][1] == pytest.approx(-25.0)
    sub = {r.subcategory: (r.yoy_pct, r.mom_pct)
           for r in jobs.growth_by_subcategory(spark, small).collect()}
    assert sub["Drinks"] == pytest.approx((0.0, 25.0))
    assert sub["Pharmacy"][0] is None
    assert sub["Tobacco"] == pytest.approx((100.0, 25.0))


def test_best_growth_ties_go_to_smallest_label(spark, small):
    best = {(r.level, r.basis): (r.label, r.growth_pct)
            for r in jobs.best_growth(spark, small).collect()}
    assert best[("subcategory", "yoy")] == ("Tobacco", pytest.approx(100.0))
    assert best[("subcategory", "mom")] == ("Drinks", pytest.approx(25.0))


def test_rebase_rules(spark, small):
    cat = sorted((r.category, str(r.period), r.rebased)
                 for r in jobs.rebase_category(spark, small).collect())
    assert [x[2] for x in cat if x[0] == FOOD] == pytest.approx([1.0, 1.0, 1.25])
    assert [x[2] for x in cat if x[0] == OTHER] == [1.0, 1.0, 1.0]
    sub = sorted((r.subcategory, str(r.period), r.rebased)
                 for r in jobs.rebase_subcategory(spark, small).collect())
    assert [x[2] for x in sub if x[0] == "Drinks"] == pytest.approx([1.0, 0.8, 1.0])
    assert [x[2] for x in sub if x[0] == "Tobacco"] == pytest.approx([1.0, 1.6, 2.0])
    assert not [x for x in sub if x[0] == "Pharmacy"]


def test_report_texts(spark, small):
    texts = {r.kpi: (r.value_text, r.growth_text) for r in jobs.kpi_report(spark, small).collect()}
    assert texts["food"] == ("Rp 250", "25.00% YoY 25.00% MoM")
    assert texts["non_food"] == ("Rp 30", "0.00% YoY -25.00% MoM")
    assert texts["share"] == ("SPE: Rp 180 (64.3%)", "Non-SPE: Rp 100 (35.7%)")
    assert texts["best_subcategory"] == ("Tobacco", "100.00% YoY")


def test_null_year_rejects_whole_upload(spark, tmp_path):
    rows = [sales_row(1, 1, 2022, 1, FOOD, "Drinks", "SPE", 5),
            sales_row(1, 2, None, 1, FOOD, "Drinks", "SPE", 5),
            sales_row(2, 1, 2022, 1, FOOD, "Drinks", "SPE", 7)]
    folder = write_tables(str(tmp_path), [upload(1, "a.xlsx"), upload(2, "b.xlsx")], rows,
                          [header_row(1), header_row(2, REQUIRED_PADDED)])
    rejected = jobs.reject_uploads(spark, folder).collect()
    assert [(r.upload_id, r.reason, list(r.missing_columns)) for r in rejected] == [
        (1, "null_year_or_month", [])]
    assert [r.upload_id for r in jobs.land_sales_facts(spark, folder).collect()] == [2]


# Header names padded with tabs, no-break spaces and in mixed case still match.
REQUIRED_PADDED = ["\tTahun", "BULAN ", " kategori ", "SubKategori", "klasifikasi",
                   "Total_Expenditure", "total_quantity　"]


def test_missing_header_columns_are_listed_in_order(spark, tmp_path):
    rows = [sales_row(1, 1, 2022, 1, FOOD, "Drinks", "SPE", 5)]
    folder = write_tables(str(tmp_path), [upload(1), upload(2, "other.xlsx")], rows,
                          [header_row(1, ["kategori", "tahun", "extra"])])
    got = {r.upload_id: (r.reason, list(r.missing_columns))
           for r in jobs.reject_uploads(spark, folder).collect()}
    assert got[1] == ("missing_columns", ["bulan", "subkategori", "klasifikasi",
                                          "total_expenditure", "total_quantity"])
    assert got[2] == ("missing_columns", list(labels.REQUIRED_COLUMNS))


def test_latest_accepted_upload_of_a_name_wins(spark, tmp_path):
    files = [upload(1, "x.xlsx", minutes=0), upload(2, "x.xlsx", minutes=5),
             upload(3, "x.xlsx", minutes=9)]
    rows = [sales_row(1, 1, 2022, 1, FOOD, "A", "SPE", 1),
            sales_row(2, 1, 2022, 1, FOOD, "A", "SPE", 2),
            sales_row(3, 1, None, 1, FOOD, "A", "SPE", 3)]
    folder = write_tables(str(tmp_path), files, rows, [header_row(i) for i in (1, 2, 3)])
    assert [r.upload_id for r in jobs.upsert_latest_uploads(spark, folder).collect()] == [2]


def test_empty_facts_give_one_zero_kpi_row(spark, tmp_path):
    folder = write_tables(str(tmp_path), [upload(1)], [], [header_row(1)])
    r = _kpi(spark, folder, "kpi_food")
    assert r.period is None and float(r.total) == 0 and r.yoy_pct == 0.0
    assert [(x.level, x.label) for x in jobs.best_growth(spark, folder).collect()] == [
        ("category", "-"), ("category", "-"), ("subcategory", "-"), ("subcategory", "-")]
