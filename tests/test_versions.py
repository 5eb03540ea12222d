"""Facts and cube kept up to date as uploads arrive in files of their own: only the
months concerned are written, and the result equals a table built anew.  All rows
are made up."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tables import SCHEMAS, header_row, sales_row, upload, write_table, write_tables
from tillscope import storage, versions
from tillscope.plans import adjusted, facts

# File, minute of arrival and (year, month, amount) rows; a null month rejects the upload.
UPLOADS = {
    1: ("a.xlsx", 0, [(2023, 1, 5), (2023, 2, 6)]),
    2: ("b.xlsx", 1, [(2023, 2, 7), (2023, 3, None)]),
    3: ("a.xlsx", 9, [(2023, 2, 60), (2023, 4, 8)]),
    4: ("a.xlsx", 5, [(2023, 1, 50), (2023, 5, 9)]),
    5: ("b.xlsx", 8, [(2023, 6, 1), (2023, None, 1)]),
}


def rows_of(i: int) -> list[dict]:
    return [sales_row(i, k, y, m, "c", "x", "SPE", a) for k, (y, m, a) in enumerate(UPLOADS[i][2])]


class Landing:
    """A folder in which uploads land one by one, each in a file of its own."""

    def __init__(self, folder: str):
        self.root, self.ids = write_tables(folder, [], [], []), []
        os.remove(f"{folder}/scan_lines.parquet")
        os.mkdir(f"{folder}/scan_lines.parquet")

    def add(self, i: int) -> None:
        self.ids.append(i)
        write_table(self.root, "workbook_files", [upload(k, *UPLOADS[k][:2]) for k in self.ids])
        write_table(self.root, "workbook_rows", [header_row(k) for k in self.ids])
        pq.write_table(pa.Table.from_pylist(rows_of(i), schema=SCHEMAS["scan_lines"]), f"{self.root}/scan_lines.parquet/part-{i}.parquet")


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def months_written(before: dict, after: dict) -> set[int]:
    """Months whose rows the second state doesn't share with the first."""
    a, b = before["months"], after["months"]
    return {int(p[5:7]) for p in a.keys() | b.keys() if a.get(p) != b.get(p)}


def test_an_upload_rewrites_only_its_months(spark, tmp_path):
    landing = Landing(str(tmp_path))
    landing.add(1)
    landing.add(2)
    table, first = facts.current_table(spark, landing.root)
    early = table.read(first)
    held = content(early)
    assert facts.current_table(spark, landing.root)[1] == first

    cube_before = content(facts.cube(spark, landing.root))
    landing.add(3)  # replaces upload 1, which had January and February
    _, second = facts.current_table(spark, landing.root)
    assert months_written(first, second) == {1, 2, 4}
    landing.add(4)  # an older version that comes late
    _, third = facts.current_table(spark, landing.root)
    assert months_written(second, third) == set()
    landing.add(5)  # rejected
    _, fourth = facts.current_table(spark, landing.root)
    assert months_written(third, fourth) == set()

    assert {(r.upload_id, r.month) for r in table.read().collect()} == {(2, 2), (2, 3), (3, 2), (3, 4)}
    assert content(early) == held and content(table.read(first)) == held
    assert content(facts.cube(spark, landing.root)) != cube_before


def test_any_order_gives_what_one_build_gives(spark, tmp_path):
    order = random.Random(1).sample(list(UPLOADS), k=5)
    step, whole = Landing(str(tmp_path / "step")), Landing(str(tmp_path / "whole"))
    for i in order:
        step.add(i)
        facts.cube(spark, step.root).count()
    for i in UPLOADS:
        whole.add(i)
    for job in (facts.cube, facts.land_sales_facts, facts.upsert_latest_uploads, adjusted.turnover_vintages):
        assert content(job(spark, step.root)) == content(job(spark, whole.root))


def test_a_changed_file_is_read_again(spark, tmp_path):
    landing = Landing(str(tmp_path))
    landing.add(1)
    assert facts.cube(spark, landing.root).agg({"amount": "sum"}).first()[0] == 11
    path = f"{landing.root}/scan_lines.parquet/part-1.parquet"
    pq.write_table(pa.Table.from_pylist(rows_of(1)[:1], schema=SCHEMAS["scan_lines"]), path)
    assert [r.amount for r in facts.cube(spark, landing.root).collect()] == [5]


def test_months_are_written_where_their_rows_are(spark, tmp_path):
    table = versions.MonthTable(spark, str(tmp_path), "period date, amount int")
    months = ["2023-01-01", "2023-02-01"]
    # Made-up amounts in three tasks, each with rows of both months.
    rows = spark.range(0, 600, 1, 3).selectExpr("if(id % 2 = 0, date'2023-01-01', date'2023-02-01') AS period", "int(id) AS amount")
    before = spark.conf.get(storage.OPEN_FILES_CONF)
    table.replace(None, months, rows)
    assert spark.conf.get(storage.OPEN_FILES_CONF) == before
    assert content(table.read()) == content(rows)
    # A shuffle by month would leave one file for each.
    assert [len(list(tmp_path.glob(f"data/*/period={m}/*.parquet"))) for m in months] == [3, 3]
