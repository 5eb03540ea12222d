"""Streaming jobs drained over several arrival files, with a restart in between,
must equal the batch jobs over the same rows."""

from __future__ import annotations

import os
import pathlib
from collections import Counter

import pytest

from tables import header_row, sales_row, sheet_rows, upload, write_table, write_tables
from tillscope import labels, storage, streaming
from tillscope.plans import facts as batch_facts
from tillscope.plans import streams
from tillscope.plans import wide_sheets as batch_sheets
from tillscope.sources.tables import SCHEMAS

FOOD = labels.FOOD_CATEGORY
OTHER = "Barang Lainnya"

# Made-up uploads and arrival files for the test.
FILES = [upload(1, "a.xlsx", 0), upload(2, "b.xlsx", 1), upload(3, "b.xlsx", 5),
         upload(4, "c.xlsx", 6)]

# Arrival files of first-sheet rows, in landing order.
ARRIVALS = [
    [sales_row(1, 1, 2023, 1, FOOD, "Drinks", "SPE", 10),
     sales_row(1, 2, 2023, 2, FOOD, "Drinks", "SPE", 11),
     sales_row(2, 1, 2023, 1, OTHER, "Pharmacy", "Non-SPE", 20),
     sales_row(2, 2, 2023, 2, OTHER, "Pharmacy", None, 21)],
    [sales_row(2, 3, 2023, 3, OTHER, "Pharmacy", "SPE", 22),
     sales_row(3, 1, 2023, 1, OTHER, "Pharmacy", "SPE", 30),
     sales_row(3, 2, 2023, 3, OTHER, "Pharmacy", "SPE", 31),
     sales_row(3, 3, 2023, 13, OTHER, "Pharmacy", "SPE", 99)],
    [sales_row(1, 3, None, 3, FOOD, "Drinks", "SPE", 12),
     sales_row(4, 1, 2022, 3, FOOD, "Tobacco", "Non-SPE", 40),
     sales_row(4, 2, 2022, 2, FOOD, "Tobacco", "SPE", 41),
     sales_row(4, 2, 2022, 2, FOOD, "Tobacco", "SPE", 41),
     sales_row(4, 3, 2024, 1, FOOD, "Tobacco", "SPE", 42)],
]

MONTHS = ["Jan-22", "Feb-22", "Jan-23"]
SHEET_ARRIVALS = [
    sheet_rows(1, 1, "Riil", [None, None, ["Periode", *MONTHS], ["S", 10, 20, 30]])
    + sheet_rows(1, 2, "IPR", [["Indeks Penjualan Riil", *MONTHS]]),
    sheet_rows(1, 2, "IPR", [["S", 100, 101, 102]], first_row=1)
    + sheet_rows(2, 1, "riil", [None, None, ["Periode", *MONTHS], ["T", 5, 5, 6]])
    + sheet_rows(2, 2, "ipr", [["Indeks Penjualan Riil", *MONTHS], ["T", 1, 2, 3]]),
]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _stream(spark, folder, name):
    schema = SCHEMAS[name]
    return (spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
            .option("maxFilesPerTrigger", 1).parquet(folder))


@pytest.fixture(scope="module")
def setup(tmp_path_factory):
    base = tmp_path_factory.mktemp("stream")
    tables = write_tables(
        str(base / "tables"), FILES, [r for batch in ARRIVALS for r in batch],
        [header_row(i) for i in (1, 2, 3, 4)] + [r for b in SHEET_ARRIVALS for r in b],
    )
    arrivals = str(base / "arrivals")
    os.makedirs(arrivals)
    return tables, arrivals, str(base / "out")


def _land(spark, tables, arrivals, out, files):
    for i in files:
        write_table(arrivals, "scan_lines", ARRIVALS[i], f"scan_lines-{i:03d}.parquet")
    lookups = batch_facts.read_landed(spark, tables)
    for job, target in ((streaming.fact_landing_stream, "land"),
                        (streaming.monthly_cube_stream, "monthly")):
        q = job(_stream(spark, arrivals, "scan_lines"), lookups.files, lookups.workbook_rows,
                f"{out}/{target}", f"{out}/{target}-checkpoint")
        q.awaitTermination()
        assert q.exception() is None


def test_landing_and_monthly_streams_survive_restart(spark, setup):
    tables, arrivals, out = setup
    _land(spark, tables, arrivals, out, [0, 1])
    # Before the late null year arrives, upload 1 is still accepted.
    assert 1 in {r.upload_id for r in streaming.streamed_facts(spark, f"{out}/land").collect()}
    _land(spark, tables, arrivals, out, [2])
    _land(spark, tables, arrivals, out, [])

    assert _rows(streaming.streamed_facts(spark, f"{out}/land")) == _rows(
        batch_facts.land_sales_facts(spark, tables))
    rejected = {r.upload_id: r.reason for r in
                streaming.streamed_rejects(spark, f"{out}/land").collect()}
    assert rejected == {1: "null_year_or_month"}
    assert _rows(streaming.streamed_monthly_by_category(spark, f"{out}/monthly")) == _rows(
        batch_facts.monthly_by_category(spark, tables))
    assert _rows(streaming.streamed_kpis(spark, f"{out}/monthly")) == _rows(
        batch_facts.latest_kpis(spark, tables))


def test_comparison_stream_uses_rows_from_every_batch(spark, setup):
    tables, arrivals, out = setup
    files = batch_facts.read_landed(spark, tables).files
    for i, rows in enumerate(SHEET_ARRIVALS):
        write_table(arrivals, "workbook_rows", rows, f"workbook_rows-{i:03d}.parquet")
        q = streaming.index_comparison_stream(
            _stream(spark, arrivals, "workbook_rows"), files,
            f"{out}/cmp", f"{out}/cmp-checkpoint")
        q.awaitTermination()
        assert q.exception() is None
    got = _rows(streaming.streamed_comparison(spark, f"{out}/cmp"))
    assert got == _rows(batch_sheets.compare_indices(spark, tables))
    assert sum(got.values()) == 6


def test_waiting_files_are_one_batch(spark, tmp_path):
    """Files that wait together share the fixed cost of a batch."""
    sheets = [r for b in SHEET_ARRIVALS for r in b]
    root = write_tables(str(tmp_path / "tables"), FILES, [], [header_row(i) for i in (1, 2, 3, 4)])
    for name, parts in (("scan_lines", ARRIVALS), ("workbook_rows", SHEET_ARRIVALS)):
        for i, rows in enumerate(parts):
            write_table(root, name, rows, f"{name}-{i}.parquet")
    streams.stream_land_sales_facts(spark, root)
    streams.stream_monthly_by_category(spark, root)
    streams.stream_compare_indices(spark, root)
    out = pathlib.Path(storage.stream_root(spark, root).removeprefix("file:"))
    for folder in ("fact_landing/out/staged", "monthly_cube/out/stats", "index_comparison/out/versions"):
        assert [p.name for p in (out / folder).glob("batch_id=*")] == ["batch_id=0"]
    # Each bucket of uploads gets one file, however many tasks had rows of it.
    buckets = {p.parent for p in (out / "index_comparison/out/rows").glob("bucket=*/*/*.parquet")}
    assert len(buckets) == len({r["upload_id"] for r in sheets} | {1, 2, 3, 4})
    assert len(list((out / "index_comparison/out/rows").glob("bucket=*/*/*.parquet"))) == len(buckets)
