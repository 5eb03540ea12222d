"""Readers for the landed upload tables.

Each upload of a panel workbook is landed as:

* ``workbook_files`` - one row per upload (id, file name, panel, time, hash);
* ``scan_lines`` - the typed data rows of the workbook's first sheet;
* ``workbook_rows`` - raw rows of the other sheets plus the first sheet's
  header row, as arrays of ``(kind, value)`` cells;
* ``commodity_tree`` - the fixed product hierarchy of the wide sheets.

The readers are lazy Parquet scans; Catalyst prunes columns and pushes filters
into them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("workbook_files", "scan_lines", "workbook_rows", "commodity_tree")

# Declared schemas of the landed tables: reads skip schema inference, and a
# file whose columns drift from them fails at the scan instead of downstream.
SCHEMAS = {
    "workbook_files": (
        "upload_id bigint, file_name string, panel_code string, uploaded_at timestamp_ntz, "
        "byte_size bigint, content_hash string, uploader string"
    ),
    "scan_lines": (
        "upload_id bigint, row_num int, tahun double, bulan double, kategori string, "
        "subkategori string, klasifikasi string, total_expenditure decimal(18,2), "
        "total_quantity decimal(18,2), kode_outlet string, nama_barang string, "
        "loaded_at timestamp_ntz"
    ),
    "workbook_rows": (
        "upload_id bigint, sheet_pos int, sheet_name string, row_pos int, "
        "cells array<struct<kind:string,value:string>>"
    ),
    "commodity_tree": (
        "subgroup_label string, group_label string, fact_category string, group_pos int, "
        "subgroup_pos int"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class LandedTables:
    """The landed tables of one source folder, each scanned on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self._spark, self._root, "workbook_files")

    @cached_property
    def scan_lines(self) -> DataFrame:
        return read_table(self._spark, self._root, "scan_lines")

    @cached_property
    def workbook_rows(self) -> DataFrame:
        return read_table(self._spark, self._root, "workbook_rows")

    @cached_property
    def commodity_tree(self) -> DataFrame:
        return read_table(self._spark, self._root, "commodity_tree")


def read_landed(spark: SparkSession, root: str) -> LandedTables:
    return LandedTables(spark, root)
