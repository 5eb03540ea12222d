"""Sheet routing and header promotion for the raw workbook rows.

A workbook's first sheet carries the sales facts; the turnover sheet (named
``Riil`` in any case) and the benchmark sheet (``IPR`` in any case) are wide
tables with one column per month.  Header promotion is done per upload with
a many-to-one join of each data row to its sheet's header row, then one
``explode`` over the header's month columns - every output row is one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope import labels, storage
from tillscope.functions.numbers import finite_number
from tillscope.functions.text import normalized_name

ROLES = ("sales", "turnover", "benchmark")


def sheet_roles(workbook_rows: DataFrame) -> DataFrame:
    """``upload_id, role, sheet_name, sheet_pos`` for every sheet holding a role.

    The sheet at position 0 is the sales sheet; a sheet whose lower-cased name
    is exactly ``riil`` or ``ipr`` is the turnover or benchmark sheet (no
    trimming).  When several sheets match, the lowest position wins.
    """
    sheets = workbook_rows.groupBy("upload_id", "sheet_pos").agg(
        F.min("sheet_name").alias("sheet_name")
    )
    name = F.lower(F.col("sheet_name"))
    roles = F.filter(
        F.array(
            F.when(F.col("sheet_pos") == 0, F.lit("sales")),
            F.when(name == labels.TURNOVER_SHEET, F.lit("turnover")),
            F.when(name == labels.BENCHMARK_SHEET, F.lit("benchmark")),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        sheets.select("upload_id", "sheet_pos", "sheet_name", F.explode(roles).alias("role"))
        .groupBy("upload_id", "role")
        .agg(F.min(F.struct("sheet_pos", "sheet_name")).alias("s"))
        .select("upload_id", "role", "s.sheet_name", "s.sheet_pos")
    )


def route_workbook_sheets(files: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """One row per upload and role, with ``present`` false for absent roles."""
    wanted = files.select(
        "upload_id", F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("role")
    )
    return wanted.join(sheet_roles(workbook_rows), ["upload_id", "role"], "left").select(
        "upload_id",
        "role",
        "sheet_name",
        F.col("sheet_pos").cast("int").alias("sheet_pos"),
        F.col("sheet_pos").isNotNull().alias("present"),
    )


def _wide_sheet_rows(files: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Raw rows of each upload's turnover and benchmark sheet, tagged by role."""
    routed = (
        sheet_roles(workbook_rows)
        .filter(F.col("role").isin("turnover", "benchmark"))
        .join(files.select("upload_id"), "upload_id", "left_semi")
        .select("upload_id", "sheet_pos", "role")
    )
    is_turnover = F.col("role") == "turnover"
    return (
        workbook_rows.join(routed, ["upload_id", "sheet_pos"])
        .select(
            "upload_id",
            "role",
            "row_pos",
            "cells",
            F.when(is_turnover, F.lit(labels.TURNOVER_HEADER_ROW))
            .otherwise(F.lit(labels.BENCHMARK_HEADER_ROW))
            .alias("header_row"),
            F.when(is_turnover, F.lit(labels.TURNOVER_LABEL_HEADER))
            .otherwise(F.lit(labels.BENCHMARK_LABEL_HEADER))
            .alias("label_header"),
        )
    )


def _cell(pos):
    """The zero-based ``pos``-th cell of ``cells``; null past the row's end."""
    return F.try_element_at(F.col("cells"), pos + 1)


def wide_sheet_cells(files: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Every data cell of the wide sheets under its promoted column header.

    Columns: ``upload_id, role, row_pos, col_pos, label, header, value, blank``.
    ``label`` is the row's cell in the label column; ``value`` the cell read as
    a number (null if blank, missing or not numeric); ``blank`` marks a blank
    or missing cell.  A sheet without its label column gives no rows.
    """
    rows = _wide_sheet_rows(files, workbook_rows)
    texts = F.transform(F.col("cells"), lambda c: c["value"])
    header = (
        rows.filter(F.col("row_pos") == F.col("header_row"))
        .select(
            "upload_id",
            "role",
            (F.array_position(texts, F.col("label_header")) - 1).cast("int").alias("label_pos"),
            "cells",
        )
        .filter(F.col("label_pos") >= 0)
        .select(
            "upload_id",
            "role",
            "label_pos",
            F.filter(
                F.transform(
                    F.col("cells"),
                    lambda c, i: F.struct(i.alias("col_pos"), c["value"].alias("header")),
                ),
                lambda m: m["header"].isNotNull() & (m["col_pos"] != F.col("label_pos")),
            ).alias("month_columns"),
        )
    )
    data = rows.filter(F.col("row_pos") > F.col("header_row")).select(
        "upload_id", "role", "row_pos", "cells"
    )
    return (
        data.join(header, ["upload_id", "role"])
        .select(
            "upload_id",
            "role",
            "row_pos",
            _cell(F.col("label_pos"))["value"].alias("label"),
            "cells",
            F.explode("month_columns").alias("m"),
        )
        .select(
            "upload_id",
            "role",
            "row_pos",
            F.col("m.col_pos").cast("int").alias("col_pos"),
            "label",
            F.col("m.header").alias("header"),
            finite_number(_cell(F.col("m.col_pos"))["value"]).alias("value"),
            _cell(F.col("m.col_pos"))["value"].isNull().alias("blank"),
        )
    )


# Where the columns of each upload lie is broadcast up to this many uploads.
MAX_BROADCAST_HEADERS = 500_000

# First-sheet columns read by name from a decoded sales sheet, with their types.
SALES_SHEET_COLUMNS = (
    ("tahun", "double"),
    ("bulan", "double"),
    ("kategori", "string"),
    ("subkategori", "string"),
    ("klasifikasi", "string"),
    ("total_expenditure", "decimal(18,2)"),
    ("total_quantity", "decimal(18,2)"),
    ("kode_outlet", "string"),
    ("nama_barang", "string"),
)


def _other_columns(names: Column) -> Column:
    """``(name, pos)`` of the header names that aren't sales columns; of repeated names
    the leftmost."""
    known = [F.lit(name) for name, _ in SALES_SHEET_COLUMNS]
    placed = F.transform(names, lambda name, i: F.struct(name.alias("name"), (i + 1).alias("pos")))
    return F.filter(
        placed,
        lambda c: (c["name"] != "") & ~c["name"].isin(*known) & (F.array_position(names, c["name"]) == c["pos"]),
    )


def _other_values() -> Column:
    """The filled cells of a row under ``others``, as one object of numbers and texts."""
    def value(cell: Column) -> Column:
        number = F.when(cell["kind"] == "n", finite_number(cell["value"]))
        return F.coalesce(number.cast("variant"), cell["value"].cast("variant"))

    cells = F.transform(
        "others", lambda c: F.struct(c["name"].alias("name"), value(F.try_element_at("cells", c["pos"])).alias("value"))
    )
    return F.to_variant_object(F.map_from_entries(F.filter(cells, lambda c: c["value"].isNotNull())))


def sales_rows(workbook_rows: DataFrame, extra: bool = False) -> DataFrame:
    """Typed first-sheet data rows of decoded workbooks, in the layout of the
    landed first-sheet rows (``upload_id, row_num, tahun, ..., loaded_at``).

    Columns are found by header name (stripped, lower-cased, first match wins);
    a column missing from the header is null, and so are empty texts and, in a
    number column, cells that aren't numbers.  Amounts round half away from zero.
    Each data row joins its own upload's header row, one to one, so no pairs are
    formed.  With ``extra``, a ``VARIANT`` column of that name holds all other columns.
    """
    first = workbook_rows.filter(F.col("sheet_pos") == 0)
    names = F.transform(F.col("cells"), lambda c: normalized_name(c["value"]))
    # Where each column lies is found once per upload, not for every row.
    header = first.filter(F.col("row_pos") == 0).select("upload_id", names.alias("names")).select(
        "upload_id",
        *[F.nullif(F.array_position("names", F.lit(name)), F.lit(0)).cast("int").alias(f"{name}_at") for name, _ in SALES_SHEET_COLUMNS],
        *([_other_columns(F.col("names")).alias("others")] if extra else []),
    )
    data = first.filter(F.col("row_pos") > 0).select("upload_id", "row_pos", "cells")

    def column(name: str, type_: str):
        cell = F.try_element_at(F.col("cells"), F.col(f"{name}_at"))
        if type_ == "string":
            return F.nullif(cell["value"], F.lit("")).alias(name)
        return F.when(cell["kind"] == "n", finite_number(cell["value"])).try_cast(type_).alias(name)

    return data.join(storage.bounded_broadcast(header, MAX_BROADCAST_HEADERS), "upload_id").select(
        "upload_id",
        F.col("row_pos").alias("row_num"),
        *[column(name, type_) for name, type_ in SALES_SHEET_COLUMNS],
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        *([_other_values().alias("extra")] if extra else []),
    )
