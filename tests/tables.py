"""Write small landed tables, with the production schemas, for hand-checked tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq

CELL = pa.struct([("kind", pa.string()), ("value", pa.string())])

SCHEMAS = {
    "workbook_files": pa.schema([
        ("upload_id", pa.int64()), ("file_name", pa.string()), ("panel_code", pa.string()),
        ("uploaded_at", pa.timestamp("us")), ("byte_size", pa.int64()),
        ("content_hash", pa.string()), ("uploader", pa.string()),
    ]),
    "scan_lines": pa.schema([
        ("upload_id", pa.int64()), ("row_num", pa.int32()), ("tahun", pa.float64()),
        ("bulan", pa.float64()), ("kategori", pa.string()), ("subkategori", pa.string()),
        ("klasifikasi", pa.string()), ("total_expenditure", pa.decimal128(18, 2)),
        ("total_quantity", pa.decimal128(18, 2)), ("kode_outlet", pa.string()),
        ("nama_barang", pa.string()), ("loaded_at", pa.timestamp("us")),
    ]),
    "workbook_rows": pa.schema([
        ("upload_id", pa.int64()), ("sheet_pos", pa.int32()), ("sheet_name", pa.string()),
        ("row_pos", pa.int32()), ("cells", pa.list_(CELL)),
    ]),
    "commodity_tree": pa.schema([
        ("subgroup_label", pa.string()), ("group_label", pa.string()),
        ("fact_category", pa.string()), ("group_pos", pa.int32()), ("subgroup_pos", pa.int32()),
    ]),
}

REQUIRED_HEADER = [
    "tahun", "bulan", "kategori", "subkategori", "klasifikasi",
    "total_expenditure", "total_quantity",
]

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def money(x):
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def text_cells(values):
    """A row of cells: strings as text, numbers as numbers, None as blank."""
    out = []
    for v in values:
        if v is None:
            out.append(None)
        elif isinstance(v, (int, float)):
            out.append({"kind": "n", "value": repr(float(v)) if isinstance(v, float) else str(v)})
        elif isinstance(v, dt.date):
            out.append({"kind": "d", "value": v.isoformat()})
        else:
            out.append({"kind": "s", "value": v})
    return out


def upload(upload_id, file_name="f.xlsx", minutes=0, panel="P1", content_hash=None):
    return {
        "upload_id": upload_id, "file_name": file_name, "panel_code": panel,
        "uploaded_at": T0 + dt.timedelta(minutes=minutes), "byte_size": 1000,
        "content_hash": content_hash or f"h{upload_id}", "uploader": None,
    }


def header_row(upload_id, names=REQUIRED_HEADER, sheet_name="Data"):
    return {"upload_id": upload_id, "sheet_pos": 0, "sheet_name": sheet_name, "row_pos": 0,
            "cells": text_cells(names)}


def sales_row(upload_id, row_num, year, month, cat, sub, cls, amount, qty=1, minutes=0):
    return {
        "upload_id": upload_id, "row_num": row_num, "tahun": year, "bulan": month,
        "kategori": cat, "subkategori": sub, "klasifikasi": cls,
        "total_expenditure": money(amount), "total_quantity": money(qty),
        "kode_outlet": "O1", "nama_barang": "item", "loaded_at": T0 + dt.timedelta(minutes=minutes),
    }


def sheet_rows(upload_id, sheet_pos, sheet_name, rows, first_row=0):
    """Raw rows of one sheet; ``rows`` is a list of value lists, None skips a row."""
    out = []
    for i, values in enumerate(rows):
        if values is not None:
            out.append({"upload_id": upload_id, "sheet_pos": sheet_pos, "sheet_name": sheet_name,
                        "row_pos": first_row + i, "cells": text_cells(values)})
    return out


def write_table(folder, name, rows, file_name=None):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema=SCHEMAS[name])
    pq.write_table(table, os.path.join(folder, file_name or f"{name}.parquet"))


def write_tables(folder, files, scan_lines, workbook_rows, tree=()):
    write_table(folder, "workbook_files", files)
    write_table(folder, "scan_lines", scan_lines)
    write_table(folder, "workbook_rows", workbook_rows)
    write_table(folder, "commodity_tree", list(tree))
    return folder


def data_dir(scale: str) -> str:
    """Folder of one test-data scale (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
