"""Data-quality reports on the wide sheets.

These explain why series or months drop out of the index comparison: month
headers that do not parse, labels repeated on several rows, and benchmark
labels removed for gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions import month_label_period
from tillscope.operators.index import incomplete_benchmark_labels


def unparsed_period_labels(cells: DataFrame) -> DataFrame:
    """Month-column headers that are not months, per upload, role and header text."""
    columns = cells.select("upload_id", "role", "col_pos", "header").distinct()
    return (
        columns.filter(month_label_period(F.col("header")).isNull())
        .groupBy("upload_id", "role", "header")
        .agg(F.count(F.lit(1)).alias("n_columns"))
    )


def duplicate_series_labels(cells: DataFrame) -> DataFrame:
    """Non-null labels found on two or more data rows of the same sheet."""
    rows = (
        cells.filter(F.col("label").isNotNull())
        .select("upload_id", "role", "row_pos", "label")
        .distinct()
    )
    return (
        rows.groupBy("upload_id", "role", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") >= 2)
    )


def index_gap_report(cells: DataFrame) -> DataFrame:
    """Benchmark labels removed for gaps, with their row and blank-cell counts."""
    return (
        incomplete_benchmark_labels(cells)
        .filter("incomplete")
        .select("upload_id", "label", "n_rows", F.col("blank_cells").cast("long").alias("blank_cells"))
    )
