"""Fixed-base sales index and its alignment with the benchmark index.

Input is the long cell table of :func:`tillscope.operators.sheets.wide_sheet_cells`.
The turnover sheet becomes an index on each series' base-year mean
(base year = 100); the benchmark sheet loses every label that has a gap; the
two are inner-joined per upload, series and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope import labels
from tillscope.functions import month_label_period, round_tenths


# Decimal type for exact sums of sheet values before averaging.
EXACT_SUM_TYPE = "decimal(38,10)"
# Smaller values sum exactly in that type, up to 10^10 of them.
EXACT_SUM_BOUND = 1e18


def unpivot_turnover(cells: DataFrame) -> DataFrame:
    """Turnover cells as ``upload_id, row_pos, col_pos, series, period_label, turnover``.

    Rows without a label are dropped; blank values stay as null rows.
    """
    return cells.filter((F.col("role") == "turnover") & F.col("label").isNotNull()).select(
        "upload_id",
        "row_pos",
        "col_pos",
        F.col("label").alias("series"),
        F.col("header").alias("period_label"),
        F.col("value").alias("turnover"),
    )


def with_period(df: DataFrame, label_col: str) -> DataFrame:
    """Adds ``period, year, month`` parsed from a month label; never drops rows."""
    period = month_label_period(F.col(label_col))
    return df.withColumn("period", period).select(
        *df.columns,
        "period",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
    )


def parse_period_label(turnover: DataFrame) -> DataFrame:
    """Unpivoted turnover with the month of each column."""
    return with_period(turnover, "period_label").select(
        "upload_id", "row_pos", "col_pos", "series", "period_label",
        "period", "year", "month", "turnover",
    )


def base_year_mean(parsed: DataFrame, base_year: int = labels.DEFAULT_BASE_YEAR) -> DataFrame:
    """Mean of each series' non-null base-year turnover.

    Only series with a column in the base year appear; repeated labels pool.
    """
    # Summing as decimals is exact for the sheets' values (at most a few
    # decimals), so the mean does not depend on the order partitions are summed.
    # Values too large for that are summed as doubles.
    turnover = F.when(F.abs("turnover") < float("inf"), F.col("turnover"))
    fits = F.abs(turnover) < EXACT_SUM_BOUND
    exact_sum = F.sum(F.when(fits, turnover).cast(EXACT_SUM_TYPE)).cast("double")
    large_sum = F.sum(F.when(~fits, turnover))
    total = F.coalesce(exact_sum, F.lit(0.0)) + F.coalesce(large_sum, F.lit(0.0))
    return (
        parsed.filter(F.col("year") == base_year)
        .groupBy("upload_id", "series")
        .agg(F.when(F.count(turnover) > 0, total / F.count(turnover)).alias("base_mean"))
    )


def fixed_base_index(parsed: DataFrame, base_year: int = labels.DEFAULT_BASE_YEAR) -> DataFrame:
    """Turnover over its base-year mean times 100, rounded to one decimal.

    Null when the turnover or the base is null or the base is zero.
    """
    base = base_year_mean(parsed, base_year)
    ratio = F.col("turnover") / F.col("base_mean") * F.lit(100.0)
    return parsed.join(base, ["upload_id", "series"], "left").select(
        "upload_id",
        "row_pos",
        "col_pos",
        "series",
        "period",
        "turnover",
        "base_mean",
        F.when(F.col("base_mean") != 0, round_tenths(ratio)).alias("sales_index"),
    )


def _benchmark_rows(cells: DataFrame) -> DataFrame:
    """One row per benchmark data row with its count of blank or missing cells."""
    return (
        cells.filter(F.col("role") == "benchmark")
        .groupBy("upload_id", "row_pos", "label")
        .agg(F.sum(F.col("blank").cast("long")).alias("blank_cells"))
    )


def _label_gaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("upload_id", "label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("blank_cells").alias("blank_cells"),
        (F.max(F.col("label").isNull()) | (F.sum("blank_cells") > 0)).alias("incomplete"),
    )


def incomplete_benchmark_labels(cells: DataFrame) -> DataFrame:
    """Per upload and label (null counts as one label): whether any row with
    that label has a null label or a blank month cell, with row and blank counts."""
    return _label_gaps(_benchmark_rows(cells))


def drop_incomplete_series(cells: DataFrame) -> DataFrame:
    """Benchmark data rows surviving gap removal: ``upload_id, row_pos, series``.

    A row is incomplete when its label is null or a month cell is blank or
    missing; every row sharing the label of an incomplete row is removed, complete
    repeats included.
    """
    rows = _benchmark_rows(cells)
    bad = _label_gaps(rows).filter("incomplete").select(
        F.col("upload_id").alias("bad_upload"), F.col("label").alias("bad_label")
    )
    cond = (rows["upload_id"] == bad["bad_upload"]) & rows["label"].eqNullSafe(bad["bad_label"])
    return rows.join(bad, cond, "left_anti").select(
        "upload_id", "row_pos", F.col("label").alias("series")
    )


def unpivot_benchmark(cells: DataFrame) -> DataFrame:
    """Surviving benchmark cells, long, with the index rounded to one decimal."""
    kept = drop_incomplete_series(cells).select("upload_id", "row_pos")
    bench = cells.filter(F.col("role") == "benchmark").join(kept, ["upload_id", "row_pos"], "left_semi")
    return with_period(bench, "header").select(
        "upload_id",
        "row_pos",
        "col_pos",
        F.col("label").alias("series"),
        "period",
        "year",
        "month",
        round_tenths(F.col("value")).alias("benchmark_index"),
    )


def compare_indices(cells: DataFrame, base_year: int = labels.DEFAULT_BASE_YEAR) -> DataFrame:
    """Sales index against benchmark index per upload, series and month.

    Inner join on ``upload_id, series, period``; null periods never match and
    repeated labels multiply rows.
    """
    sales = fixed_base_index(parse_period_label(unpivot_turnover(cells)), base_year).select(
        "upload_id", "series", "period", "sales_index"
    )
    bench = unpivot_benchmark(cells).select(
        "upload_id", "series", "period", "benchmark_index", "year", "month"
    )
    return sales.join(bench, ["upload_id", "series", "period"]).select(
        "upload_id", "series", "period", "sales_index", "benchmark_index",
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
    )
