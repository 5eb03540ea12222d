"""Monthly turnover trends and their rebasing to each series' first month.

Both read the monthly cube, whose size is bounded by months x labels, so the
per-series window below partitions a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_by(cube: DataFrame, *keys: str) -> DataFrame:
    """``period, <keys>, amount``: monthly turnover per series, gaps not filled."""
    return cube.groupBy("period", *keys).agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount")
    )


def _with_base(monthly: DataFrame, *keys: str) -> DataFrame:
    first = Window.partitionBy(*keys).orderBy("period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("base", F.first("amount").over(first))


def rebase_category(monthly: DataFrame) -> DataFrame:
    """Each category's turnover over its first month's; a zero base gives 1.0."""
    ratio = F.col("amount").cast("double") / F.col("base").cast("double")
    return _with_base(monthly, "category").select(
        "period", "category", "amount",
        F.when(F.col("base") == 0, F.lit(1.0)).otherwise(ratio).alias("rebased"),
    )


def rebase_subcategory(monthly: DataFrame) -> DataFrame:
    """Each category-subcategory series over its first month; series starting
    at zero are left out."""
    ratio = F.col("amount").cast("double") / F.col("base").cast("double")
    return (
        _with_base(monthly, "category", "subcategory")
        .filter(F.col("base") != 0)
        .select("period", "category", "subcategory", "amount", ratio.alias("rebased"))
    )
