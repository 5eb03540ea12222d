"""Per-group growth and the fastest grower, for the latest month or every month.

Group growth differs from the headline KPIs: it is undefined (null) when the
group has no rows in either month or the base is zero, and a negative base is
used as is.  Month roles are assigned with the same ``explode`` as the KPI
history, so the latest-month report is the history restricted to one month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions import group_growth_pct
from tillscope.operators.facts import latest_month
from tillscope.operators.kpi import role_targets

LEVELS = ("category", "subcategory")
BASES = ("yoy", "mom")


def growth_history(cube: DataFrame, key: str) -> DataFrame:
    """``period, <key>, yoy_pct, mom_pct`` for every month with facts.

    One row per month P and label having rows in P, P - 12 months or P - 1.
    Labels compare exactly; equal subcategory names pool across categories.
    """
    monthly = cube.groupBy("period", key).agg(F.sum("amount").alias("amount"))
    months = cube.select("period").distinct()

    def total(role: str) -> Column:
        return F.sum(F.when(F.col("role") == role, F.col("amount")))

    def present(role: str) -> Column:
        return F.max(F.col("role") == role)

    frame = (
        role_targets(monthly)
        .groupBy("target", key)
        .agg(
            total("L").alias("t_l"), present("L").alias("has_l"),
            total("Y").alias("t_y"), present("Y").alias("has_y"),
            total("M").alias("t_m"), present("M").alias("has_m"),
        )
        .join(months.withColumnRenamed("period", "target"), "target", "left_semi")
    )
    return frame.select(
        F.col("target").alias("period"),
        key,
        group_growth_pct(F.col("t_l"), F.col("has_l"), F.col("t_y"), F.col("has_y")).alias("yoy_pct"),
        group_growth_pct(F.col("t_l"), F.col("has_l"), F.col("t_m"), F.col("has_m")).alias("mom_pct"),
    )


def growth_latest(cube: DataFrame, key: str) -> DataFrame:
    """``<key>, yoy_pct, mom_pct`` for the latest month of the cube."""
    return growth_history(cube, key).filter(F.col("period") == latest_month(cube)).drop("period")


def _leaders(long: DataFrame, keys: list[str]) -> DataFrame:
    """Best label per level and basis: greatest non-null growth, ties to the
    smallest label; ``-`` and 0 when no growth is defined."""
    aggs = []
    for level in LEVELS:
        for basis in BASES:
            hit = (F.col("level") == level) & F.col(basis).isNotNull()
            order = F.when(hit, F.struct((-F.col(basis)).alias("g"), F.col("label").alias("l")))
            aggs.append(F.min_by(F.col("label"), order).alias(f"{level}_{basis}_label"))
            aggs.append(F.max(F.when(hit, F.col(basis))).alias(f"{level}_{basis}_growth"))
    wide = long.groupBy(*keys).agg(*aggs)
    combos = F.array(
        *[
            F.struct(
                F.lit(level).alias("level"),
                F.lit(basis).alias("basis"),
                F.coalesce(F.col(f"{level}_{basis}_label"), F.lit("-")).alias("label"),
                F.coalesce(F.col(f"{level}_{basis}_growth"), F.lit(0.0)).alias("growth_pct"),
            )
            for level in LEVELS
            for basis in BASES
        ]
    )
    return (
        wide.select(*keys, F.explode(combos).alias("c"))
        .select(*keys, "c.level", "c.basis", "c.label", "c.growth_pct")
        .withColumn("is_negative", F.col("growth_pct") < 0)
    )


def _stacked(by_category: DataFrame, by_subcategory: DataFrame, keys: list[str]) -> DataFrame:
    cols = [*keys, "level", "label", "yoy_pct", "mom_pct"]
    return (
        by_category.select(*keys, F.lit("category").alias("level"),
                           F.col("category").alias("label"), "yoy_pct", "mom_pct")
        .unionByName(
            by_subcategory.select(*keys, F.lit("subcategory").alias("level"),
                                  F.col("subcategory").alias("label"), "yoy_pct", "mom_pct")
        )
        .select(*cols)
        .withColumnRenamed("yoy_pct", "yoy")
        .withColumnRenamed("mom_pct", "mom")
    )


def best_growth(by_category: DataFrame, by_subcategory: DataFrame) -> DataFrame:
    """Fastest grower per level and basis of the latest month (always four rows)."""
    return _leaders(_stacked(by_category, by_subcategory, []), [])


def best_growth_history(by_category: DataFrame, by_subcategory: DataFrame) -> DataFrame:
    """Fastest grower per month, level and basis."""
    return _leaders(_stacked(by_category, by_subcategory, ["period"]), ["period"])
