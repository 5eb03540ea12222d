"""Headline turnover KPIs, the classification share and the report texts.

A KPI sums the cube over the latest month L, the same month a year earlier Y
and the month before M, each under its own segment predicate, and derives
growth against a positive base (0 otherwise).  The history variant computes
the same for every month P by sending each cube row to the months it serves
as L, Y and M (``explode``) and summing per target month, so no self-join
and no ``lag`` across gaps is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope import labels
from tillscope.functions import fixed_decimals, kpi_growth_pct, rupiah
from tillscope.operators.facts import with_anchor

ROLES = ("L", "Y", "M")


def _segments() -> dict[str, tuple[Column, Column]]:
    """KPI name -> (predicate in the latest month, predicate in earlier months)."""
    cat = F.col("category")
    cls = F.col("classification")
    six = cat.isin(list(labels.ALL_CATEGORIES))
    food = cat == labels.FOOD_CATEGORY
    non_food = cat.isin(list(labels.NON_FOOD_CATEGORIES))
    classified = six & (cls == labels.PRIMARY_CLASS)
    combined_now = six & cls.isin(labels.PRIMARY_CLASS, labels.OTHER_CLASS)
    return {
        "food": (food, food),
        "non_food": (non_food, non_food),
        "classified": (classified, classified),
        # Earlier totals take every classification: the headline compares the
        # two reported classes now against the whole segment before.
        "combined": (combined_now, six),
    }


KPI_NAMES = ("food", "non_food", "classified", "combined")


def _segment_sums(in_role: Callable[[str], Column]) -> list[Column]:
    out = []
    for name, (now, before) in _segments().items():
        for role in ROLES:
            pred = now if role == "L" else before
            out.append(
                F.sum(F.when(in_role(role) & F.coalesce(pred, F.lit(False)), F.col("amount")))
                .alias(f"{name}_{role}")
            )
    return out


def _kpi_rows(sums: DataFrame, keys: list[str]) -> DataFrame:
    """One row per KPI from the wide table of segment sums."""
    def money(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)")

    per_kpi = F.array(
        *[
            F.struct(
                F.lit(name).alias("kpi"),
                money(f"{name}_L").alias("total"),
                money(f"{name}_Y").alias("prev_year_total"),
                money(f"{name}_M").alias("prev_month_total"),
            )
            for name in KPI_NAMES
        ]
    )
    k = sums.select(*keys, F.explode(per_kpi).alias("k")).select(*keys, "k.*")
    yoy = kpi_growth_pct(F.col("total"), F.col("prev_year_total"))
    mom = kpi_growth_pct(F.col("total"), F.col("prev_month_total"))
    return k.select(
        "kpi",
        *keys,
        "total",
        "prev_year_total",
        "prev_month_total",
        yoy.alias("yoy_pct"),
        mom.alias("mom_pct"),
        (yoy < 0).alias("is_negative"),
    )


def latest_kpis(cube: DataFrame) -> DataFrame:
    """The four headline KPIs of the latest month of ``cube``.

    One row per KPI even for an empty cube (zeros, null period).
    """
    anchored = with_anchor(cube)
    target = {
        "L": F.col("anchor"),
        "Y": F.add_months("anchor", -12),
        "M": F.add_months("anchor", -1),
    }
    sums = anchored.agg(
        F.max("period").alias("period"),
        *_segment_sums(lambda role: F.col("period") == target[role]),
    )
    return _kpi_rows(sums, ["period"])


def kpi(cube: DataFrame, name: str) -> DataFrame:
    """One headline KPI of the latest month, without the ``kpi`` column."""
    return latest_kpis(cube).filter(F.col("kpi") == name).drop("kpi")


def role_targets(df: DataFrame) -> DataFrame:
    """Each row repeated for the months it serves: as the current month (L), as
    the year-earlier month of P + 12 (Y) and the previous month of P + 1 (M)."""
    targets = F.array(
        F.struct(F.lit("L").alias("role"), F.col("period").alias("target")),
        F.struct(F.lit("Y").alias("role"), F.add_months("period", 12).alias("target")),
        F.struct(F.lit("M").alias("role"), F.add_months("period", 1).alias("target")),
    )
    return df.select("*", F.explode(targets).alias("t")).select("*", "t.role", "t.target").drop("t")


def kpi_history(cube: DataFrame) -> DataFrame:
    """The four KPIs for every month with facts, as if it were the latest."""
    sums = (
        role_targets(cube)
        .groupBy("target")
        .agg(
            F.max(F.col("role") == "L").alias("has_rows"),
            *_segment_sums(lambda role: F.col("role") == role),
        )
        .filter("has_rows")
        .withColumnRenamed("target", "period")
    )
    return _kpi_rows(sums, ["period"])


def classification_share(cube: DataFrame) -> DataFrame:
    """Latest-month turnover of the two reported classes and their shares."""
    six = F.col("category").isin(list(labels.ALL_CATEGORIES))
    now = (F.col("period") == F.col("anchor")) & six

    def total(cls: str) -> Column:
        hit = F.coalesce(now & (F.col("classification") == cls), F.lit(False))
        return F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    sums = with_anchor(cube).agg(
        total(labels.PRIMARY_CLASS).alias("primary_total"),
        total(labels.OTHER_CLASS).alias("other_total"),
    )
    both = F.col("primary_total") + F.col("other_total")
    primary_pct = F.when(
        both > 0, F.col("primary_total").cast("double") / both.cast("double") * F.lit(100.0)
    ).otherwise(F.lit(0.0))
    return sums.select(
        "primary_total",
        "other_total",
        primary_pct.alias("primary_pct"),
        (F.lit(100.0) - primary_pct).alias("other_pct"),
    )


def kpi_report(kpis: DataFrame, share: DataFrame, best: DataFrame) -> DataFrame:
    """The headline figures as display texts: ``kpi, value_text, growth_text``.

    ``kpis`` is :func:`latest_kpis`, ``share`` :func:`classification_share`
    and ``best`` the year-on-year rows of the best-growth table.
    """
    def pct2(c: str) -> Column:
        return fixed_decimals(F.col(c), 2)

    turnover = kpis.select(
        "kpi",
        rupiah(F.col("total")).alias("value_text"),
        F.concat(pct2("yoy_pct"), F.lit("% YoY "), pct2("mom_pct"), F.lit("% MoM")).alias(
            "growth_text"
        ),
    )
    shares = share.select(
        F.lit("share").alias("kpi"),
        F.concat(
            F.lit(f"{labels.PRIMARY_CLASS}: "), rupiah(F.col("primary_total")),
            F.lit(" ("), fixed_decimals(F.col("primary_pct"), 1), F.lit("%)"),
        ).alias("value_text"),
        F.concat(
            F.lit(f"{labels.OTHER_CLASS}: "), rupiah(F.col("other_total")),
            F.lit(" ("), fixed_decimals(F.col("other_pct"), 1), F.lit("%)"),
        ).alias("growth_text"),
    )
    label = F.col("label")
    short = F.when(F.length(label) > 30, F.concat(F.substring(label, 1, 30), F.lit("..."))).otherwise(
        label
    )
    leaders = best.filter(F.col("basis") == "yoy").select(
        F.concat(F.lit("best_"), F.col("level")).alias("kpi"),
        short.alias("value_text"),
        F.concat(pct2("growth_pct"), F.lit("% YoY")).alias("growth_text"),
    )
    return turnover.unionByName(shares).unionByName(leaders)
