"""The whole dashboard for the rows that a user's filter keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope import storage
from tillscope.operators import growth, kpi, trends
from tillscope.operators import facts as cubes
from tillscope.plans import facts

KPI_MEASURES = ("total", "prev_year_total", "prev_month_total", "yoy_pct", "mom_pct")
# Numeric columns of each section.
MEASURES = {
    "kpi_food": KPI_MEASURES,
    "kpi_non_food": KPI_MEASURES,
    "kpi_classified": KPI_MEASURES,
    "kpi_combined": KPI_MEASURES,
    "classification_share": ("primary_total", "other_total", "primary_pct", "other_pct"),
    "growth_by_category": ("yoy_pct", "mom_pct"),
    "growth_by_subcategory": ("yoy_pct", "mom_pct"),
    "rebase_category": ("amount", "rebased"),
    "rebase_subcategory": ("amount", "rebased"),
}


def sections(cube: DataFrame) -> dict[str, DataFrame]:
    """Every table of the dashboard over a monthly cube, by name."""
    by_category, by_subcategory = growth.growth_latest(cube, "category"), growth.growth_latest(cube, "subcategory")
    kpis = kpi.latest_kpis(cube)
    return {
        **{f"kpi_{name}": kpis.where(F.col("kpi") == name) for name in ("food", "non_food", "classified", "combined")},
        "classification_share": kpi.classification_share(cube),
        "growth_by_category": by_category,
        "growth_by_subcategory": by_subcategory,
        "best_growth": growth.best_growth(by_category, by_subcategory),
        "rebase_category": trends.rebase_category(trends.monthly_by(cube, "category")),
        "rebase_subcategory": trends.rebase_subcategory(trends.monthly_by(cube, "category", "subcategory")),
    }


def long_form(tables: dict[str, DataFrame]) -> DataFrame:
    """``section, measure, period, category, subcategory, value``: the tables of
    ``sections`` stacked, one row for each of their rows and numeric columns."""
    def key(df: DataFrame, name: str, kind: str):
        return F.col(name) if name in df.columns else F.lit(None).cast(kind)

    def stacked(name: str, df: DataFrame) -> DataFrame:
        if name == "best_growth":
            label = lambda level: F.when(F.col("level") == level, F.col("label")).alias(level)
            values, keys = F.struct(F.col("basis").alias("measure"), F.col("growth_pct").alias("value")), [label("category"), label("subcategory")]
            pairs = F.array(values)
        else:
            pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES[name]])
            keys = [key(df, "category", "string").alias("category"), key(df, "subcategory", "string").alias("subcategory")]
        rows = df.select(key(df, "period", "date").alias("period"), *keys, F.explode(pairs).alias("m"))
        return rows.select(F.lit(name).alias("section"), "m.measure", "period", "category", "subcategory", "m.value")

    out = None
    for name, df in tables.items():
        out = stacked(name, df) if out is None else out.unionByName(stacked(name, df))
    return out


def filtered_cube(spark: SparkSession, root: str) -> DataFrame:
    """The monthly cube of the rows under the dashboard filter."""
    kept = cubes.filter_cube(facts.cube(spark, root), **facts.FILTER)
    return kept.join(facts.fact_categories(spark, root), "category", "left_semi").select(*kept.columns)


def filtered_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures under the filter as display texts, written as a table."""
    def build() -> DataFrame:
        tables = sections(filtered_cube(spark, root))
        kpis = kpi.latest_kpis(filtered_cube(spark, root))
        return kpi.kpi_report(kpis, tables["classification_share"], tables["best_growth"])

    return facts.derived(spark, root, "filtered_kpi_report", build)


def filtered_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All figures of the dashboard under the filter: KPIs, shares, growth, leaders
    and trends in one long table.  The display texts are written beside it."""
    filtered_kpi_report(spark, root)
    return long_form(sections(storage.materialize(filtered_cube(spark, root))))


def _filtered_dashboard_sql() -> str:
    """Each section's own reference SQL over the filtered rows, stacked."""
    parts = []
    for name, measures in (MEASURES | {"best_growth": ()}).items():
        sql = getattr(facts, f"{name.upper()}_SQL").replace(facts.CURRENT_ROWS_SQL, f"{facts.CURRENT_ROWS_SQL} AND {facts.FILTER_CONDITION_SQL}")
        if name == "best_growth":
            parts.append(f"""SELECT '{name}' AS section, basis AS measure, CAST(NULL AS DATE) AS period,
       CASE level WHEN 'category' THEN label END AS category,
       CASE level WHEN 'subcategory' THEN label END AS subcategory, growth_pct AS value FROM ({sql})""")
        period = "period" if name.startswith(("kpi", "rebase")) else "CAST(NULL AS DATE)"
        category = "category" if name in ("growth_by_category", "rebase_category", "rebase_subcategory") else "CAST(NULL AS VARCHAR)"
        subcategory = "subcategory" if name.endswith("_subcategory") else "CAST(NULL AS VARCHAR)"
        parts += [
            f"""SELECT '{name}' AS section, '{m}' AS measure, {period} AS period, {category} AS category,
       {subcategory} AS subcategory, CAST({m} AS DOUBLE) AS value FROM ({sql})"""
            for m in measures
        ]
    return "\nUNION ALL\n".join(parts)


FILTERED_DASHBOARD_SQL = _filtered_dashboard_sql()
