"""Analysis of the index comparison: coverage, correlation, drill-down.

``cmp`` is the output of :func:`tillscope.operators.index.compare_indices`:
``upload_id, series, period, sales_index, benchmark_index, year, month``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope import labels
from tillscope.functions import fixed_decimals, pearson_r


def hierarchy_values(tree: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct values of one ``column`` of the commodity hierarchy, as ``name``."""
    return tree.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()


def coverage_range(cmp: DataFrame) -> DataFrame:
    """First and last matched month of each upload, labelled ``MM/YYYY - MM/YYYY``."""
    return (
        cmp.groupBy("upload_id")
        .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"))
        .select(
            "upload_id",
            "first_period",
            "last_period",
            F.concat(
                F.date_format("first_period", "MM/yyyy"),
                F.lit(" - "),
                F.date_format("last_period", "MM/yyyy"),
            ).alias("label"),
        )
    )


def group_series(cmp: DataFrame, groups: DataFrame) -> DataFrame:
    """Comparison rows of the headline ``groups`` (column ``series``), dated to the month's first day."""
    return cmp.join(groups, "series", "left_semi").select(
        "upload_id",
        "series",
        F.trunc("period", "month").alias("period"),
        "sales_index",
        "benchmark_index",
        "year",
        "month",
    )


def _upload_grid(cmp: DataFrame, items: DataFrame) -> DataFrame:
    """Every upload with comparison rows paired with every row of the hierarchy
    table ``items``, so that groups without data show up too."""
    return cmp.select("upload_id").distinct().crossJoin(items)


def group_correlation(cmp: DataFrame, groups: DataFrame) -> DataFrame:
    """Pearson r of sales index against benchmark index per upload and group.

    Pairs with a null on either side are skipped.  r is null with fewer than two
    pairs or a constant side; a group without rows has ``n_pairs`` 0.
    """
    stats = (
        cmp.join(groups, "series", "left_semi")
        .groupBy("upload_id", "series")
        .agg(
            F.regr_count("sales_index", "benchmark_index").alias("n_pairs"),
            pearson_r(F.col("sales_index"), F.col("benchmark_index")).alias("r"),
        )
    )
    grid = _upload_grid(cmp, groups)
    return grid.join(stats, ["upload_id", "series"], "left").select(
        "upload_id",
        "series",
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
        "r",
    )


def correlation_strength(corrs: DataFrame) -> DataFrame:
    """Adds a strength band and an ``r = 0.123`` label; null r is the weakest band."""
    band = None
    for bound, name in labels.STRENGTH_BANDS:
        cond = F.col("r") >= F.lit(bound)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return corrs.select(
        *corrs.columns,
        band.otherwise(F.lit(labels.WEAKEST_BAND)).alias("strength"),
        F.concat(F.lit("r = "), F.coalesce(fixed_decimals(F.col("r"), 3), F.lit("nan"))).alias(
            "r_label"
        ),
    )


def comparison_long(cmp: DataFrame) -> DataFrame:
    """Both indices stacked into one ``value`` column labelled by ``index_type``."""
    pairs = F.array(
        F.struct(F.lit(labels.SALES_INDEX_LABEL).alias("index_type"),
                 F.col("sales_index").alias("value")),
        F.struct(F.lit(labels.BENCHMARK_INDEX_LABEL).alias("index_type"),
                 F.col("benchmark_index").alias("value")),
    )
    return cmp.select("upload_id", "series", "period", F.explode(pairs).alias("p")).select(
        "upload_id", "series", "period", "p.index_type", "p.value"
    )


def series_extent(cmp: DataFrame) -> DataFrame:
    """Last month and highest value of either index per upload and series."""
    return cmp.groupBy("upload_id", "series").agg(
        F.max("period").alias("last_period"),
        F.max(F.greatest("sales_index", "benchmark_index")).alias("max_value"),
    )


def _subgroups(tree: DataFrame) -> DataFrame:
    """``(series, group_label)`` of each subgroup."""
    return tree.select(F.col("subgroup_label").alias("series"), "group_label").distinct()


def subgroup_series(
    cmp: DataFrame,
    tree: DataFrame,
    group: str | None = None,
    subgroup: str | None = None,
) -> DataFrame:
    """Comparison rows of subgroups with their group label; ``None`` means all."""
    pairs = _subgroups(tree)
    if group is not None:
        pairs = pairs.filter(F.col("group_label") == group)
    if subgroup is not None:
        pairs = pairs.filter(F.col("series") == subgroup)
    return cmp.join(pairs, "series").select(
        "upload_id", "group_label", "series", "period",
        "sales_index", "benchmark_index", "year", "month",
    )


def subgroup_correlation(cmp: DataFrame, tree: DataFrame) -> DataFrame:
    """Pearson r per upload and subgroup over all its rows.

    Unlike :func:`group_correlation`, any null index makes r undefined.
    """
    pairs = _subgroups(tree)
    stats = (
        cmp.join(pairs, "series", "left_semi")
        .groupBy("upload_id", "series")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.regr_count("sales_index", "benchmark_index").alias("n_pairs"),
            pearson_r(F.col("sales_index"), F.col("benchmark_index")).alias("r"),
        )
    )
    grid = _upload_grid(cmp, pairs)
    return grid.join(stats, ["upload_id", "series"], "left").select(
        "upload_id",
        "group_label",
        "series",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.when(F.col("n_pairs") == F.col("n_rows"), F.col("r")).alias("r"),
    )


def current_index_comparison(cmp: DataFrame, files: DataFrame) -> DataFrame:
    """Each panel's comparison rows from its most recent upload that has any."""
    uploads = cmp.select("upload_id").distinct().join(
        files.select("upload_id", "panel_code", "uploaded_at"), "upload_id"
    )
    latest = uploads.groupBy("panel_code").agg(
        F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id")
    )
    return cmp.join(latest, "upload_id").select(
        "panel_code", "upload_id", "series", "period",
        "sales_index", "benchmark_index", "year", "month",
    )
