"""Turnover adjusted for what distorts a plain comparison of months: prices, outlets
that join or leave, and the season.

Each works on sums per month and label, which Spark pre-aggregates before the
shuffle; windows only ever see those sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.numbers import group_growth_pct


def _money(column: Column) -> Column:
    return F.coalesce(column, F.lit(0)).cast("decimal(28,2)")


def real_sales_index(rows: DataFrame, base_year: int) -> DataFrame:
    """Monthly turnover per category with price changes taken out.

    ``rows`` has ``period, category, product_name, amount, quantity``.  A product's
    base price is what a unit cost in ``base_year``; the price index compares what
    the units sold in a month cost then with what they would have cost at base
    prices.  Products without a base price count in ``amount`` only.  Output:
    ``period, category, amount, price_index, real_amount, real_index``.
    """
    priced = F.col("product_name").isNotNull() & (F.col("amount") > 0) & (F.col("quantity") > 0)
    in_base_year = F.year("period") == base_year
    products = rows.groupBy("category", "product_name", "period").agg(
        _money(F.sum("amount")).alias("amount"),
        F.sum(F.when(priced, F.col("amount"))).cast("double").alias("paid"),
        F.sum(F.when(priced, F.col("quantity"))).cast("double").alias("units"),
    )
    product = Window.partitionBy("category", "product_name")

    def of_base_year(column: str) -> Column:
        return F.sum(F.when(in_base_year, F.col(column))).over(product)

    base_price = F.try_divide(of_base_year("paid"), of_base_year("units"))
    based = F.col("base_price").isNotNull()
    category = Window.partitionBy("category")
    base_mean = F.avg(F.when(in_base_year, F.col("real_amount"))).over(category)
    return (
        products.withColumn("base_price", base_price)
        .groupBy("period", "category")
        .agg(
            _money(F.sum("amount")).alias("amount"),
            F.sum(F.when(based, F.col("paid"))).alias("paid"),
            F.sum(F.col("units") * F.col("base_price")).alias("at_base_prices"),
        )
        .withColumn("price_index", 100 * F.try_divide("paid", "at_base_prices"))
        .withColumn("real_amount", 100 * F.try_divide(F.col("amount").cast("double"), F.col("price_index")))
        .withColumn("real_index", 100 * F.try_divide(F.col("real_amount"), base_mean))
        .select("period", "category", "amount", "price_index", "real_amount", "real_index")
    )


def same_outlet_growth(rows: DataFrame) -> DataFrame:
    """Yearly turnover growth per category over outlets with rows in both months.

    ``rows`` has ``period, category, outlet_code, amount``.  Every month's sums stand
    for themselves and, a year on, for the month they are compared with; so no join
    is needed.  Output: ``period, category, n_outlets, amount, prev_year_amount,
    yoy_pct``; growth is null when either month has no such rows or the base is zero.
    """
    sums = rows.where("outlet_code is not null").groupBy("period", "outlet_code", "category").agg(
        _money(F.sum("amount")).alias("amount")
    )
    roles = F.explode(F.array(
        F.struct(F.col("period"), F.lit(True).alias("now")),
        F.struct(F.add_months("period", 12).alias("period"), F.lit(False).alias("now")),
    ))
    now, before = F.col("now"), ~F.col("now")
    outlet = Window.partitionBy("period", "outlet_code")
    grown = (
        sums.select("outlet_code", "category", "amount", roles.alias("r"))
        .select("r.period", "r.now", "outlet_code", "category", "amount")
        .withColumn("matched", F.max(now).over(outlet) & F.max(before).over(outlet))
        .withColumn("counts", F.row_number().over(outlet.orderBy("category", "now")) == 1)
        .where("matched")
        .groupBy("period", "category")
        .agg(
            F.count_if("counts").alias("outlets"),
            _money(F.sum(F.when(now, F.col("amount")))).alias("amount"),
            _money(F.sum(F.when(before, F.col("amount")))).alias("prev_year_amount"),
            F.max(now).alias("has_now"), F.max(before).alias("has_before"),
        )
    )
    growth = group_growth_pct(F.col("amount"), F.col("has_now"), F.col("prev_year_amount"), F.col("has_before"))
    return grown.select(
        "period", "category", F.sum("outlets").over(Window.partitionBy("period")).alias("n_outlets"),
        "amount", "prev_year_amount", growth.alias("yoy_pct"),
    )


def seasonal_adjustment(monthly: DataFrame) -> DataFrame:
    """Trend, seasonal factor and seasonally adjusted turnover of each category.

    ``monthly`` has one row per ``period`` and ``category`` with its ``amount``.  The
    trend is the centred twelve-month mean and null near gaps and ends.  A calendar
    month's factor is its mean ratio to the trend, scaled so that a category's factors
    average 1.  Output: ``period, category, amount, trend, seasonal, adjusted``.
    """
    months = Window.partitionBy("category").orderBy(F.year("period") * 12 + F.month("period"))
    wide, inner = months.rangeBetween(-6, 6), months.rangeBetween(-5, 5)
    centred = (F.sum("amount").over(wide) + F.sum("amount").over(inner)).cast("double") / 24
    with_trend = (
        monthly.withColumn("trend", F.when(F.count("amount").over(wide) == 13, centred))
        .withColumn("ratio", F.when(F.col("trend") > 0, F.col("amount").cast("double") / F.col("trend")))
        .withColumn("month", F.month("period"))
    )
    factors = with_trend.groupBy("category", "month").agg(F.avg("ratio").alias("factor"))
    mean = F.avg("factor").over(Window.partitionBy("category"))
    seasonal = factors.select("category", "month", F.try_divide(F.col("factor"), mean).alias("seasonal"))
    return with_trend.join(seasonal, ["category", "month"]).select(
        "period", "category", "amount", "trend", "seasonal",
        F.try_divide(F.col("amount").cast("double"), F.col("seasonal")).alias("adjusted"),
    )
