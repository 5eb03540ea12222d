"""Monthly turnover forecasts per series: usual recent level plus a steady trend.

Monthly panel totals swing strongly with how many uploads cover a month, the last
months most of all, so the model is built from medians: the level is the median of
the last ``window`` months, and a trend counts only where nearly all year-on-year
changes go the same way.  The spread of the residuals gives an approximate 95 % band.
Everything is an aggregate or a join on the monthly table, which is already small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A trend needs this many year-on-year changes, and this share of them, less those
# against it, must agree.
TREND_CHANGES, TREND_AGREEMENT = 6, 0.9


def _month_no(period: Column) -> Column:
    """Months since year 0: consecutive months differ by exactly 1."""
    return (F.year(period) * 12 + F.month(period) - 1).cast("int")


def forecast_monthly(
    monthly: DataFrame,
    key: str | list[str],
    horizon: int = 12,
    train_until: str | None = None,
    window: int = 24,
) -> DataFrame:
    """Forecast ``amount`` of every series for the ``horizon`` months after the latest
    month of the table; a series is identified by the ``key`` column or columns.

    ``monthly`` has ``period, <key...>, amount``.  ``train_until``
    (``YYYY-MM-DD``) restricts fitting to months up to that date, for
    back-testing.  A series without any of the last ``window`` months has ended and
    gets no forecast; one that never was negative isn't forecast below zero.
    Output: ``<key...>, period, horizon, forecast, lower, upper, n_months``.
    """
    key = [key] if isinstance(key, str) else list(key)
    data = monthly.select(
        "period", *key, F.col("amount").cast("double").alias("y"),
        _month_no(F.col("period")).alias("t"),
    )
    if train_until is not None:
        data = data.filter(F.col("period") <= F.lit(train_until).cast("date"))
    last = F.lit(data.agg(F.max("period")).first()[0]).cast("date")

    year_before = Window.partitionBy(*key).orderBy("t").rangeBetween(-12, -12)
    changes = data.withColumn("change", F.col("y") - F.first("y").over(year_before))
    steady = (F.count("change") >= TREND_CHANGES) & (F.abs(F.avg(F.signum("change"))) >= TREND_AGREEMENT)
    trend = changes.groupBy(*key).agg(
        F.when(steady, F.median("change") / 12).otherwise(F.lit(0.0)).alias("slope"),
        F.count(F.lit(1)).alias("n_months"),
        F.least(F.min("y"), F.lit(0.0)).alias("floor"),
    )
    ahead = F.col("t") - _month_no(last)
    recent = data.filter(ahead > -window).join(trend, key)
    # What each month would be in the latest one, had it only followed the trend.
    levels = recent.withColumn("now", F.col("y") - F.col("slope") * ahead).groupBy(*key, "slope", "n_months", "floor").agg(
        F.median("now").alias("level"), F.percentile("now", F.array(F.lit(0.025), F.lit(0.975))).alias("band")
    )
    future = levels.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))))

    def months_on(level: Column) -> Column:
        return F.greatest(level + F.col("slope") * F.col("horizon"), F.col("floor"))

    return future.select(
        *key,
        F.add_months(last, F.col("horizon")).alias("period"),
        "horizon",
        months_on(F.col("level")).alias("forecast"),
        months_on(F.col("band")[0]).alias("lower"),
        months_on(F.col("band")[1]).alias("upper"),
        "n_months",
    )


def backtest(monthly: DataFrame, key: str, holdout: int = 6) -> DataFrame:
    """Held-out accuracy: fit on all but the last ``holdout`` months of the
    table, forecast them, and compare with what happened.

    Output per series: ``<key>, n_test, mape, naive_mape, mae`` where the
    naive forecast repeats the last training month.  Percentage errors skip
    months whose actual amount is zero.
    """
    last = monthly.agg(F.max("period")).first()[0]
    if last is None:
        return monthly.sparkSession.createDataFrame(
            [], f"{key} string, n_test bigint, mape double, naive_mape double, mae double")
    cutoff = F.add_months(F.lit(last), -int(holdout))
    train = monthly.filter(F.col("period") <= cutoff)
    actual = monthly.filter(F.col("period") > cutoff).select(
        key, "period", F.col("amount").cast("double").alias("actual"))
    naive = train.groupBy(key).agg(
        F.max_by(F.col("amount").cast("double"), F.col("period")).alias("naive"))
    fc = forecast_monthly(train, key, holdout)
    scored = actual.join(fc, [key, "period"]).join(naive, key)
    def pct(pred: Column) -> Column:
        return F.abs(pred - F.col("actual")) / F.abs(F.col("actual"))

    nonzero = F.col("actual") != 0
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_test"),
        (F.avg(F.when(nonzero, pct(F.col("forecast")))) * 100).alias("mape"),
        (F.avg(F.when(nonzero, pct(F.col("naive")))) * 100).alias("naive_mape"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
    )
