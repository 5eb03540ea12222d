"""The monthly fact cube, facet options, the dashboard filter and period anchors.

The cube - monthly totals per category, subcategory and classification - is
the one aggregate that touches fact-sized data; KPIs, growth and trends all
read it.  It is built in two steps: rows are first summed per upload and cube
key (partial aggregation on the map side), and only that much smaller table is
joined to the set of current uploads and summed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUBE_KEYS = ("period", "category", "subcategory", "classification")


def upload_cube(rows: DataFrame) -> DataFrame:
    """Clean fact rows summed per upload and cube key.

    ``amount`` and ``quantity`` are null when all their values are null.
    """
    return rows.groupBy("upload_id", *CUBE_KEYS).agg(
        F.sum("amount").alias("amount"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def monthly_fact_cube(per_upload: DataFrame, uploads: DataFrame) -> DataFrame:
    """Monthly totals of the listed uploads per category, subcategory and class.

    ``per_upload`` is :func:`upload_cube`; ``uploads`` a table of ``upload_id``
    (the current uploads).  Null amounts count as 0; ``n_rows`` counts rows,
    repeats included, and ``null_amounts`` those with a null amount.
    """
    return (
        per_upload.join(uploads.select("upload_id"), "upload_id", "left_semi")
        .groupBy(*CUBE_KEYS)
        .agg(
            _money(F.sum("amount")).alias("amount"),
            _money(F.sum("quantity")).alias("quantity"),
            F.sum("n_rows").cast("long").alias("n_rows"),
            F.sum("null_amounts").cast("long").alias("null_amounts"),
        )
    )


CUBE_SCHEMA = (
    "period date, category string, subcategory string, classification string, "
    "amount decimal(28,2), quantity decimal(28,2), n_rows bigint, null_amounts bigint"
)


def updated_cube(cube: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The monthly cube after uploads came and went, without looking at the others.

    ``added`` and ``removed`` are :func:`upload_cube` sums.  Decimal sums are exact,
    so the result equals a cube built anew; keys left without rows disappear.
    """
    sums = ("amount", "quantity", "n_rows", "null_amounts")

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*CUBE_KEYS, *[(F.coalesce(c, F.lit(0)).cast("decimal(28,2)") * sign).alias(c) for c in sums])

    totals = signed(cube, 1).unionByName(signed(added, 1)).unionByName(signed(removed, -1)).groupBy(*CUBE_KEYS)
    return totals.agg(
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in sums[:2]], *[F.sum(c).cast("long").alias(c) for c in sums[2:]]
    ).where("n_rows > 0")


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")


def year_bounds(cube: DataFrame) -> DataFrame:
    """Least and greatest year of the facts; both null when there are none."""
    return cube.agg(
        F.min(F.year("period")).cast("int").alias("min_year"),
        F.max(F.year("period")).cast("int").alias("max_year"),
    )


def _ranked(values: DataFrame, column: str) -> DataFrame:
    """Distinct labels with their 1-based rank in code-point order.

    The input is a distinct label set, a few dozen rows, so the one ordered
    window over it is cheap.
    """
    return values.select(
        column, F.row_number().over(Window.orderBy(F.col(column))).cast("int").alias("pos")
    )


def category_options(cube: DataFrame) -> DataFrame:
    """Distinct non-null categories as written, ranked."""
    return _ranked(cube.filter(F.col("category").isNotNull()).select("category").distinct(), "category")


def subcategory_options(cube: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct subcategories found under any of ``categories`` (column
    ``category``), ranked."""
    picked = cube.filter(F.col("subcategory").isNotNull()).join(categories, "category", "left_semi")
    return _ranked(picked.select("subcategory").distinct(), "subcategory")


def classification_options(cube: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Distinct classifications (null included) among rows of the listed subcategories.

    ``subcategories`` is a table with a ``subcategory`` column, such as the
    output of :func:`subcategory_options`.
    """
    return (
        cube.join(subcategories.select("subcategory"), "subcategory", "left_semi")
        .select("classification")
        .distinct()
    )


def member_of(col: Column, values: Sequence[str | None] | None) -> Column:
    """Exact list membership where a ``None`` member matches a null value.

    ``values=None`` applies no test; an empty list matches nothing.
    """
    if values is None:
        return F.lit(True)
    present = [v for v in values if v is not None]
    test = col.isin(present) if present else F.lit(False)
    if len(present) < len(values):
        test = test | col.isNull()
    return F.coalesce(test, F.lit(False))


def sales_filter(
    years: tuple[int, int] | None = None,
    categories: Sequence[str | None] | None = None,
    subcategories: Sequence[str | None] | None = None,
    classifications: Sequence[str | None] | None = None,
    year_col: Column | None = None,
) -> Column:
    """The dashboard filter as one predicate: inclusive year range AND three
    membership tests.  ``None`` means no test for that facet."""
    year = year_col if year_col is not None else F.col("year")
    cond = F.lit(True)
    if years is not None:
        cond = cond & year.between(int(years[0]), int(years[1]))
    cond = cond & member_of(F.col("category"), categories)
    cond = cond & member_of(F.col("subcategory"), subcategories)
    cond = cond & member_of(F.col("classification"), classifications)
    return F.coalesce(cond, F.lit(False))


def filter_sales(facts: DataFrame, **facets) -> DataFrame:
    """Fact rows passing the dashboard filter, unchanged; see :func:`sales_filter`."""
    return facts.filter(sales_filter(**facets))


def filter_cube(cube: DataFrame, **facets) -> DataFrame:
    """The same filter on the monthly cube, whose keys carry every facet."""
    return cube.filter(sales_filter(year_col=F.year("period"), **facets))


def latest_month(df: DataFrame) -> Column:
    """Scalar subquery: the greatest period of ``df`` (null when empty)."""
    return df.select(F.max("period")).scalar()


def with_anchor(df: DataFrame) -> DataFrame:
    """``df`` with column ``anchor``, its latest period, evaluated once as a
    scalar subquery rather than once per reference."""
    return df.withColumn("anchor", latest_month(df))


def latest_period(cube: DataFrame) -> DataFrame:
    """Year, month and first day of the latest month; all null when empty."""
    return cube.agg(F.max("period").alias("period")).select(
        F.year("period").cast("int").alias("year"),
        F.month("period").cast("int").alias("month"),
        "period",
    )


def comparison_periods(cube: DataFrame) -> DataFrame:
    """The latest month with the same month a year earlier and the month before."""
    return cube.agg(F.max("period").alias("period")).select(
        "period",
        F.add_months("period", -12).alias("prev_year"),
        F.add_months("period", -1).alias("prev_month"),
    )


def period_slices(facts: DataFrame) -> DataFrame:
    """Fact rows of the latest month and its two comparison months, tagged."""
    latest = F.col("anchor")
    slice_ = (
        F.when(F.col("period") == latest, F.lit("latest"))
        .when(F.col("period") == F.add_months(latest, -12), F.lit("prev_year"))
        .when(F.col("period") == F.add_months(latest, -1), F.lit("prev_month"))
    )
    return (
        with_anchor(facts).select("*", slice_.alias("slice"))
        .filter(F.col("slice").isNotNull())
        .select(
            "slice", "upload_id", "row_num", "period", "category", "subcategory",
            "classification", "amount",
        )
    )
