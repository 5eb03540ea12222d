"""Jobs that compare months fairly, and what re-uploads changed: all over the sales
facts.  Each has reference SQL beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope import labels
from tillscope.operators import adjusted, landing, uploads
from tillscope.plans import facts


def real_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales index per category with price changes taken out."""
    return adjusted.real_sales_index(facts.current_facts(spark, root), labels.DEFAULT_BASE_YEAR)


REAL_SALES_INDEX_SQL = f"""
WITH {facts.VERDICT_CTES},
base AS (
  SELECT category, product_name, CAST(sum(amount) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS price
  FROM cur
  WHERE year = {labels.DEFAULT_BASE_YEAR} AND product_name IS NOT NULL AND amount > 0 AND quantity > 0
  GROUP BY category, product_name
),
m AS (
  SELECT c.period, c.category, CAST(sum(coalesce(c.amount, 0)) AS DECIMAL(28,2)) AS amount,
         100 * CAST(sum(c.amount) FILTER (WHERE c.amount > 0 AND c.quantity > 0 AND b.price IS NOT NULL) AS DOUBLE)
             / sum(CAST(c.quantity AS DOUBLE) * b.price) FILTER (WHERE c.amount > 0 AND c.quantity > 0) AS price_index
  FROM cur c LEFT JOIN base b ON b.category = c.category AND b.product_name = c.product_name
  GROUP BY c.period, c.category
),
r AS (SELECT *, 100 * CAST(amount AS DOUBLE) / price_index AS real_amount FROM m)
SELECT period, category, amount, price_index, real_amount,
       100 * real_amount / nullif(avg(real_amount) FILTER (WHERE year(period) = {labels.DEFAULT_BASE_YEAR})
                                  OVER (PARTITION BY category), 0) AS real_index
FROM r"""


def same_outlet_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly growth per category over outlets that reported in both months."""
    return adjusted.same_outlet_growth(facts.current_facts(spark, root))


SAME_OUTLET_GROWTH_SQL = f"""
WITH {facts.VERDICT_CTES},
seen AS (SELECT DISTINCT period, outlet_code FROM cur WHERE outlet_code IS NOT NULL),
matched AS (
  SELECT n.period, CAST(n.period - INTERVAL 12 MONTH AS DATE) AS before, n.outlet_code
  FROM seen n JOIN seen o ON o.outlet_code = n.outlet_code AND o.period = CAST(n.period - INTERVAL 12 MONTH AS DATE)
),
pairs AS (
  SELECT m.period, c.category, c.amount AS now, NULL AS then_, true AS is_now
  FROM matched m JOIN cur c ON c.outlet_code = m.outlet_code AND c.period = m.period
  UNION ALL
  SELECT m.period, c.category, NULL, c.amount, false
  FROM matched m JOIN cur c ON c.outlet_code = m.outlet_code AND c.period = m.before
),
sums AS (
  SELECT period, category, CAST(coalesce(sum(now), 0) AS DECIMAL(28,2)) AS amount,
         CAST(coalesce(sum(then_), 0) AS DECIMAL(28,2)) AS prev_year_amount,
         bool_or(is_now) AND bool_or(NOT is_now) AS both_months
  FROM pairs GROUP BY period, category
)
SELECT period, category, (SELECT count(*) FROM matched m WHERE m.period = s.period) AS n_outlets,
       amount, prev_year_amount,
       CASE WHEN both_months AND prev_year_amount <> 0
            THEN CAST(amount - prev_year_amount AS DOUBLE) / CAST(prev_year_amount AS DOUBLE) * 100 END AS yoy_pct
FROM sums s"""


def seasonal_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Trend, seasonal factor and adjusted turnover of each category."""
    return adjusted.seasonal_adjustment(facts.monthly_by_category(spark, root))


SEASONAL_ADJUSTMENT_SQL = f"""
WITH {facts.VERDICT_CTES},
m AS (
  SELECT period, category, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS amount FROM cur GROUP BY period, category
),
t AS (
  SELECT a.period, a.category, a.amount,
         CASE WHEN count(*) = 13
              THEN CAST(sum(CASE WHEN abs(datediff('month', a.period, b.period)) = 6 THEN b.amount ELSE 2 * b.amount END)
                        AS DOUBLE) / 24 END AS trend
  FROM m a JOIN m b ON a.category = b.category AND abs(datediff('month', a.period, b.period)) <= 6
  GROUP BY a.period, a.category, a.amount
),
f AS (
  SELECT category, month(period) AS mon, avg(CASE WHEN trend > 0 THEN CAST(amount AS DOUBLE) / trend END) AS factor
  FROM t GROUP BY category, month(period)
),
s AS (SELECT category, mon, factor / nullif(avg(factor) OVER (PARTITION BY category), 0) AS seasonal FROM f)
SELECT t.period, t.category, t.amount, t.trend, s.seasonal, CAST(t.amount AS DOUBLE) / nullif(s.seasonal, 0) AS adjusted
FROM t JOIN s ON s.category = t.category AND s.mon = month(t.period)"""


def upload_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What each corrected re-upload changed against the version it replaced."""
    accepted = facts.verdicts(spark, root).where("accepted")
    per_upload = landing.summary_cube(facts.summary(spark, root))
    return uploads.upload_revisions(per_upload, accepted)


UPLOAD_REVISIONS_SQL = f"""
WITH {facts.VERDICT_CTES},
links AS (
  SELECT upload_id, lag(upload_id) OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) AS replaced_id
  FROM workbook_files WHERE upload_id IN (SELECT upload_id FROM landed)
),
pairs AS (
  SELECT k.upload_id, k.replaced_id, l.period, l.category, NULL AS old, l.amount AS new
  FROM links k JOIN landed l ON l.upload_id = k.upload_id WHERE k.replaced_id IS NOT NULL
  UNION ALL
  SELECT k.upload_id, k.replaced_id, l.period, l.category, l.amount, NULL
  FROM links k JOIN landed l ON l.upload_id = k.replaced_id
)
SELECT upload_id, replaced_id, period, category,
       CAST(coalesce(sum(old), 0) AS DECIMAL(28,2)) AS old_amount,
       CAST(coalesce(sum(new), 0) AS DECIMAL(28,2)) AS new_amount,
       CAST(coalesce(sum(new), 0) - coalesce(sum(old), 0) AS DECIMAL(28,2)) AS change
FROM pairs GROUP BY upload_id, replaced_id, period, category"""


def turnover_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per category as it was known at the end of each month.

    The current facts are brought up to date too; their earlier versions stay readable.
    """
    facts.current_table(spark, root)
    per_upload = landing.summary_cube(facts.summary(spark, root))
    return uploads.turnover_vintages(per_upload, facts.verdicts(spark, root))


TURNOVER_VINTAGES_SQL = f"""
WITH {facts.VERDICT_CTES},
vintages AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS vintage
  FROM (SELECT unnest(generate_series(date_trunc('month', min(uploaded_at)), max(uploaded_at), INTERVAL 1 MONTH)) AS m
        FROM workbook_files)
),
known AS (
  SELECT v.vintage, u.upload_id FROM vintages v JOIN verdict u ON CAST(u.uploaded_at AS DATE) <= v.vintage
  WHERE u.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY v.vintage, u.file_name ORDER BY u.uploaded_at DESC, u.upload_id DESC) = 1
)
SELECT k.vintage, l.period, l.category, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28,2)) AS amount
FROM known k JOIN landed l ON l.upload_id = k.upload_id GROUP BY k.vintage, l.period, l.category"""
