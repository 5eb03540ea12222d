"""Jobs over the sales facts: landing, the upload registry, and every report
that reads the current facts (latest accepted upload of each file name).

Shape of the work at scale: the reports make one pruned pass over the fact
rows, a partial aggregate per upload, row class and monthly cube key (the
summary); the upload verdicts and the monthly cube both come from it.  The
sets of accepted or current upload ids (one row per upload) are derived tables
broadcast only when their row count is within ``MAX_BROADCAST_UPLOADS``.
The landed facts, the current facts and the monthly cube are kept version by
version: new uploads rewrite only the months they touch.  Every KPI, growth,
trend and forecast report reads the monthly cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope import labels, storage, versions
from tillscope.operators import compare, facts, forecast, growth, kpi, landing, trends, uploads
from tillscope.plans.sql import quoted
from tillscope.sources import read_landed
from tillscope.sources.tables import SCHEMAS, table_path

# Upload-id sets up to this many rows (about 16 bytes each) are broadcast.
MAX_BROADCAST_UPLOADS = 2_000_000

# Dashboard filter applied by the filtered reports.
FILTER_YEARS = (2022, 2024)
FILTER_CLASSES = (labels.PRIMARY_CLASS, labels.OTHER_CLASS, None)


# --- shared pieces ----------------------------------------------------------
#
# Derived tables live under the shared folder and are rebuilt only when one of
# the landed tables they read changes, so every report reuses the one pass over
# the fact rows.

FACT_INPUTS = ("scan_lines", "workbook_rows", "workbook_files")


def _inputs(root: str) -> list[str]:
    return [table_path(root, name) for name in FACT_INPUTS]


def derived(spark: SparkSession, root: str, name: str, build, **layout) -> DataFrame:
    path = f"{storage.table_root(spark, root)}/{name}"
    return storage.derived_table(spark, path, _inputs(root), build, **layout)


def summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-upload summary of the first-sheet rows: the only pass over them that the
    reports need.  Files that arrive later add to it."""
    return _added_up(spark, root)["summary"]


def _added_up(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    path, builds = f"{storage.table_root(spark, root)}/uploads", {"summary": landing.upload_summary, "digests": landing.upload_digests}
    return versions.additive_tables(spark, path, table_path(root, "scan_lines"), SCHEMAS["scan_lines"], builds)


@storage.one_look()
def verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict, reason and row counts of every upload."""
    def build() -> DataFrame:
        t = read_landed(spark, root)
        stats = landing.summary_stats(summary(spark, root))
        return landing.verdicts_from_stats(t.files, t.workbook_rows, stats)

    return derived(spark, root, "upload_verdicts", build)


def _accepted_ids(spark: SparkSession, root: str) -> DataFrame:
    ids = derived(spark, root, "accepted_uploads",
                   lambda: verdicts(spark, root).filter("accepted").select("upload_id"))
    return storage.bounded_broadcast(ids, MAX_BROADCAST_UPLOADS, staged=True)


def _current_ids(spark: SparkSession, root: str) -> DataFrame:
    ids = derived(spark, root, "current_uploads",
                   lambda: uploads.current_uploads(verdicts(spark, root)))
    return storage.bounded_broadcast(ids, MAX_BROADCAST_UPLOADS, staged=True)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return landing.clean_rows(read_landed(spark, root).scan_lines)


def _updated(spark: SparkSession, root: str, name: str, chosen, rows) -> tuple[versions.UploadTable, dict]:
    """A fact table of the uploads that ``chosen`` picks from the verdicts, brought up
    to date, and its last state."""
    table = versions.UploadTable(spark, f"{storage.table_root(spark, root)}/{name}", landing.FACT_SCHEMA)

    def held() -> DataFrame:
        sums = _added_up(spark, root)
        return landing.held_uploads(chosen(verdicts(spark, root)), sums["digests"], sums["summary"])

    return table, table.update(storage.input_fingerprint(spark, _inputs(root)), held, rows)


@storage.one_look()
def landed_table(spark: SparkSession, root: str) -> tuple[versions.UploadTable, dict]:
    """The facts of all accepted uploads, version by version."""
    def rows(ids: DataFrame, periods: list[str]) -> DataFrame:
        # New uploads have the latest ids, so the range skips most older row groups.
        span = ids.agg(F.min("upload_id"), F.max("upload_id")).first()
        near = _clean(spark, root).where(F.col("upload_id").between(*span))
        return landing.land_sales_facts(near, storage.bounded_broadcast(ids, MAX_BROADCAST_UPLOADS, staged=True))

    return _updated(spark, root, "sales_facts", lambda v: v.where("accepted"), rows)


@storage.one_look()
def current_table(spark: SparkSession, root: str) -> tuple[versions.UploadTable, dict]:
    """The facts of each file name's latest accepted upload, version by version."""
    def rows(ids: DataFrame, periods: list[str]) -> DataFrame:
        landed, state = landed_table(spark, root)
        wanted = storage.bounded_broadcast(ids, MAX_BROADCAST_UPLOADS, staged=True)
        return landed.read(state, periods).join(wanted, "upload_id", "left_semi")

    return _updated(spark, root, "current_facts", uploads.current_uploads, rows)


def current_facts(spark: SparkSession, root: str) -> DataFrame:
    """Row-level current facts: the latest accepted upload of every file name."""
    return upsert_latest_uploads(spark, root)


@storage.one_look()
def cube(spark: SparkSession, root: str) -> DataFrame:
    """The monthly cube of the current facts.

    Follows the versions of their table: sums of uploads that came are added, those
    of uploads that went are subtracted, and only their months are written.
    """
    current, state = current_table(spark, root)
    table = versions.MonthTable(spark, f"{storage.table_root(spark, root)}/monthly_fact_cube", facts.CUBE_SCHEMA)
    last = table.log.read()
    if last is None or last["facts"]["version"] != state["version"]:
        before = last and last["facts"]
        changed = current.changes(before, state)
        periods = versions.months_of(changed)
        here = changed.join(current.held(state), "upload_id", "left_semi")
        added = landing.summary_cube(summary(spark, root)).join(here, "upload_id", "left_semi")
        gone = current.read(before, periods) if before else current.read(state, [])
        removed = facts.upload_cube(gone.join(changed, "upload_id", "left_semi"))
        old = table.read(last, periods) if last else table.read({"months": {}})
        last = table.replace(last, periods, facts.updated_cube(old, added, removed), facts=state)
    return table.read(last)


def fact_categories(spark: SparkSession, root: str) -> DataFrame:
    tree = read_landed(spark, root).commodity_tree
    return compare.hierarchy_values(tree, "fact_category", "category")


# --- landing ----------------------------------------------------------------

@storage.one_look()
def land_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Validate and clean every upload's rows into the facts table (partitioned
    by period) and record rejected uploads in a quarantine table."""
    reject_uploads(spark, root)
    table, state = landed_table(spark, root)
    return table.read(state)


def reject_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Rejected uploads with reason and missing columns, written as a quarantine table."""
    return derived(
        spark, root, "rejected_uploads", lambda: landing.reject_uploads(verdicts(spark, root))
    )


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which required first-sheet columns each upload's header carries."""
    t = read_landed(spark, root)
    return landing.check_required_columns(t.files, t.workbook_rows)


def load_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, dropped per cleaning rule, and landed, per upload."""
    return landing.load_quality_report(verdicts(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    """First ten cleaned-but-untyped rows of each upload's first sheet."""
    return landing.preview(read_landed(spark, root).scan_lines, 10)


def upsert_latest_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The current facts: rows of each file name's latest accepted upload.

    A new, corrected or rejected upload rewrites only the months that it or the
    version it replaces has rows in; a late older one changes nothing.
    """
    table, state = current_table(spark, root)
    return table.read(state)


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """First-sheet rows of every rejected upload with the rejection reason,
    as feedback for the panel that sent it."""
    rows = read_landed(spark, root).scan_lines.drop("loaded_at")
    rejected = storage.bounded_broadcast(
        reject_uploads(spark, root).select("upload_id", "reason"), MAX_BROADCAST_UPLOADS,
        staged=True,
    )
    return rows.join(rejected, "upload_id").select("reason", *rows.columns)


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per panel and month: current uploads, rows and turnover covering it."""
    per_upload = landing.summary_cube(summary(spark, root))
    files = read_landed(spark, root).files
    return uploads.panel_coverage(per_upload, _current_ids(spark, root), files)


def dedupe_identical_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that are byte-identical copies of an earlier upload."""
    return uploads.dedupe_identical_uploads(read_landed(spark, root).files)


# --- facets and filter -------------------------------------------------------

def monthly_fact_cube(spark: SparkSession, root: str) -> DataFrame:
    """The monthly cube of the current facts, a table partitioned by period."""
    return cube(spark, root)


def year_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounds of the year filter."""
    return facts.year_bounds(cube(spark, root))


def category_options(spark: SparkSession, root: str) -> DataFrame:
    """Categories offered by the category filter."""
    return facts.category_options(cube(spark, root))


def subcategory_options(spark: SparkSession, root: str) -> DataFrame:
    """Subcategories under the six fact categories of the hierarchy."""
    return facts.subcategory_options(cube(spark, root), fact_categories(spark, root))


def classification_options(spark: SparkSession, root: str) -> DataFrame:
    """Classifications among the subcategories offered by the subcategory filter."""
    c = cube(spark, root)
    subs = facts.subcategory_options(c, fact_categories(spark, root))
    return facts.classification_options(c, subs)


FILTER = {"years": FILTER_YEARS, "classifications": list(FILTER_CLASSES)}


def filter_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current facts under the dashboard filter."""
    rows = facts.filter_sales(current_facts(spark, root), **FILTER)
    return rows.join(fact_categories(spark, root), "category", "left_semi").select(*rows.columns)


# --- periods and KPIs -------------------------------------------------------

def latest_period(spark: SparkSession, root: str) -> DataFrame:
    """The latest month of the current facts."""
    return facts.latest_period(cube(spark, root))


def comparison_periods(spark: SparkSession, root: str) -> DataFrame:
    """The latest month with its year-earlier and previous month."""
    return facts.comparison_periods(cube(spark, root))


def period_slices(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the three compared months, tagged by role."""
    return facts.period_slices(current_facts(spark, root))


def kpi_food(spark: SparkSession, root: str) -> DataFrame:
    """Food, drink and tobacco turnover of the latest month with growth."""
    return kpi.kpi(cube(spark, root), "food")


def kpi_non_food(spark: SparkSession, root: str) -> DataFrame:
    """Turnover of the five non-food categories with growth."""
    return kpi.kpi(cube(spark, root), "non_food")


def kpi_classified(spark: SparkSession, root: str) -> DataFrame:
    """SPE-classified turnover over the six categories with growth."""
    return kpi.kpi(cube(spark, root), "classified")


def kpi_combined(spark: SparkSession, root: str) -> DataFrame:
    """SPE plus Non-SPE turnover against earlier totals of every class."""
    return kpi.kpi(cube(spark, root), "combined")


def classification_share(spark: SparkSession, root: str) -> DataFrame:
    """Latest-month SPE and Non-SPE turnover and shares."""
    return kpi.classification_share(cube(spark, root))


def latest_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The four headline KPIs of the latest month as one table."""
    return kpi.latest_kpis(cube(spark, root))


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """The four KPIs for every month of the history."""
    return kpi.kpi_history(cube(spark, root))


def filtered_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The four KPIs over the dashboard's filtered slice."""
    sliced = facts.filter_cube(cube(spark, root), **FILTER).join(
        fact_categories(spark, root), "category", "left_semi"
    )
    return kpi.latest_kpis(sliced)


# --- growth -----------------------------------------------------------------

def growth_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Latest-month growth of every category."""
    return growth.growth_latest(cube(spark, root), "category")


def growth_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Latest-month growth of every subcategory, names pooled."""
    return growth.growth_latest(cube(spark, root), "subcategory")


def best_growth(spark: SparkSession, root: str) -> DataFrame:
    """Fastest-growing category and subcategory by YoY and MoM."""
    c = cube(spark, root)
    return growth.best_growth(
        growth.growth_latest(c, "category"), growth.growth_latest(c, "subcategory")
    )


def growth_history_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each category for every month."""
    return growth.growth_history(cube(spark, root), "category")


def growth_history_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each subcategory for every month."""
    return growth.growth_history(cube(spark, root), "subcategory")


def best_growth_history(spark: SparkSession, root: str) -> DataFrame:
    """Fastest grower of every month by level and basis."""
    c = cube(spark, root)
    return growth.best_growth_history(
        growth.growth_history(c, "category"), growth.growth_history(c, "subcategory")
    )


def kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures as display texts."""
    c = cube(spark, root)
    best = growth.best_growth(growth.growth_latest(c, "category"),
                              growth.growth_latest(c, "subcategory"))
    return kpi.kpi_report(kpi.latest_kpis(c), kpi.classification_share(c), best)


# --- trends -----------------------------------------------------------------

def monthly_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per category."""
    return trends.monthly_by(cube(spark, root), "category")


def rebase_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per category rebased to its first month."""
    return trends.rebase_category(trends.monthly_by(cube(spark, root), "category"))


def monthly_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per subcategory within its category."""
    return trends.monthly_by(cube(spark, root), "category", "subcategory")


def rebase_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per category and subcategory rebased to its first month."""
    monthly = trends.monthly_by(cube(spark, root), "category", "subcategory")
    return trends.rebase_subcategory(monthly)


# --- forecasts --------------------------------------------------------------

FORECAST_HORIZON = 12
BACKTEST_MONTHS = 6


def forecast_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per category for the next twelve months, with a 95 % band."""
    monthly = trends.monthly_by(cube(spark, root), "category")
    return forecast.forecast_monthly(monthly, "category", FORECAST_HORIZON)


def forecast_turnover_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per category and subcategory series for the next twelve
    months, with a 95 % band."""
    monthly = trends.monthly_by(cube(spark, root), "category", "subcategory")
    return forecast.forecast_monthly(monthly, ["category", "subcategory"], FORECAST_HORIZON)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the turnover forecast on the last six months of history,
    against repeating the last known month."""
    monthly = trends.monthly_by(cube(spark, root), "category")
    return forecast.backtest(monthly, "category", BACKTEST_MONTHS)


# --- reference SQL ----------------------------------------------------------

_SPACE = (
    "[\\x{09}-\\x{0D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_REQUIRED_VALUES = ", ".join(
    f"({i}, '{c}')" for i, c in enumerate(labels.REQUIRED_COLUMNS, start=1)
)
_EXCLUDED = quoted(labels.EXCLUDED_SUBCATEGORIES)
_SIX = quoted(labels.ALL_CATEGORIES)
_NON_FOOD = quoted(labels.NON_FOOD_CATEGORIES)
_FOOD = quoted([labels.FOOD_CATEGORY])

CURRENT_ROWS_SQL = "SELECT * FROM landed WHERE upload_id IN (SELECT upload_id FROM current_ids)"
FILTER_CONDITION_SQL = f"""year BETWEEN {FILTER_YEARS[0]} AND {FILTER_YEARS[1]}
  AND category IN (SELECT fact_category FROM commodity_tree)
  AND (classification IN ('{labels.PRIMARY_CLASS}', '{labels.OTHER_CLASS}') OR classification IS NULL)"""

VERDICT_CTES = f"""
hdr AS (
  SELECT upload_id,
         list(lower(regexp_replace(c.value, '^{_SPACE}+|{_SPACE}+$', '', 'g'))) AS names
  FROM (SELECT upload_id, unnest(cells) AS c FROM workbook_rows
        WHERE sheet_pos = 0 AND row_pos = 0)
  GROUP BY upload_id
),
req AS (SELECT * FROM (VALUES {_REQUIRED_VALUES}) v(ord, name)),
missing AS (
  SELECT f.upload_id,
         coalesce(list(r.name ORDER BY r.ord)
                  FILTER (WHERE h.names IS NULL OR NOT list_contains(h.names, r.name)),
                  []) AS missing
  FROM workbook_files f CROSS JOIN req r LEFT JOIN hdr h ON h.upload_id = f.upload_id
  GROUP BY f.upload_id
),
flags AS (
  SELECT *,
         kategori IS NULL OR subkategori IS NULL AS f_null_key,
         kategori IS NOT NULL AND subkategori IS NOT NULL
           AND subkategori IN ({_EXCLUDED}) AS f_excluded,
         kategori IS NOT NULL AND subkategori IS NOT NULL
           AND subkategori NOT IN ({_EXCLUDED}) AS f_kept,
         coalesce(trunc(tahun) BETWEEN 1000 AND 9999 AND trunc(bulan) BETWEEN 1 AND 12, false)
           AS f_valid
  FROM scan_lines
),
stats AS (
  SELECT upload_id, count(*) AS rows_in,
         count(*) FILTER (WHERE f_null_key) AS null_key,
         count(*) FILTER (WHERE f_excluded) AS excluded,
         count(*) FILTER (WHERE f_kept AND NOT f_valid) AS bad_date,
         bool_or(f_kept AND (tahun IS NULL OR bulan IS NULL)) AS null_ym
  FROM flags GROUP BY upload_id
),
verdict AS (
  SELECT f.upload_id, f.file_name, f.uploaded_at, m.missing,
         CASE WHEN len(m.missing) > 0 THEN 'missing_columns'
              WHEN coalesce(s.null_ym, false) THEN 'null_year_or_month' END AS reason,
         coalesce(s.rows_in, 0) AS rows_in, coalesce(s.null_key, 0) AS null_key,
         coalesce(s.excluded, 0) AS excluded, coalesce(s.bad_date, 0) AS bad_date
  FROM workbook_files f JOIN missing m ON m.upload_id = f.upload_id
  LEFT JOIN stats s ON s.upload_id = f.upload_id
),
landed AS (
  SELECT upload_id, row_num,
         CAST(trunc(tahun) AS INTEGER) AS year, CAST(trunc(bulan) AS INTEGER) AS month,
         make_date(CAST(trunc(tahun) AS INTEGER), CAST(trunc(bulan) AS INTEGER), 1) AS period,
         strftime(make_date(CAST(trunc(tahun) AS INTEGER), CAST(trunc(bulan) AS INTEGER), 1),
                  '%Y-%m') AS year_month,
         kategori AS category, subkategori AS subcategory, klasifikasi AS classification,
         total_expenditure AS amount, total_quantity AS quantity,
         kode_outlet AS outlet_code, nama_barang AS product_name
  FROM flags
  WHERE f_kept AND f_valid
    AND upload_id IN (SELECT upload_id FROM verdict WHERE reason IS NULL)
),
current_ids AS (
  SELECT upload_id FROM verdict WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY file_name
                             ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
cur AS ({CURRENT_ROWS_SQL}),
anchor AS (
  SELECT max(period) AS l_p,
         CAST(max(period) - INTERVAL 12 MONTH AS DATE) AS y_p,
         CAST(max(period) - INTERVAL 1 MONTH AS DATE) AS m_p
  FROM cur
)"""

_W = "WITH " + VERDICT_CTES

LAND_SALES_FACTS_SQL = _W + "\nSELECT * FROM landed"

REJECT_UPLOADS_SQL = _W + """
SELECT upload_id, file_name, reason,
       CASE WHEN reason = 'missing_columns' THEN missing ELSE [] END AS missing_columns
FROM verdict WHERE reason IS NOT NULL"""

CHECK_REQUIRED_COLUMNS_SQL = _W + """
SELECT f.upload_id, r.name AS column_name,
       coalesce(list_contains(h.names, r.name), false) AS present
FROM workbook_files f CROSS JOIN req r LEFT JOIN hdr h ON h.upload_id = f.upload_id"""

LOAD_QUALITY_REPORT_SQL = _W + """
SELECT upload_id, rows_in, null_key, excluded, bad_date, reason IS NULL AS accepted,
       CASE WHEN reason IS NULL THEN rows_in - null_key - excluded - bad_date ELSE 0 END
         AS rows_kept
FROM verdict"""

UPSERT_LATEST_UPLOADS_SQL = _W + "\nSELECT * FROM cur"

QUARANTINE_ROWS_SQL = _W + """
SELECT v.reason, s.upload_id, s.row_num, s.tahun, s.bulan, s.kategori, s.subkategori,
       s.klasifikasi, s.total_expenditure, s.total_quantity, s.kode_outlet, s.nama_barang
FROM scan_lines s JOIN verdict v ON s.upload_id = v.upload_id
WHERE v.reason IS NOT NULL"""

PANEL_COVERAGE_SQL = _W + """
SELECT f.panel_code, c.period, count(DISTINCT c.upload_id) AS n_uploads, count(*) AS n_rows,
       CAST(coalesce(sum(c.amount), 0) AS DECIMAL(28,2)) AS amount
FROM cur c JOIN workbook_files f ON c.upload_id = f.upload_id
GROUP BY f.panel_code, c.period"""

DEDUPE_IDENTICAL_UPLOADS_SQL = """
WITH ranked AS (
  SELECT upload_id, file_name, content_hash,
         first_value(upload_id) OVER (PARTITION BY content_hash
                                      ORDER BY uploaded_at, upload_id) AS duplicate_of
  FROM workbook_files
)
SELECT upload_id, file_name, duplicate_of FROM ranked WHERE upload_id <> duplicate_of"""

PREVIEW_SQL = f"""
SELECT upload_id, CAST(pos AS INTEGER) AS pos, row_num, tahun, bulan, kategori, subkategori,
       klasifikasi, total_expenditure, total_quantity, kode_outlet, nama_barang
FROM (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY row_num) AS pos
      FROM scan_lines
      WHERE kategori IS NOT NULL AND subkategori IS NOT NULL
        AND subkategori NOT IN ({_EXCLUDED}))
WHERE pos <= 10"""

MONTHLY_FACT_CUBE_SQL = _W + """
SELECT period, category, subcategory, classification,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,2)) AS quantity,
       count(*) AS n_rows, count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM cur GROUP BY period, category, subcategory, classification"""

YEAR_BOUNDS_SQL = _W + "\nSELECT min(year) AS min_year, max(year) AS max_year FROM cur"

CATEGORY_OPTIONS_SQL = _W + """
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS pos
FROM (SELECT DISTINCT category FROM cur WHERE category IS NOT NULL)"""

SUBCATEGORY_OPTIONS_SQL = _W + """
SELECT subcategory, CAST(row_number() OVER (ORDER BY subcategory) AS INTEGER) AS pos
FROM (SELECT DISTINCT subcategory FROM cur
      WHERE subcategory IS NOT NULL
        AND category IN (SELECT fact_category FROM commodity_tree))"""

CLASSIFICATION_OPTIONS_SQL = _W + """
SELECT DISTINCT classification FROM cur
WHERE subcategory IN (SELECT DISTINCT subcategory FROM cur
                      WHERE category IN (SELECT fact_category FROM commodity_tree))"""

FILTER_SALES_SQL = _W + f"""
SELECT * FROM cur
WHERE year BETWEEN {FILTER_YEARS[0]} AND {FILTER_YEARS[1]}
  AND category IN (SELECT fact_category FROM commodity_tree)
  AND (classification IN ('{labels.PRIMARY_CLASS}', '{labels.OTHER_CLASS}')
       OR classification IS NULL)"""

LATEST_PERIOD_SQL = _W + """
SELECT CAST(year(l_p) AS INTEGER) AS year, CAST(month(l_p) AS INTEGER) AS month, l_p AS period
FROM anchor"""

COMPARISON_PERIODS_SQL = _W + """
SELECT l_p AS period, y_p AS prev_year, m_p AS prev_month FROM anchor"""

PERIOD_SLICES_SQL = _W + """
SELECT CASE c.period WHEN a.l_p THEN 'latest' WHEN a.y_p THEN 'prev_year'
                     ELSE 'prev_month' END AS slice,
       c.upload_id, c.row_num, c.period, c.category, c.subcategory, c.classification, c.amount
FROM cur c JOIN anchor a ON c.period IN (a.l_p, a.y_p, a.m_p)"""


def _growth_sql(total: str, prev: str) -> str:
    return (f"CASE WHEN {prev} > 0 THEN CAST({total} - {prev} AS DOUBLE) / "
            f"CAST({prev} AS DOUBLE) * 100.0 ELSE 0.0 END")


def _kpi_sums_sql(now: str, before: str, source: str, anchor: str) -> str:
    """SELECT list of one KPI over ``source`` rows joined to an anchor row."""
    return f"""CAST(coalesce(sum(s.amount) FILTER (WHERE s.period = {anchor}.l_p AND {now}), 0)
              AS DECIMAL(28,2)) AS total,
       CAST(coalesce(sum(s.amount) FILTER (WHERE s.period = {anchor}.y_p AND {before}), 0)
              AS DECIMAL(28,2)) AS prev_year_total,
       CAST(coalesce(sum(s.amount) FILTER (WHERE s.period = {anchor}.m_p AND {before}), 0)
              AS DECIMAL(28,2)) AS prev_month_total"""


_SEGMENT_PREDICATES_SQL = {
    "food": (f"s.category IN ({_FOOD})", f"s.category IN ({_FOOD})"),
    "non_food": (f"s.category IN ({_NON_FOOD})", f"s.category IN ({_NON_FOOD})"),
    "classified": (
        f"s.category IN ({_SIX}) AND s.classification = '{labels.PRIMARY_CLASS}'",
        f"s.category IN ({_SIX}) AND s.classification = '{labels.PRIMARY_CLASS}'",
    ),
    "combined": (
        f"s.category IN ({_SIX}) AND s.classification IN "
        f"('{labels.PRIMARY_CLASS}', '{labels.OTHER_CLASS}')",
        f"s.category IN ({_SIX})",
    ),
}


def _kpi_table_sql(name: str, source: str = "cur", anchor_cte: str = "anchor") -> str:
    now, before = _SEGMENT_PREDICATES_SQL[name]
    return f"""
SELECT '{name}' AS kpi, a.l_p AS period, {_kpi_sums_sql(now, before, source, 'a')}
FROM {anchor_cte} a LEFT JOIN {source} s ON s.period IN (a.l_p, a.y_p, a.m_p)
GROUP BY a.l_p"""


def _kpi_final_sql(body: str, with_kpi: bool) -> str:
    kpi_col = "kpi, " if with_kpi else ""
    return f"""
SELECT {kpi_col}period, total, prev_year_total, prev_month_total,
       {_growth_sql('total', 'prev_year_total')} AS yoy_pct,
       {_growth_sql('total', 'prev_month_total')} AS mom_pct,
       {_growth_sql('total', 'prev_year_total')} < 0 AS is_negative
FROM ({body}) k"""


KPI_FOOD_SQL = _W + _kpi_final_sql(_kpi_table_sql("food"), False)
KPI_NON_FOOD_SQL = _W + _kpi_final_sql(_kpi_table_sql("non_food"), False)
KPI_CLASSIFIED_SQL = _W + _kpi_final_sql(_kpi_table_sql("classified"), False)
KPI_COMBINED_SQL = _W + _kpi_final_sql(_kpi_table_sql("combined"), False)

_ALL_KPIS = " UNION ALL ".join(_kpi_table_sql(n) for n in _SEGMENT_PREDICATES_SQL)
_LATEST_KPIS = _kpi_final_sql(_ALL_KPIS, True)
LATEST_KPIS_SQL = _W + _LATEST_KPIS

FILTERED_KPIS_SQL = (
    _W
    + f""",
fcur AS (
  SELECT * FROM cur
  WHERE year BETWEEN {FILTER_YEARS[0]} AND {FILTER_YEARS[1]}
    AND category IN (SELECT fact_category FROM commodity_tree)
    AND (classification IN ('{labels.PRIMARY_CLASS}', '{labels.OTHER_CLASS}')
         OR classification IS NULL)
),
fanchor AS (
  SELECT max(period) AS l_p,
         CAST(max(period) - INTERVAL 12 MONTH AS DATE) AS y_p,
         CAST(max(period) - INTERVAL 1 MONTH AS DATE) AS m_p
  FROM fcur
)"""
    + _kpi_final_sql(
        " UNION ALL ".join(_kpi_table_sql(n, "fcur", "fanchor") for n in _SEGMENT_PREDICATES_SQL), True
    )
)

KPI_HISTORY_SQL = (
    _W
    + """,
hanchor AS (
  SELECT DISTINCT period AS l_p,
         CAST(period - INTERVAL 12 MONTH AS DATE) AS y_p,
         CAST(period - INTERVAL 1 MONTH AS DATE) AS m_p
  FROM cur
)"""
    + _kpi_final_sql(
        " UNION ALL ".join(_kpi_table_sql(n, "cur", "hanchor") for n in _SEGMENT_PREDICATES_SQL), True
    )
)

CLASSIFICATION_SHARE_SQL = _W + f""",
t AS (
  SELECT CAST(coalesce(sum(amount) FILTER (WHERE classification = '{labels.PRIMARY_CLASS}'), 0)
              AS DECIMAL(28,2)) AS primary_total,
         CAST(coalesce(sum(amount) FILTER (WHERE classification = '{labels.OTHER_CLASS}'), 0)
              AS DECIMAL(28,2)) AS other_total
  FROM cur WHERE period = (SELECT l_p FROM anchor) AND category IN ({_SIX})
)
SELECT primary_total, other_total,
       CASE WHEN primary_total + other_total > 0
            THEN CAST(primary_total AS DOUBLE) / CAST(primary_total + other_total AS DOUBLE) * 100
            ELSE 0.0 END AS primary_pct,
       100.0 - CASE WHEN primary_total + other_total > 0
            THEN CAST(primary_total AS DOUBLE) / CAST(primary_total + other_total AS DOUBLE) * 100
            ELSE 0.0 END AS other_pct
FROM t"""


def _group_growth_ctes(key: str, name: str, anchor: str) -> str:
    return f""",
{name}_m AS (SELECT period, {key} AS k, sum(coalesce(amount, 0)) AS t FROM cur GROUP BY period, {key}),
{name}_g AS (
  SELECT a.l_p AS period, m.k,
         max(m.t) FILTER (WHERE m.period = a.l_p) AS tl,
         max(m.t) FILTER (WHERE m.period = a.y_p) AS ty,
         max(m.t) FILTER (WHERE m.period = a.m_p) AS tm
  FROM {anchor} a JOIN {name}_m m ON m.period IN (a.l_p, a.y_p, a.m_p)
  GROUP BY a.l_p, m.k
),
{name} AS (
  SELECT period, k AS {key},
         CASE WHEN tl IS NOT NULL AND ty IS NOT NULL AND ty <> 0
              THEN CAST(tl - ty AS DOUBLE) / CAST(ty AS DOUBLE) * 100 END AS yoy_pct,
         CASE WHEN tl IS NOT NULL AND tm IS NOT NULL AND tm <> 0
              THEN CAST(tl - tm AS DOUBLE) / CAST(tm AS DOUBLE) * 100 END AS mom_pct
  FROM {name}_g
)"""


_HIST_ANCHOR = """,
hanchor AS (
  SELECT DISTINCT period AS l_p,
         CAST(period - INTERVAL 12 MONTH AS DATE) AS y_p,
         CAST(period - INTERVAL 1 MONTH AS DATE) AS m_p
  FROM cur
)"""

GROWTH_BY_CATEGORY_SQL = (
    _W + _group_growth_ctes("category", "gc", "anchor")
    + "\nSELECT category, yoy_pct, mom_pct FROM gc"
)
GROWTH_BY_SUBCATEGORY_SQL = (
    _W + _group_growth_ctes("subcategory", "gs", "anchor")
    + "\nSELECT subcategory, yoy_pct, mom_pct FROM gs"
)
GROWTH_HISTORY_BY_CATEGORY_SQL = (
    _W + _HIST_ANCHOR + _group_growth_ctes("category", "gc", "hanchor")
    + "\nSELECT period, category, yoy_pct, mom_pct FROM gc"
)
GROWTH_HISTORY_BY_SUBCATEGORY_SQL = (
    _W + _HIST_ANCHOR + _group_growth_ctes("subcategory", "gs", "hanchor")
    + "\nSELECT period, subcategory, yoy_pct, mom_pct FROM gs"
)


def _best_sql(period_select: str, period_key: str) -> str:
    return f""",
long AS (
  SELECT period, 'category' AS level, category AS label, yoy_pct, mom_pct FROM gc
  UNION ALL
  SELECT period, 'subcategory', subcategory, yoy_pct, mom_pct FROM gs
),
cand AS (
  SELECT period, level, 'yoy' AS basis, label, yoy_pct AS g FROM long WHERE yoy_pct IS NOT NULL
  UNION ALL
  SELECT period, level, 'mom', label, mom_pct FROM long WHERE mom_pct IS NOT NULL
),
best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY period, level, basis ORDER BY g DESC, label) = 1
),
combos AS (
  SELECT * FROM (VALUES ('category', 'yoy'), ('category', 'mom'),
                        ('subcategory', 'yoy'), ('subcategory', 'mom')) v(level, basis)
),
periods AS ({period_select})
SELECT {period_key}c.level, c.basis, coalesce(b.label, '-') AS label,
       coalesce(b.g, 0.0) AS growth_pct, coalesce(b.g, 0.0) < 0 AS is_negative
FROM periods p CROSS JOIN combos c
LEFT JOIN best b ON b.period IS NOT DISTINCT FROM p.period AND b.level = c.level
                AND b.basis = c.basis"""


BEST_GROWTH_SQL = (
    _W + _group_growth_ctes("category", "gc", "anchor")
    + _group_growth_ctes("subcategory", "gs", "anchor")
    + _best_sql("SELECT l_p AS period FROM anchor", "")
)
BEST_GROWTH_HISTORY_SQL = (
    _W + _HIST_ANCHOR + _group_growth_ctes("category", "gc", "hanchor")
    + _group_growth_ctes("subcategory", "gs", "hanchor")
    + _best_sql("SELECT l_p AS period FROM hanchor", "p.period, ")
)

KPI_REPORT_SQL = (
    BEST_GROWTH_SQL.replace(
        "\nSELECT c.level, c.basis,", ",\nbg AS (SELECT c.level, c.basis,"
    )
    + f"""),
kp AS ({_LATEST_KPIS}),
sh AS (
  SELECT CAST(coalesce(sum(amount) FILTER (WHERE classification = '{labels.PRIMARY_CLASS}'), 0)
              AS DECIMAL(28,2)) AS primary_total,
         CAST(coalesce(sum(amount) FILTER (WHERE classification = '{labels.OTHER_CLASS}'), 0)
              AS DECIMAL(28,2)) AS other_total
  FROM cur WHERE period = (SELECT l_p FROM anchor) AND category IN ({_SIX})
),
shp AS (
  SELECT *, CASE WHEN primary_total + other_total > 0
                 THEN CAST(primary_total AS DOUBLE)
                      / CAST(primary_total + other_total AS DOUBLE) * 100
                 ELSE 0.0 END AS primary_pct
  FROM sh
)
SELECT kpi, 'Rp ' || format('{{:,.0f}}', total) AS value_text,
       format('{{:.2f}}', yoy_pct) || '% YoY ' || format('{{:.2f}}', mom_pct) || '% MoM'
         AS growth_text
FROM kp
UNION ALL
SELECT 'share',
       '{labels.PRIMARY_CLASS}: Rp ' || format('{{:,.0f}}', primary_total)
         || ' (' || format('{{:.1f}}', primary_pct) || '%)',
       '{labels.OTHER_CLASS}: Rp ' || format('{{:,.0f}}', other_total)
         || ' (' || format('{{:.1f}}', 100.0 - primary_pct) || '%)'
FROM shp
UNION ALL
SELECT 'best_' || level,
       CASE WHEN length(label) > 30 THEN substr(label, 1, 30) || '...' ELSE label END,
       format('{{:.2f}}', growth_pct) || '% YoY'
FROM bg WHERE basis = 'yoy'"""
)

MONTHLY_BY_CATEGORY_SQL = _W + """
SELECT period, category, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS amount
FROM cur GROUP BY period, category"""

MONTHLY_BY_SUBCATEGORY_SQL = _W + """
SELECT period, category, subcategory, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS amount
FROM cur GROUP BY period, category, subcategory"""

REBASE_CATEGORY_SQL = _W + """,
m AS (SELECT period, category, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS amount
      FROM cur GROUP BY period, category),
b AS (SELECT category, arg_min(amount, period) AS base FROM m GROUP BY category)
SELECT m.period, m.category, m.amount,
       CASE WHEN b.base = 0 THEN 1.0
            ELSE CAST(m.amount AS DOUBLE) / CAST(b.base AS DOUBLE) END AS rebased
FROM m JOIN b ON m.category = b.category"""

REBASE_SUBCATEGORY_SQL = _W + """,
m AS (SELECT period, category, subcategory,
             CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS amount
      FROM cur GROUP BY period, category, subcategory),
b AS (SELECT category, subcategory, arg_min(amount, period) AS base
      FROM m GROUP BY category, subcategory)
SELECT m.period, m.category, m.subcategory, m.amount,
       CAST(m.amount AS DOUBLE) / CAST(b.base AS DOUBLE) AS rebased
FROM m JOIN b ON m.category = b.category AND m.subcategory = b.subcategory
WHERE b.base <> 0"""
