"""Jobs over the wide turnover and benchmark sheets: the index comparison and
its analyses.  Facts, filters and upload rejection never affect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope import labels, storage
from tillscope.operators import compare, diagnostics, index, sheets
from tillscope.plans.sql import WIDE_CELLS_CTES, period_of, with_index
from tillscope.sources import read_landed
from tillscope.sources.tables import table_path


def _cells(spark: SparkSession, root: str) -> DataFrame:
    t = read_landed(spark, root)
    return sheets.wide_sheet_cells(t.files, t.workbook_rows)


SHEET_INPUTS = ("workbook_rows", "workbook_files")


def _cmp(spark: SparkSession, root: str) -> DataFrame:
    """The index comparison table, clustered by upload; rebuilt only when the raw
    rows or the registry change, and shared by every analysis below."""
    path = f"{storage.table_root(spark, root)}/index_comparison"
    inputs = [table_path(root, name) for name in SHEET_INPUTS]
    def build() -> DataFrame:
        # The cell table feeds five branches (turnover, base means, benchmark
        # rows, gaps, cells); staging it once avoids re-deriving it from the raw rows.
        cells = storage.materialize(_cells(spark, root))
        return index.compare_indices(cells, labels.DEFAULT_BASE_YEAR)

    return storage.derived_table(spark, path, inputs, build, cluster_by=("upload_id",))


def _groups(spark: SparkSession, root: str) -> DataFrame:
    tree = read_landed(spark, root).commodity_tree
    return compare.hierarchy_values(tree, "group_label", "series")


# --- routing and header promotion -------------------------------------------

def route_workbook_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Sales, turnover and benchmark sheet of every upload, absent roles reported."""
    t = read_landed(spark, root)
    return sheets.route_workbook_sheets(t.files, t.workbook_rows)


ROUTE_WORKBOOK_SHEETS_SQL = f"""
WITH wb_sheets AS (
  SELECT upload_id, sheet_pos, min(sheet_name) AS sheet_name
  FROM workbook_rows GROUP BY upload_id, sheet_pos
),
candidates AS (
  SELECT upload_id, 'sales' AS role, sheet_pos, sheet_name FROM wb_sheets WHERE sheet_pos = 0
  UNION ALL
  SELECT upload_id, 'turnover', sheet_pos, sheet_name FROM wb_sheets
  WHERE lower(sheet_name) = '{labels.TURNOVER_SHEET}'
  UNION ALL
  SELECT upload_id, 'benchmark', sheet_pos, sheet_name FROM wb_sheets
  WHERE lower(sheet_name) = '{labels.BENCHMARK_SHEET}'
),
chosen AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY upload_id, role ORDER BY sheet_pos) = 1
)
SELECT f.upload_id, r.role, c.sheet_name, CAST(c.sheet_pos AS INTEGER) AS sheet_pos,
       c.sheet_pos IS NOT NULL AS present
FROM workbook_files f
CROSS JOIN (VALUES ('sales'), ('turnover'), ('benchmark')) r(role)
LEFT JOIN chosen c ON c.upload_id = f.upload_id AND c.role = r.role
"""


def wide_sheet_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every data cell of the turnover and benchmark sheets under its header."""
    return _cells(spark, root).drop("blank")


WIDE_SHEET_CELLS_SQL = f"""
WITH {WIDE_CELLS_CTES}
SELECT upload_id, role, row_pos, col_pos, label, header, value FROM wide_cells
"""


# --- fixed-base index -------------------------------------------------------

def unpivot_turnover(spark: SparkSession, root: str) -> DataFrame:
    """One row per turnover series and month column."""
    return index.unpivot_turnover(_cells(spark, root))


UNPIVOT_TURNOVER_SQL = f"""
WITH {WIDE_CELLS_CTES}
SELECT upload_id, row_pos, col_pos, label AS series, header AS period_label, value AS turnover
FROM wide_cells WHERE role = 'turnover' AND label IS NOT NULL
"""


def parse_period_label(spark: SparkSession, root: str) -> DataFrame:
    """Turnover rows with the month each column header names."""
    return index.parse_period_label(index.unpivot_turnover(_cells(spark, root)))


PARSE_PERIOD_LABEL_SQL = f"""
WITH {WIDE_CELLS_CTES},
t AS (
  SELECT upload_id, row_pos, col_pos, label AS series, header AS period_label,
         {period_of('header')} AS period, value AS turnover
  FROM wide_cells WHERE role = 'turnover' AND label IS NOT NULL
)
SELECT upload_id, row_pos, col_pos, series, period_label, period,
       CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, turnover
FROM t
"""


def base_year_mean(spark: SparkSession, root: str) -> DataFrame:
    """Base-year (2022) mean turnover of each series."""
    parsed = index.parse_period_label(index.unpivot_turnover(_cells(spark, root)))
    return index.base_year_mean(parsed, labels.DEFAULT_BASE_YEAR)


BASE_YEAR_MEAN_SQL = with_index() + "\nSELECT upload_id, series, base_mean FROM base"


def fixed_base_index(spark: SparkSession, root: str) -> DataFrame:
    """Turnover indexed on its base-year mean, rounded to one decimal."""
    parsed = index.parse_period_label(index.unpivot_turnover(_cells(spark, root)))
    return index.fixed_base_index(parsed, labels.DEFAULT_BASE_YEAR)


FIXED_BASE_INDEX_SQL = with_index() + """
SELECT upload_id, row_pos, col_pos, series, period, turnover, base_mean, sales_index
FROM sales_index"""


def drop_incomplete_series(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark rows whose label has no gap anywhere in the sheet."""
    return index.drop_incomplete_series(_cells(spark, root))


DROP_INCOMPLETE_SERIES_SQL = with_index() + "\nSELECT upload_id, row_pos, series FROM bench_kept"


def unpivot_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Surviving benchmark cells, long, rounded to one decimal."""
    return index.unpivot_benchmark(_cells(spark, root))


UNPIVOT_BENCHMARK_SQL = with_index() + """
SELECT upload_id, row_pos, col_pos, series, period,
       CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
       benchmark_index
FROM bench_long"""


def compare_indices(spark: SparkSession, root: str) -> DataFrame:
    """The index comparison of every upload, written as a table clustered by upload."""
    return _cmp(spark, root)


COMPARE_INDICES_SQL = with_index() + "\nSELECT * FROM cmp"


# --- analyses of the comparison ---------------------------------------------

def coverage_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last compared month of each upload with a display label."""
    return compare.coverage_range(_cmp(spark, root))


COVERAGE_RANGE_SQL = with_index() + """
SELECT upload_id, min(period) AS first_period, max(period) AS last_period,
       strftime(min(period), '%m/%Y') || ' - ' || strftime(max(period), '%m/%Y') AS label
FROM cmp GROUP BY upload_id"""


def group_series(spark: SparkSession, root: str) -> DataFrame:
    """Comparison rows of the six headline product groups."""
    return compare.group_series(_cmp(spark, root), _groups(spark, root))


GROUP_SERIES_SQL = with_index() + """
SELECT upload_id, series, CAST(date_trunc('month', period) AS DATE) AS period,
       sales_index, benchmark_index, year, month
FROM cmp WHERE series IN (SELECT group_label FROM commodity_tree)"""


def group_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of the two indices per upload and headline group."""
    return compare.group_correlation(_cmp(spark, root), _groups(spark, root))


GROUP_CORRELATION_SQL = with_index() + """,
grid AS (
  SELECT u.upload_id, g.group_label AS series
  FROM (SELECT DISTINCT upload_id FROM cmp) u
  CROSS JOIN (SELECT DISTINCT group_label FROM commodity_tree) g
),
pairs AS (
  SELECT * FROM cmp WHERE sales_index IS NOT NULL AND benchmark_index IS NOT NULL
),
stats AS (
  SELECT upload_id, series, count(*) AS n_pairs,
         CASE WHEN count(*) >= 2 AND min(sales_index) < max(sales_index)
                   AND min(benchmark_index) < max(benchmark_index)
              THEN corr(sales_index, benchmark_index) END AS r
  FROM pairs GROUP BY upload_id, series
)
SELECT g.upload_id, g.series, coalesce(s.n_pairs, 0) AS n_pairs, s.r
FROM grid g LEFT JOIN stats s ON g.upload_id = s.upload_id AND g.series = s.series"""


def correlation_strength(spark: SparkSession, root: str) -> DataFrame:
    """Group correlations banded from very strong to very weak, with a label."""
    corrs = compare.group_correlation(_cmp(spark, root), _groups(spark, root))
    return compare.correlation_strength(corrs)


CORRELATION_STRENGTH_SQL = GROUP_CORRELATION_SQL.replace(
    "SELECT g.upload_id, g.series, coalesce(s.n_pairs, 0) AS n_pairs, s.r\n",
    ", corrs AS (SELECT g.upload_id, g.series, coalesce(s.n_pairs, 0) AS n_pairs, s.r\n",
) + """)
SELECT upload_id, series, n_pairs, r,
       CASE WHEN r >= 0.8 THEN 'Sangat Kuat' WHEN r >= 0.6 THEN 'Kuat'
            WHEN r >= 0.4 THEN 'Sedang' WHEN r >= 0.2 THEN 'Lemah'
            ELSE 'Sangat Lemah' END AS strength,
       'r = ' || coalesce(printf('%.3f', r), 'nan') AS r_label
FROM corrs"""


def comparison_long(spark: SparkSession, root: str) -> DataFrame:
    """Sales and benchmark index stacked into one labelled value column."""
    return compare.comparison_long(_cmp(spark, root))


COMPARISON_LONG_SQL = with_index() + f"""
SELECT upload_id, series, period, '{labels.SALES_INDEX_LABEL}' AS index_type, sales_index AS value
FROM cmp
UNION ALL
SELECT upload_id, series, period, '{labels.BENCHMARK_INDEX_LABEL}', benchmark_index FROM cmp"""


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """Last month and highest index value of every compared series."""
    return compare.series_extent(_cmp(spark, root))


SERIES_EXTENT_SQL = with_index() + """
SELECT upload_id, series, max(period) AS last_period,
       max(greatest(coalesce(sales_index, benchmark_index), coalesce(benchmark_index, sales_index)))
         AS max_value
FROM cmp GROUP BY upload_id, series"""


def subgroup_series(spark: SparkSession, root: str) -> DataFrame:
    """Comparison rows of every subgroup with its group label."""
    tree = read_landed(spark, root).commodity_tree
    return compare.subgroup_series(_cmp(spark, root), tree)


SUBGROUP_SERIES_SQL = with_index() + """
SELECT c.upload_id, t.group_label, c.series, c.period, c.sales_index, c.benchmark_index,
       c.year, c.month
FROM cmp c JOIN commodity_tree t ON c.series = t.subgroup_label"""


def subgroup_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r per subgroup, undefined when any value is missing."""
    tree = read_landed(spark, root).commodity_tree
    return compare.subgroup_correlation(_cmp(spark, root), tree)


SUBGROUP_CORRELATION_SQL = with_index() + """,
grid AS (
  SELECT u.upload_id, t.group_label, t.subgroup_label AS series
  FROM (SELECT DISTINCT upload_id FROM cmp) u CROSS JOIN commodity_tree t
),
stats AS (
  SELECT upload_id, series, count(*) AS n_rows,
         CASE WHEN count(*) >= 2
                   AND count(*) = count(sales_index) AND count(*) = count(benchmark_index)
                   AND min(sales_index) < max(sales_index)
                   AND min(benchmark_index) < max(benchmark_index)
              THEN corr(sales_index, benchmark_index) END AS r
  FROM cmp GROUP BY upload_id, series
)
SELECT g.upload_id, g.group_label, g.series, coalesce(s.n_rows, 0) AS n_rows, s.r
FROM grid g LEFT JOIN stats s ON g.upload_id = s.upload_id AND g.series = s.series"""


def current_index_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's comparison rows from its latest upload that has any."""
    return compare.current_index_comparison(_cmp(spark, root), read_landed(spark, root).files)


CURRENT_INDEX_COMPARISON_SQL = with_index() + """,
latest AS (
  SELECT f.panel_code, f.upload_id
  FROM workbook_files f WHERE f.upload_id IN (SELECT upload_id FROM cmp)
  QUALIFY row_number() OVER (PARTITION BY f.panel_code
                             ORDER BY f.uploaded_at DESC, f.upload_id DESC) = 1
)
SELECT l.panel_code, c.upload_id, c.series, c.period, c.sales_index, c.benchmark_index,
       c.year, c.month
FROM cmp c JOIN latest l ON c.upload_id = l.upload_id"""


# --- sheet diagnostics ------------------------------------------------------

def unparsed_period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Month-column headers that do not parse as months."""
    return diagnostics.unparsed_period_labels(_cells(spark, root))


UNPARSED_PERIOD_LABELS_SQL = f"""
WITH {WIDE_CELLS_CTES},
cols AS (SELECT DISTINCT upload_id, role, col_pos, header FROM wide_cells)
SELECT upload_id, role, header, count(*) AS n_columns
FROM cols WHERE {period_of('header')} IS NULL
GROUP BY upload_id, role, header"""


def duplicate_series_labels(spark: SparkSession, root: str) -> DataFrame:
    """Series labels repeated on several data rows of a sheet."""
    return diagnostics.duplicate_series_labels(_cells(spark, root))


DUPLICATE_SERIES_LABELS_SQL = f"""
WITH {WIDE_CELLS_CTES}
SELECT upload_id, role, label, count(DISTINCT row_pos) AS n_rows
FROM wide_cells WHERE label IS NOT NULL
GROUP BY upload_id, role, label HAVING count(DISTINCT row_pos) >= 2"""


def index_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark labels removed for gaps, with row and blank-cell counts."""
    return diagnostics.index_gap_report(_cells(spark, root))


INDEX_GAP_REPORT_SQL = with_index() + """
SELECT upload_id, label, n_rows, CAST(blank_cells AS BIGINT) AS blank_cells FROM bench_gaps"""
