"""SQL building blocks shared by the reference SQL texts of the jobs.

The texts are written for DuckDB over views named like the landed tables
(``workbook_files``, ``scan_lines``, ``workbook_rows``, ``commodity_tree``).
"""

from __future__ import annotations

from tillscope import labels
from tillscope.functions.periods import CENTURY_PIVOT, MONTH_ABBREVIATIONS


def quoted(values) -> str:
    """A SQL list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def period_of(x: str) -> str:
    """SQL for the first day of the month a header label names, or NULL."""
    months = quoted(MONTH_ABBREVIATIONS)
    pattern = "(?i)(" + "|".join(MONTH_ABBREVIATIONS) + ")-[0-9]{2}"
    yy = f"TRY_CAST(right({x}, 2) AS INTEGER)"
    return f"""(CASE
  WHEN regexp_full_match({x}, '{pattern}')
  THEN make_date({yy} + CASE WHEN {yy} >= {CENTURY_PIVOT} THEN 1900 ELSE 2000 END,
                 list_position([{months}], lower(left({x}, 3))), 1)
  WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  THEN CAST(date_trunc('month', try_strptime({x}, '%Y-%m-%d')) AS DATE)
END)"""


def tenths(x: str) -> str:
    """SQL rounding to one decimal, half to even on the scaled double."""
    return f"(round_even(({x}) * 10.0, 0) / 10.0)"


WIDE_CELLS_CTES = f"""
wb_sheets AS (
  SELECT upload_id, sheet_pos, min(sheet_name) AS sheet_name
  FROM workbook_rows GROUP BY upload_id, sheet_pos
),
wb_roles AS (
  SELECT upload_id, 'turnover' AS role, min(sheet_pos) AS sheet_pos
  FROM wb_sheets WHERE lower(sheet_name) = '{labels.TURNOVER_SHEET}' GROUP BY upload_id
  UNION ALL
  SELECT upload_id, 'benchmark' AS role, min(sheet_pos) AS sheet_pos
  FROM wb_sheets WHERE lower(sheet_name) = '{labels.BENCHMARK_SHEET}' GROUP BY upload_id
),
wb_rows AS (
  SELECT w.upload_id, r.role, w.row_pos, w.cells,
         CASE r.role WHEN 'turnover' THEN {labels.TURNOVER_HEADER_ROW}
                     ELSE {labels.BENCHMARK_HEADER_ROW} END AS header_row,
         CASE r.role WHEN 'turnover' THEN '{labels.TURNOVER_LABEL_HEADER}'
                     ELSE '{labels.BENCHMARK_LABEL_HEADER}' END AS label_header
  FROM workbook_rows w
  JOIN wb_roles r ON w.upload_id = r.upload_id AND w.sheet_pos = r.sheet_pos
  WHERE w.upload_id IN (SELECT upload_id FROM workbook_files)
),
wb_header AS (
  SELECT upload_id, role, cells,
         list_position(list_transform(cells, lambda c: c.value), label_header) - 1 AS label_pos
  FROM wb_rows WHERE row_pos = header_row
),
wb_columns AS (
  SELECT upload_id, role, label_pos, i - 1 AS col_pos, cells[i].value AS header
  FROM (SELECT upload_id, role, label_pos, cells, unnest(range(1, len(cells) + 1)) AS i
        FROM wb_header WHERE label_pos IS NOT NULL)
  WHERE cells[i].value IS NOT NULL AND i - 1 <> label_pos
),
wide_cells AS (
  SELECT d.upload_id, d.role, d.row_pos, CAST(c.col_pos AS INTEGER) AS col_pos,
         d.cells[c.label_pos + 1].value AS label, c.header,
         TRY_CAST(d.cells[c.col_pos + 1].value AS DOUBLE) AS value,
         d.cells[c.col_pos + 1].value IS NULL AS blank
  FROM wb_rows d
  JOIN wb_columns c ON d.upload_id = c.upload_id AND d.role = c.role
  WHERE d.row_pos > d.header_row
)"""

INDEX_CTES = f"""{WIDE_CELLS_CTES},
turnover_long AS (
  SELECT upload_id, row_pos, col_pos, label AS series, header AS period_label, value AS turnover,
         {period_of('header')} AS period
  FROM wide_cells WHERE role = 'turnover' AND label IS NOT NULL
),
base AS (
  SELECT upload_id, series,
         CAST(sum(CAST(turnover AS DECIMAL(38,10))) AS DOUBLE) / count(turnover) AS base_mean
  FROM turnover_long WHERE year(period) = {{base_year}} GROUP BY upload_id, series
),
sales_index AS (
  SELECT t.upload_id, t.row_pos, t.col_pos, t.series, t.period, t.turnover, b.base_mean,
         CASE WHEN b.base_mean <> 0 THEN {tenths('t.turnover / b.base_mean * 100.0')} END
           AS sales_index
  FROM turnover_long t LEFT JOIN base b ON t.upload_id = b.upload_id AND t.series = b.series
),
bench_rows AS (
  SELECT upload_id, row_pos, label, sum(CAST(blank AS BIGINT)) AS blank_cells
  FROM wide_cells WHERE role = 'benchmark' GROUP BY upload_id, row_pos, label
),
bench_gaps AS (
  SELECT upload_id, label, count(*) AS n_rows, sum(blank_cells) AS blank_cells
  FROM bench_rows GROUP BY upload_id, label
  HAVING bool_or(label IS NULL) OR sum(blank_cells) > 0
),
bench_kept AS (
  SELECT r.upload_id, r.row_pos, r.label AS series FROM bench_rows r
  WHERE NOT EXISTS (SELECT 1 FROM bench_gaps g
                    WHERE g.upload_id = r.upload_id AND g.label IS NOT DISTINCT FROM r.label)
),
bench_long AS (
  SELECT c.upload_id, c.row_pos, c.col_pos, c.label AS series, {period_of('c.header')} AS period,
         {tenths('c.value')} AS benchmark_index
  FROM wide_cells c
  JOIN bench_kept k ON c.upload_id = k.upload_id AND c.row_pos = k.row_pos
  WHERE c.role = 'benchmark'
),
cmp AS (
  SELECT s.upload_id, s.series, s.period, s.sales_index, b.benchmark_index,
         CAST(year(s.period) AS INTEGER) AS year, CAST(month(s.period) AS INTEGER) AS month
  FROM sales_index s
  JOIN bench_long b ON s.upload_id = b.upload_id AND s.series = b.series AND s.period = b.period
)"""


def with_index(base_year: int = labels.DEFAULT_BASE_YEAR) -> str:
    """The CTE chain up to ``cmp``, the index comparison, for one base year."""
    return "WITH " + INDEX_CTES.replace("{base_year}", str(int(base_year)))
