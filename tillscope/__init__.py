"""Retail point-of-sale analytics on Spark.

Monthly turnover workbooks from retail panels are landed as three tables
(upload registry, first-sheet fact rows, raw sheet rows).  This package turns
them into validated sales facts, headline KPIs with year-on-year and
month-on-month growth, rebased trends, and a fixed-base sales index that is
aligned and correlated with a benchmark index.

Every operator is a plain function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
