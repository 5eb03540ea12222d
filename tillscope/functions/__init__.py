"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from tillscope.functions.formats import fixed_decimals, rupiah
from tillscope.functions.numbers import (
    group_growth_pct,
    kpi_growth_pct,
    pearson_r,
    round_tenths,
)
from tillscope.functions.periods import month_label_period
from tillscope.functions.text import strip_space

__all__ = [
    "fixed_decimals",
    "group_growth_pct",
    "kpi_growth_pct",
    "month_label_period",
    "pearson_r",
    "round_tenths",
    "rupiah",
    "strip_space",
]
