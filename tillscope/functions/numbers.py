"""Numeric expressions: rounding, growth rates and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


# A whole cell text that is a number; casts alone also take suffixes such as 12d.
_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def finite_number(text: Column) -> Column:
    """A text as a double; null unless it is a finite decimal number."""
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def round_tenths(x: Column) -> Column:
    """Round a double to one decimal: scale by 10, round half to even, scale back.

    ``round`` rounds half up on the decimal expansion and ``bround`` works on a
    decimal conversion; ``rint`` rounds the scaled double itself, half to even.
    """
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def _as_double(x: Column) -> Column:
    return x.cast("double")


def kpi_growth_pct(total: Column, previous: Column) -> Column:
    """Headline growth: percent change against a positive base, else 0."""
    change = _as_double(total - previous) / _as_double(previous) * F.lit(100.0)
    return F.when(previous > 0, change).otherwise(F.lit(0.0))


def group_growth_pct(
    total: Column, has_total: Column, previous: Column, has_previous: Column
) -> Column:
    """Per-group growth: undefined (null) when either month is absent or the
    base is zero; a negative base is used as is."""
    change = _as_double(total - previous) / _as_double(previous) * F.lit(100.0)
    return F.when(has_total & has_previous & (previous != 0), change)


def pearson_r(y: Column, x: Column) -> Column:
    """Aggregate Pearson correlation over the pairs where both are non-null.

    Built from the regression moments, so a constant series or fewer than two
    pairs gives null instead of a division error.
    """
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    defined = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(defined, sxy / F.sqrt(sxx * syy))
