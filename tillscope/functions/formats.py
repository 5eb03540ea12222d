"""Display formatting for report texts.

Java's ``DecimalFormat`` behind ``format_number`` rounds half to even on the
exact value, like Python's format mini-language; ``format_string`` would round
half up.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(x: Column, places: int) -> Column:
    """``x`` with exactly ``places`` decimals and no thousands separators."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern))


def rupiah(amount: Column) -> Column:
    """``Rp 1,234,567``: whole rupiah, comma thousands separators, sign kept."""
    return F.concat(F.lit("Rp "), F.format_number(amount, 0))
