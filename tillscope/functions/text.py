"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE_CLASS = (
    "[\\x{09}-\\x{0D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_space(col: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes blanks)."""
    pattern = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
    return F.regexp_replace(col, pattern, "")


def normalized_name(col: Column) -> Column:
    """Header name as compared: stripped of white space and lower-cased."""
    return F.lower(strip_space(col))
