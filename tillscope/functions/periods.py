"""Month-label parsing for the wide sheets' column headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

# Two-digit years from this value up are 19xx, below it 20xx.
CENTURY_PIVOT = 69

_MONTH_YEAR = "^(?i)(" + "|".join(MONTH_ABBREVIATIONS) + ")-([0-9]{2})\\z"
_ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def month_label_period(label: Column) -> Column:
    """First day of the month a header names, or null.

    Accepts ``Jan-22`` style labels (English abbreviation in any case, hyphen,
    two-digit year) and ISO ``YYYY-MM-DD`` text, which is how date-typed header
    cells are delivered.  Anything else, local month names included, is null.
    """
    abbr = F.lower(F.regexp_extract(label, _MONTH_YEAR, 1))
    yy = F.regexp_extract(label, _MONTH_YEAR, 2)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), abbr)
    yy_int = yy.try_cast("int")
    year = F.when(yy_int >= CENTURY_PIVOT, yy_int + 1900).otherwise(yy_int + 2000)
    from_abbr = F.make_date(year, month_no.cast("int"), F.lit(1))
    iso = F.trunc(F.try_to_date(label, "yyyy-MM-dd"), "month")
    return (
        F.when(label.rlike(_MONTH_YEAR), from_abbr)
        .when(label.rlike(_ISO_DATE), iso)
    )
