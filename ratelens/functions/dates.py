"""Free-form air-date text to a start date and its precision.

The start is the text before ' to ' (the whole text when there is none), trimmed. It is
recognised by shape, then built from its parts with a checked constructor, so that an
impossible day such as 30 February yields null rather than an error or a rollover.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"

_MON_D_Y = r"^([A-Z][a-z]{2}) ([0-9]{1,2}), ([0-9]{4})\z"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_DMY = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_MON_Y = r"^([A-Z][a-z]{2}) ([0-9]{4})\z"
_Y = r"^([0-9]{4})\z"


def _month_number(abbrev: Column) -> Column:
    pos = F.instr(F.lit(MONTHS), abbrev)
    return F.when(
        (pos > 0) & (F.length(abbrev) == 3) & ((pos - 1) % 4 == 0), ((pos - 1) / 4 + 1).cast("int")
    )


def _date(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def aired_start(col: str | Column) -> tuple[Column, Column]:
    """(start date, precision) where precision is 'day', 'month', 'year' or null."""
    c = F.col(col) if isinstance(col, str) else col
    start = F.trim(F.split(c, " to ", 2).getItem(0))

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(start, pattern, i)

    day = (
        F.when(start.rlike(_MON_D_Y), _date(g(_MON_D_Y, 3), _month_number(g(_MON_D_Y, 1)), g(_MON_D_Y, 2)))
        .when(start.rlike(_ISO), _date(g(_ISO, 1), g(_ISO, 2), g(_ISO, 3)))
        .when(start.rlike(_DMY), _date(g(_DMY, 3), g(_DMY, 2), g(_DMY, 1)))
    )
    month = F.when(start.rlike(_MON_Y), _date(g(_MON_Y, 2), _month_number(g(_MON_Y, 1)), F.lit(1)))
    year = F.when(start.rlike(_Y), _date(g(_Y, 1), F.lit(1), F.lit(1)))
    date = F.coalesce(day, month, year)
    precision = (
        F.when(day.isNotNull(), F.lit("day"))
        .when(month.isNotNull(), F.lit("month"))
        .when(year.isNotNull(), F.lit("year"))
    )
    return date, precision
