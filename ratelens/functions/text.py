"""Text parsing expressions: strict numbers, sentinel values, tag lists, word counts.

Numbers are recognised with an explicit pattern before casting, so the result does not
depend on the engine's lenient cast rules (locale, 'NaN', 'Infinity', '1e3' and so on).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_if_sentinel(col: str | Column, sentinels: Sequence[str] = (UNKNOWN,)) -> Column:
    """The value, or null when it equals one of ``sentinels`` exactly (case-sensitive)."""
    c = _c(col)
    return F.when(~c.isin(*sentinels), c)


def parse_decimal(col: str | Column) -> Column:
    """A plain decimal number (optional sign, blanks around) as double, else null."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def parse_integer(col: str | Column, to: str = "int") -> Column:
    """A plain base-10 integer (optional sign, blanks around) as ``to``, else null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast(to))


def split_tags(col: str | Column, sep: str = ",", drop: Sequence[str] = ()) -> Column:
    """Split a separated list, trim each piece, drop empty pieces and ``drop`` values.

    Order is kept. Separators with uneven blanks (``a,b``, ``a , b``) give the same tags.
    """
    pieces = F.transform(F.split(_c(col), sep), lambda x: F.trim(x))
    return F.filter(pieces, lambda x: (x != F.lit("")) & ~x.isin(*drop) if drop else x != F.lit(""))


def word_count(col: str | Column) -> Column:
    """Number of maximal runs of non-whitespace characters; 0 for null."""
    return F.coalesce(F.regexp_count(_c(col), F.lit(r"\S+")), F.lit(0)).cast("bigint")
