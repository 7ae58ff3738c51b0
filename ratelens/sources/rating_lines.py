"""Parse raw ``user::movie::rating::epoch_seconds`` lines into typed ratings.

A line is valid when it splits on ``::`` into exactly four fields, each a non-empty run
of ASCII digits after trimming blanks; the rating is 1..5 and every number fits a
signed 64-bit integer. Invalid lines are never an error: they are routed to a
quarantine frame with the reason, so valid plus quarantined lines equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.text import DIGITS_PATTERN

SEPARATOR = "::"
MIN_RATING, MAX_RATING = 1, 5
# Largest |seconds| a microsecond timestamp can hold.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _fields(value: Column) -> Column:
    return F.transform(F.split(value, SEPARATOR), lambda x: F.trim(x))


def with_parse(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add parsed fields and a ``reason`` column (null for valid lines)."""
    f = _fields(F.col(value_col))
    n = F.size(f)
    digits = F.forall(f, lambda x: x.rlike(DIGITS_PATTERN))
    nums = [F.try_element_at(f, F.lit(i + 1)).try_cast("bigint") for i in range(4)]
    in_long = F.forall(F.transform(f, lambda x: x.try_cast("bigint").isNotNull()), lambda b: b)
    reason = (
        F.when(F.trim(F.col(value_col)) == F.lit(""), F.lit("empty line"))
        .when(n != 4, F.lit("expected 4 fields"))
        .when(~digits, F.lit("field is not a run of digits"))
        .when(~in_long, F.lit("number out of 64-bit range"))
        .when((nums[2] < MIN_RATING) | (nums[2] > MAX_RATING), F.lit("rating out of range"))
    )
    seconds = nums[3]
    return lines.withColumns({
        "reason": reason,
        "_user": nums[0],
        "_movie": nums[1],
        "_rating": nums[2].cast("double"),
        "_rated_at": F.when(F.abs(seconds) <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds)),
    })


def parse_rating_lines(lines: DataFrame, keep_seconds: bool = False) -> tuple[DataFrame, DataFrame]:
    """(parsed ratings, quarantined lines) from ``file_name, line_no, value`` rows.

    ``keep_seconds`` adds the raw ``epoch_seconds`` (it orders correctly even where a
    value is beyond the range of a timestamp).
    """
    p = with_parse(lines)
    extra = [F.try_element_at(_fields(F.col("value")), F.lit(4)).cast("bigint").alias("epoch_seconds")] \
        if keep_seconds else []
    good = p.where(F.col("reason").isNull()).select(
        "file_name", "line_no",
        F.col("_user").alias("user_id"), F.col("_movie").alias("movie_id"),
        F.col("_rating").alias("rating"), F.col("_rated_at").alias("rated_at"), *extra,
    )
    bad = p.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")
    return good, bad
