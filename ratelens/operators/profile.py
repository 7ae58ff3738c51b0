"""Data profiling: column statistics, missing values, repeated keys, matrix shape.

Each profile is a single aggregation (plus an unpivot of its one result row), so the
table is scanned once and every statistic is merged from per-partition partials.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, _FLOATING)


def missing(df: DataFrame, col: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, col) else c.isNull()


def _unpivot_row(agg_row: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn one wide row with ``<col>__<field>`` columns into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in cols
    ]
    return agg_row.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per numeric column, nulls and NaN ignored.

    Unlike ``DataFrame.describe`` the values stay numeric (doubles, count as bigint).
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        if _is_floating(df, c):
            v = F.when(~F.isnan(F.col(c)), v)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    return _unpivot_row(df.agg(*aggs), cols, ["count", "mean", "stddev", "min", "max"])


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with a missing value (null, or NaN in floating columns) per column."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.when(missing(df, c), F.lit(1))).alias(f"{c}__n_missing") for c in cols]
    return _unpivot_row(df.agg(*aggs), cols, ["n_missing"])


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Key combinations that occur on more than one row, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def sparsity(n: Column, users: Column, items: Column) -> Column:
    """Percent of the users × items matrix without a rating; null when the matrix is empty."""
    return F.lit(100.0) * (
        F.lit(1.0) - F.try_divide(n.cast("double"), users.cast("double") * items.cast("double"))
    )


def matrix_sparsity(df: DataFrame, user: str, item: str) -> DataFrame:
    """One row: rows, distinct users, distinct items and sparsity of the rating matrix."""
    shape = df.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct(user).alias("n_users"),
        F.count_distinct(item).alias("n_items"),
    )
    return shape.withColumn(
        "sparsity", sparsity(F.col("n_ratings"), F.col("n_users"), F.col("n_items"))
    )


def matrix_shape_by(df: DataFrame, user: str, item: str, subset_col: str,
                    total_label: str = "all") -> DataFrame:
    """Distinct users, items and rows for every subset and for all rows together."""
    shape = df.rollup(subset_col).agg(
        F.count_distinct(user).alias("n_users"),
        F.count_distinct(item).alias("n_items"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.grouping(subset_col).alias("_total"),
    )
    return shape.select(
        F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col(subset_col)).alias("subset"),
        "n_users", "n_items", "n_ratings",
    )
