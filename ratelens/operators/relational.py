"""Counting, ranking and set operators over arbitrary DataFrames.

All of them are declarative: hash aggregates with partial (map-side) aggregation,
``row_number`` windows that Spark turns into a per-partition ``WindowGroupLimit``
before the shuffle, and a sort-based global numbering that never funnels rows into
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.session import materialize

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(col: ColumnLike) -> Column:
    """A value is present when it is neither null nor the empty string (blanks are values)."""
    c = _col(col)
    return c.isNotNull() & (c != F.lit(""))


def value_counts(df: DataFrame, keys: Sequence[ColumnLike], count_col: str = "n") -> DataFrame:
    """Rows per distinct key combination."""
    return df.groupBy(*[_col(k) for k in keys]).agg(F.count(F.lit(1)).alias(count_col))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[ColumnLike],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Best ``k`` rows per group by ``order`` (which must be total), ranked 1..k.

    Spark plans the ``row_number() <= k`` filter as a partial ``WindowGroupLimit`` on
    each map partition, so a hot group is cut to ``k`` rows before it is shuffled.
    """
    w = Window.partitionBy(*[_col(g) for g in group]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global best ``k`` rows ranked 1..k: a ``TakeOrderedAndProject`` then a k-row window."""
    cut = df.orderBy(*order).limit(k)
    return cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def sequential_ids(df: DataFrame, order: Sequence[Column], id_col: str = "id",
                   base: int = 0) -> DataFrame:
    """Consecutive ids ``base, base+1, ...`` following a total ``order``, with no gaps.

    The rows are range-sorted across partitions and numbered within each partition;
    the sorted, numbered rows are written once so that the per-partition counts
    and the numbering see the same partitioning. Offsets come from a table with one
    row per partition, so no step gathers data into a single task.
    """
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = materialize(numbered, "sequential-ids")
    pid = F.shiftrightunsigned(F.col("_mid"), 33)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = numbered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One row per partition of ``numbered``: bounded by the partition count, not the data.
    joined = numbered.join(F.broadcast(offsets), pid == F.col("_pid"))
    return joined.withColumn(id_col, (F.col("_off") + pos + F.lit(base)).cast("bigint")).drop(
        "_mid", "_pid", "_off"
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in a total ``order``, computed without one-task windows."""
    return sequential_ids(df, order, rank_col, base=1)


def common_values(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Distinct present values of ``col`` found in both frames (exact comparison)."""
    a = left.where(present(col)).select(col)
    b = right.where(present(col)).select(col)
    return a.intersect(b)


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    Each column becomes a scalar subquery: Spark computes the aggregate once and uses
    its value as a constant in ``df``'s plan, so ``df`` is neither joined nor shuffled.
    """
    return df.select("*", *[scalars.select(c).scalar().alias(c) for c in scalars.columns])


DIMENSION_BROADCAST_ROWS = 200_000


def fits_broadcast(dim: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows (counted once, on the dimension only)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a lookup table, broadcasting the lookup only when it is small.

    The lookup's row count is checked first; beyond ``max_rows`` the join is left to
    the planner (a shuffled sort-merge join, with AQE's skew handling).
    """
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti") and fits_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
