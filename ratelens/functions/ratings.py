"""Rating validity, current-rating selection and the seeded train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.hashing import seeded_bucket

TRAIN_SEED = 2000
TRAIN_SHARE = 8000  # of 10000 hash buckets


def valid_rating(col: str | Column = "rating", low: float = 1.0, high: float = 10.0) -> Column:
    """True when the rating is present, a number, and within [low, high]."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (c >= low) & (c <= high)


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value_cols: list[str],
) -> DataFrame:
    """One row per key: the row greatest in ``order`` (lexicographic, nulls lowest).

    Implemented as ``max(struct(order..., values...))`` so that the work is a hash
    aggregate with a map-side partial step: a hot key is reduced on every partition
    before the shuffle instead of being sorted in one task.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order + value_cols])).alias("_best")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in dict.fromkeys(order + value_cols)]
    )


def clean_ratings(ratings: DataFrame, user: str = "user_id", item: str = "anime_id") -> DataFrame:
    """Valid ratings, one current row per (user, item).

    Current = latest ``rated_at``, then latest ``loaded_at``, then highest rating, so the
    result is independent of row order and re-delivered copies change nothing.
    Columns: user, item, rating (double), rated_at, loaded_at.
    """
    valid = ratings.where(valid_rating("rating")).select(
        user, item, F.col("rating").cast("double").alias("rating"), "rated_at", "loaded_at"
    )
    best = valid.groupBy(user, item).agg(
        F.max(F.struct("rated_at", "loaded_at", "rating")).alias("_best")
    )
    return best.select(
        user,
        item,
        F.col("_best.rating").alias("rating"),
        F.col("_best.rated_at").alias("rated_at"),
        F.col("_best.loaded_at").alias("loaded_at"),
    )


def split_column(seed: int = TRAIN_SEED, user: str = "user_id", item: str = "anime_id",
                 train_share: int = TRAIN_SHARE) -> Column:
    """'train' or 'test' from the seeded hash of (user, item)."""
    return F.when(seeded_bucket(seed, user, item) < train_share, F.lit("train")).otherwise(
        F.lit("test")
    )


def train_test(df: DataFrame, seed: int = TRAIN_SEED, user: str = "user_id",
               item: str = "anime_id", train_share: int = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test sides by seeded key hash (about train_share/10000 train)."""
    b = seeded_bucket(seed, user, item)
    return df.where(b < train_share), df.where(b >= train_share)
