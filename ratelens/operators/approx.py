"""Approximate aggregates with bounded error and mergeable partial states.

Distinct counts use DataSketches HLL sketches (exact while a group is small, about
1 % relative error at ``lg_config_k = 14`` beyond), quantiles use Spark's
Greenwald–Khanna summaries with rank error at most 1/accuracy. Both merge per-partition
partial states, so a hot key is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
DEFAULT_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str,
                    lg_config_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct values of ``col`` per key (double)."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double").alias(out)
    )


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per probability with a value of ``col`` at that rank (± N/accuracy)."""
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("_q").alias("value"))
    return q.select(F.inline(pairs)).select(
        F.col("probability").cast("double"), F.col("value").cast("double")
    )


def approx_group_median(df: DataFrame, key: str, col: str,
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per key: approximate median of ``col`` (a value of the group) and the exact count."""
    return df.groupBy(key).agg(
        F.percentile_approx(col, 0.5, accuracy).cast("double").alias("approx_median"),
        F.count(F.lit(1)).alias("n_ratings"),
    )
