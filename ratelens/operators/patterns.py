"""Frequent itemsets and single-consequent association rules with ``pyspark.ml`` FP-Growth.

FP-Growth keeps itemsets contained in at least ``ceil(minSupport · N)`` baskets, with the
product taken in floating point. The threshold is fixed here in exact integer arithmetic
and handed to FP-Growth as a support half a basket below it, so a support such as 0.1
never turns into one basket more than intended through rounding.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.relational import join_dimension, with_scalars


def min_count(n_baskets: int, support: float) -> int:
    """Exact ``ceil(support · n_baskets)`` for a decimal ``support``."""
    return math.ceil(Fraction(str(support)) * n_baskets)


def fit_fpgrowth(baskets: DataFrame, items: str, support: float, confidence: float,
                 n_baskets: int | None = None) -> FPGrowthModel:
    """Fit FP-Growth on distinct-item baskets (repeated items must already be removed)."""
    n = baskets.count() if n_baskets is None else n_baskets
    t = max(min_count(n, support), 1)
    fp = FPGrowth(itemsCol=items, minSupport=(t - 0.5) / max(n, 1), minConfidence=confidence)
    return fp.fit(baskets.select(items))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """Itemsets with sorted items and their basket count."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """Rules X → y: sorted antecedent, the single consequent, confidence."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        F.col("confidence").cast("double"),
    )


def rule_interest(rules: DataFrame, itemsets: DataFrame, n_baskets: DataFrame) -> DataFrame:
    """Rules with consequent frequency and interest = confidence − freq(y)/N (and |·|).

    ``n_baskets`` is a one-row frame with column ``n``.
    """
    singles = itemsets.where(F.size("items") == 1).select(
        F.element_at("items", 1).alias("consequent"), F.col("freq").alias("consequent_freq")
    )
    j = with_scalars(rules.join(singles, "consequent"), n_baskets)
    signed = F.col("confidence") - F.col("consequent_freq") / F.col("n")
    return j.select(
        "antecedent", "consequent", "confidence", "consequent_freq",
        F.abs(signed).alias("interest"), signed.alias("signed_interest"),
    )


def apply_rules(baskets: DataFrame, keys: list[str], items: str, rules: DataFrame) -> DataFrame:
    """Consequents that rules suggest for each basket: ``keys``, ``consequent``, highest ``confidence``, ``n_rules``.

    A rule applies to a basket with all items of its antecedent but not its consequent. Baskets meet an antecedent
    through its first item, so no basket is compared with rules that can't apply, and rules are merged by antecedent.
    """
    then = F.collect_list(F.struct("consequent", "confidence")).alias("_then")
    by_antecedent = rules.groupBy("antecedent").agg(then).withColumn("_item", F.element_at("antecedent", 1))
    met = join_dimension(baskets.select(*keys, items, F.explode(items).alias("_item")), by_antecedent, "_item")
    applies = met.where(F.size(F.array_except("antecedent", items)) == 0).select(*keys, items, F.inline("_then"))
    return applies.where(~F.array_contains(items, F.col("consequent"))).groupBy(*keys, "consequent").agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("n_rules"))
