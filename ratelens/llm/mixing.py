"""Mix sources by temperature: flatten their token shares, then repeat documents to match.

A source with share p gets the weight p^a, normalised. The exponent a is found by bisection: the
smallest one (the most even mix) whose repetition stays within a limit, or the one whose weights have
a wanted entropy. The weights are met by passes over each source. The documents of a source fall into
blocks; every pass takes the blocks in a new order, and the last pass stops when the source's budget of
tokens is used up. By default the budget is the smallest that uses every document at least once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.session import materialize

BLOCKS = 256
#: How often a document may appear, relative to those of the least repeated source.
MAX_REPEATS = 1.5


def n_tokens(text: Column) -> Column:
    """Words of a text; at least one, so that every document has a cost."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")), F.lit(1)).cast("bigint")


def bisect(reached: Callable[[float], bool], steps: int = 40) -> float:
    """The smallest exponent in [0, 1] for which ``reached`` holds, given that it holds from there on."""
    low, high = 0.0, 1.0
    if reached(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return high


def mixing_exponent(shares: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> float:
    """Exponent for ``shares`` (one row per source with its ``share``): by ``entropy`` in nats, else by ``max_repeats``."""
    if entropy is not None:
        def low_enough(a: float) -> bool:
            power = F.pow("share", F.lit(a))
            z, s = shares.agg(F.sum(power), F.sum(power * a * F.log("share"))).first()
            return z is None or math.log(z) - s / z <= entropy
        return bisect(low_enough, 20)
    least, most = shares.agg(F.min("share"), F.max("share")).first()
    if least is None or max_repeats is None:
        return 0.0
    return bisect(lambda a: (most / least) ** (1 - a) <= max_repeats)


def mixing_plan(tokens: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                budget: int | None = None, seed: int = 1) -> DataFrame:
    """Which blocks each pass takes, from one row per (``source``, ``block``) with its ``tokens``."""
    sources = tokens.groupBy("source").agg(F.sum("tokens").alias("all"))
    total = F.sum("all").over(Window.partitionBy())
    shares = materialize(sources.withColumn("share", F.col("all") / total), "source-shares")
    exponent = mixing_exponent(shares, max_repeats, entropy)
    power = F.pow("share", F.lit(exponent))
    whole = Window.partitionBy()
    weights = shares.withColumn("weight", power / F.sum(power).over(whole))
    spend = F.lit(float(budget)) if budget else F.max(F.col("all") / F.col("weight")).over(whole)
    quotas = weights.withColumn("quota", F.round(spend * F.col("weight")))
    passes = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("quota") / F.col("all")) - 1, F.lit(0)).cast("int")))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "source", "pass", "block"), "block")
    taken = tokens.join(quotas, "source").select("*", passes.alias("pass")).withColumns({
        "before": F.col("pass") * F.col("all") + F.sum("tokens").over(order) - F.col("tokens"),
    })
    return taken.where(F.col("before") < F.col("quota")).select(
        "source", "block", "pass", "weight",
        (F.col("before") / F.col("quota")).alias("from"), (F.col("tokens") / F.col("quota")).alias("width"))


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", seed: int = 1, **targets) -> DataFrame:
    """The rows of ``docs`` wrapped as ``doc``, as often as the mix takes them, with ``pass`` and ``position``.

    Read in order of ``position`` (0 to 1), all sources advance together at their target weights.
    ``targets`` are those of ``mixing_plan``. A null source is a source of its own; null and empty texts
    cost one token. Repeated rows are separate documents. An empty table gives an empty mix.
    """
    place = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(place.alias("doc"), F.struct(F.col(source_col).alias("name")).alias("source"),
                       F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns]).alias("draw"))
    rows = rows.withColumn("block", F.pmod("draw", F.lit(BLOCKS)).cast("int"))
    tokens = rows.groupBy("source", "block").agg(F.sum(n_tokens(F.col("doc")[text_col])).alias("tokens"))
    plan = materialize(mixing_plan(materialize(tokens, "block-tokens"), seed=seed, **targets), "mixing-plan")
    within = F.pmod(F.xxhash64("draw", "pass"), F.lit(1 << 20)) / float(1 << 20)
    return rows.join(plan, ["source", "block"]).select(
        "doc", "pass", "weight", (F.col("from") + F.col("width") * within).alias("position"))


def mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, written out in its order."""
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("doc.*")
