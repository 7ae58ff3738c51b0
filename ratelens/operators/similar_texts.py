"""Most similar entries of a catalogue by weighted terms (cosine of tf-idf vectors), exact over all entries.

Frequent terms join nearly every pair of entries, so pairs are not made by joining on terms. Entries are dealt into
blocks of bounded size; a task compares one block with another by matrix products and hands on only the best of each
entry. Work grows with the square of the catalogue, memory with the size of a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.relational import top_k_per_group, with_scalars
from ratelens.session import materialize

BLOCK_ENTRIES = 1_000
#: Terms multiplied at a time; bounds the two dense matrices whatever the vocabulary.
TERM_STEP = 2_000
DECIMALS = 6


def unit_weights(terms: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Tf-idf weights scaled to length one per entry: ``key, term, weight``.

    ``terms`` has one row per occurrence; ``entries`` has one row per entry, those without terms included. A term that every
    entry has weighs nothing and is left out.
    """
    counts = materialize(terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("_tf")), "term-counts")
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    total = entries.agg(F.count(F.lit(1)).alias("_entries"))
    weighed = with_scalars(counts.join(spread, "term"), total).where("_df < _entries").select(
        key, "term", (F.col("_tf") * F.log(F.col("_entries") / F.col("_df"))).alias("_w"))
    length = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return weighed.select(key, "term", (F.col("_w") / length).alias("weight"))


def _matrix(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int, low: int, high: int) -> np.ndarray:
    dense = np.zeros((n_rows, high - low))
    part = (terms >= low) & (terms < high)
    dense[rows[part], terms[part] - low] = weights[part]
    return dense


def _best_of_blocks(n: int):
    """Function of one pair of blocks: the ``n`` best entries of the right block for each of the left."""

    def best(pair: pd.DataFrame) -> pd.DataFrame:
        sides = pair["side"].to_numpy()
        left, right = pair[sides == 0], pair[sides == 1]
        ids, others = np.unique(left["entry"]), np.unique(right["entry"])
        shared = np.intersect1d(left["term"], right["term"])
        left, right = left[left["term"].isin(shared)], right[right["term"].isin(shared)]
        parts = [(np.searchsorted(of, side["entry"]), np.searchsorted(shared, side["term"]), side["weight"].to_numpy(), len(of))
                 for side, of in ((left, ids), (right, others))]
        scores = np.zeros((len(ids), len(others)))
        for low in range(0, len(shared), TERM_STEP):
            a, b = (_matrix(*part, low, min(low + TERM_STEP, len(shared))) for part in parts)
            scores += a @ b.T
        scores = np.round(scores, DECIMALS)
        scores[ids[:, None] == others] = 0.0
        # Others are in order of their ids, so a stable sort settles ties.
        order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        found = np.take_along_axis(scores, order, axis=1)
        row, place = np.nonzero(found > 0)
        return pd.DataFrame({"entry": ids[row], "neighbor_id": others[order[row, place]], "similarity": found[row, place]})

    return best


def nearest_entries(weights: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` most similar other entries of each entry: ``key, rank, neighbor_id, similarity`` (above 0).

    ``weights`` has ``key, term, weight`` as from ``unit_weights``; keys are whole numbers. Terms are compared by a
    64-bit hash.
    """
    stored = materialize(weights.select(F.col(key).alias("entry"), F.xxhash64("term").alias("term"), "weight"), "term-weights")
    n_blocks = -(-stored.select("entry").distinct().count() // BLOCK_ENTRIES) or 1
    block = F.pmod(F.xxhash64("entry"), F.lit(n_blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    left = stored.select("*", F.lit(0).alias("side"), block.alias("a"), every.alias("b"))
    right = stored.select("*", F.lit(1).alias("side"), every.alias("a"), block.alias("b"))
    best = left.unionByName(right).groupBy("a", "b").applyInPandas(
        _best_of_blocks(n), "entry bigint, neighbor_id bigint, similarity double")
    ranked = top_k_per_group(best, ["entry"], [F.col("similarity").desc(), F.col("neighbor_id")], n)
    return ranked.select(F.col("entry").alias(key), F.col("rank").cast("int").alias("rank"), "neighbor_id", "similarity")
