"""Exact top-k search by inner product over integer vectors.

Vectors are packed into blocks in vertical layout (one row per dimension). Every query block meets
every candidate block once. Within a pair of blocks, scores add up a few dimensions at a time; after
each step, candidates whose score can no longer reach the k best, even with all the mass that is left
(Cauchy-Schwarz over the remaining dimensions), are removed and the rest is compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.operators.relational import top_k_per_group
from ratelens.session import materialize

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 512
DIMENSIONS_PER_STEP = 16
BLOCK = "dims int, ids binary, cells binary"


def _pack(rows_per_block: int, scale: float):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def block(dims: int) -> pa.RecordBatch:
            ids, vectors = waiting.pop(dims)
            cells = np.floor(np.array(vectors, np.float64).reshape(len(ids), dims) * scale).astype("<i8").T
            return pa.RecordBatch.from_arrays([
                pa.array([dims], pa.int32()), pa.array([np.array(ids, "<i8").tobytes()], pa.binary()),
                pa.array([np.ascontiguousarray(cells).tobytes()], pa.binary())], ["dims", "ids", "cells"])

        for batch in batches:
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, vectors = waiting.setdefault(len(vector), ([], []))
                ids.append(i)
                vectors.append(vector)
                if len(ids) == rows_per_block:
                    yield block(len(vector))
        for dims in list(waiting):
            yield block(dims)

    return pack


def best_matches(query: np.ndarray, cells: np.ndarray, rest: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``cells`` that may be among the ``k`` best for ``query``, and their exact scores.

    ``rest[s]`` is the norm of each column from step ``s`` on; ``skip`` marks columns left out.
    """
    alive = np.flatnonzero(~skip)
    score = np.zeros(len(alive), np.int64)
    whole = len(alive) == cells.shape[1]
    for step, at in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
        part = cells[at:at + DIMENSIONS_PER_STEP]
        score = score + query[at:at + DIMENSIONS_PER_STEP] @ (part if whole else part[:, alive])
        if len(alive) > k:
            left = np.sqrt(np.sum(query[at + DIMENSIONS_PER_STEP:].astype(float) ** 2))
            slack = left * rest[step + 1][alive] * (1 + 1e-9) + 1e-6
            floor = np.partition(score - slack, len(alive) - k)[len(alive) - k]
            keep = score + slack >= floor
            if not keep.all():
                alive, score, whole = alive[keep], score[keep], False
    return alive, score


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["q_dims"] != row["dims"]:
                    continue
                dims = row["dims"]
                ids, asked = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["q_ids"], "<i8")
                cells = np.frombuffer(row["cells"], "<i8").reshape(dims, len(ids))
                queries = np.frombuffer(row["q_cells"], "<i8").reshape(dims, len(asked))
                squares = cells.astype(float) ** 2
                rest = [np.sqrt(squares[at:].sum(axis=0)) for at in range(0, dims + DIMENSIONS_PER_STEP, DIMENSIONS_PER_STEP)]
                found = []
                for q, query in zip(asked, np.ascontiguousarray(queries.T)):
                    at, score = best_matches(query, cells, rest, k, ids == q)
                    best = np.lexsort((ids[at], -score))[:k]
                    found.append((np.full(len(best), q), ids[at][best], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return search


def usable(vector: Column) -> Column:
    """Neither null nor holding null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best other rows for every row of ``vectors`` where ``is_query`` holds.

    Components become ``floor(scale * x)`` and scores are exact 64-bit integer inner products; equal
    scores go to the smaller id. Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part; vectors of different lengths do not meet. A query never meets rows
    with its own id. A query with fewer than ``k`` others gets them all.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    picked = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    asked = rows.where(is_query).select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    candidates = materialize(picked.mapInArrow(_pack(CANDIDATES_PER_BLOCK, scale), BLOCK), "vector-blocks")
    queries = materialize(asked.distinct().mapInArrow(_pack(QUERIES_PER_BLOCK, scale), BLOCK), "query-blocks")
    pairs = candidates.crossJoin(queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns]))
    found = pairs.mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
