"""Seeded, partitioning-independent pseudo-random draws.

A draw for a row is the integer value of the first 8 hex digits of
``md5(seed || ':' || key1 || ':' || key2 ...)``. The value depends only on the seed and
the row's keys, so splits, samples and folds are reproducible whatever the partitioning,
and every engine with ``md5`` computes the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BUCKETS = 10000


def seeded_hash(seed: int | str, *keys: str | Column) -> Column:
    """Integer in [0, 16**8) from the md5 of ``seed:key1:key2...``."""
    parts = [F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_bucket(seed: int | str, *keys: str | Column, buckets: int = HASH_BUCKETS) -> Column:
    """``seeded_hash`` reduced modulo ``buckets``; compare with a threshold to sample."""
    return F.pmod(seeded_hash(seed, *keys), F.lit(buckets))
