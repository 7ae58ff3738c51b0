"""Latest-wins upserts into keyed tables, and date-batched restartable merging.

A row replaces the stored row for its key only when it is greater in the given order
(for ratings: later ``rated_at``, then later ``loaded_at``, then higher rating). The
rule is a maximum, so applying batches one by one, in groups, replaying a batch, or
applying everything at once all give the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.ratings import latest_per_key, valid_rating
from ratelens.sources.deltas import DeltaTable


BATCH_BROADCAST_ROWS = 200_000
SMALL_BATCH_SHARE = 20  # broadcast-merge only batches under 1/20 of the stored rows


def upsert_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str], values: Sequence[str] = (),
                  batch_rows: int | None = None, stored_rows: int | None = None,
                  max_broadcast_rows: int = BATCH_BROADCAST_ROWS) -> DataFrame:
    """``current`` (one row per key) with ``updates`` merged in, keeping the greatest row.

    A batch that is small (at most ``max_broadcast_rows`` rows and under 1/20 of the
    stored rows, when the caller knows both sizes) is merged by a broadcast left join
    that picks the greater row for touched keys plus an append of the new keys: the
    stored table is scanned and rewritten but never shuffled. Other batches are merged
    by one aggregate over both. Without sizes, only the default aggregate is used.
    """
    keys, order, values = list(keys), list(order), list(values)
    cols = keys + order + values
    best = latest_per_key(updates.select(*cols), keys, order, values)
    small = (batch_rows is not None and stored_rows is not None
             and batch_rows <= max_broadcast_rows and batch_rows * SMALL_BATCH_SHARE <= stored_rows)
    if not small:
        both = current.select(*cols).unionByName(best.select(*cols))
        return latest_per_key(both, keys, order, values)
    packed = F.struct(*[F.col(c) for c in order + values])
    new = F.broadcast(best.select(*keys, packed.alias("_n")))
    cur = current.select(*keys, packed.alias("_c"))
    j = cur.join(new, keys, "left")
    winner = F.when(F.col("_n").isNotNull() & (F.col("_n") > F.col("_c")), F.col("_n")).otherwise(F.col("_c"))
    kept = j.select(*keys, winner.alias("_w"))
    touched = F.broadcast(j.where(F.col("_n").isNotNull()).select(*keys))
    added = best.select(*keys, packed.alias("_w")).join(touched, keys, "left_anti")
    out = kept.unionByName(added)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + values])


#: Deltas that gather before they are merged into the base.
MERGE_AFTER = 100


def append_latest(table: DeltaTable, best: DataFrame, mark: str, latest: Callable[[DataFrame], DataFrame]) -> None:
    """Publish the rows of one batch; now and then replace all rows by the ``latest`` per key."""
    table.stage(best.withColumn("mark", F.lit(mark)))
    table.publish(mark, {})
    if table.pending_deltas() >= MERGE_AFTER:
        table.compact(latest(table.read()))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


RATING_KEYS = ["user_id", "anime_id"]
RATING_ORDER = ["rated_at", "loaded_at", "rating"]


def merge_rating_batches(ratings: DataFrame, target: DeltaTable, stop_after_commits: int | None = None,
                         compact_after: int = 180) -> int:
    """Apply arrival batches (UTC date of ``loaded_at``) to ``target`` in date order, one commit each.

    A restart resumes after the last committed date. The valid rows of all pending dates are staged by
    one pass over the input from the first such date on; each date then becomes visible by its own
    commit, which records its row count and how many rows were invalid. Rows without an arrival time
    belong to no batch. Once ``compact_after`` deltas have gathered, they are merged into the base.
    Returns the number of commits made by this call.
    """
    last = max(target.marks(), default=None)
    rows = ratings.where(F.col("loaded_at").isNotNull())
    if last is not None:
        # On the stored column itself, so that the scan skips what was applied before.
        rows = rows.where(F.col("loaded_at") >= F.timestamp_seconds(F.unix_date(F.lit(last).cast("date")).cast("bigint") * 86_400 + 86_400))
    dated = rows.withColumn("mark", utc_date("loaded_at").cast("string"))
    # One row per calendar day, whatever the data volume.
    counts = dated.groupBy("mark").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(~valid_rating("rating"), F.lit(1))).alias("n_invalid")).collect()
    pending = sorted(counts, key=lambda r: r.mark)[:stop_after_commits]
    if not pending:
        return 0
    target.stage(dated.where((F.col("mark") <= pending[-1].mark) & valid_rating("rating")))
    for batch in pending:
        target.publish(batch.mark, {"n_rows": batch.n_rows, "n_invalid": batch.n_invalid})
    if target.pending_deltas() >= compact_after:
        target.compact(current_ratings(target))
    return len(pending)


def current_ratings(target: DeltaTable) -> DataFrame:
    """The greatest stored row per (user, title)."""
    return latest_per_key(target.read(), RATING_KEYS, RATING_ORDER, [])
