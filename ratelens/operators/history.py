"""Operators over time: what was known at a moment, periods of one state, and two snapshots compared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.session import materialize

HOUR_MICROS = 3_600_000_000


def known_before(rows: DataFrame, key: str, value: str, asked: str, known: str, prefix: str, spread: bool = True) -> DataFrame:
    """Per row, number and mean of the values of the same ``key`` that were known when the row was made.

    A row made at ``asked`` knows the rows whose ``known`` time is earlier, except itself. Adds ``<prefix>_n`` and
    ``<prefix>_mean`` (null when nothing was known).

    Each row gives two events, a question and an arrival; an arrival has only the key and the value. Events are summed in
    order within an hour of a key, and whole hours are summed apart, so a key that holds a large share of all rows is
    spread over many tasks. Without ``spread``, all events of a key are ordered together, which needs no second shuffle.
    """
    kinds = dict(rows.dtypes)
    arrived = [F.col(c) if c in (key, value) else F.lit(None).cast(kinds[c]).alias(c) for c in rows.columns]
    event = lambda columns, time, arrival: F.struct(*columns, F.unix_micros(time).alias("_at"), F.lit(arrival).alias("_arrival"))
    events = rows.select(F.inline(F.array(event(rows.columns, asked, 0), event(arrived, known, 1)))).where(
        "_arrival = 0 OR _at IS NOT NULL").withColumn("_hour", F.floor(F.col("_at") / HOUR_MICROS))
    amount = F.when(F.col("_arrival") == 1, F.col(value)).otherwise(0.0)
    # Questions come before arrivals of the same moment.
    so_far = Window.partitionBy(key, *["_hour"] * spread).orderBy("_at", "_arrival").rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumns({"_n": F.sum("_arrival").over(so_far), "_sum": F.sum(amount).over(so_far)}).where("_arrival = 0")
    own = F.coalesce((F.col(known) < F.col(asked)).cast("int"), F.lit(0))

    def known_of(found: DataFrame, n: Column, total: Column) -> DataFrame:
        n, total = n - own, total - own * F.col(value)
        return found.select(*rows.columns, n.alias(f"{prefix}_n"), F.when(n > 0, total / n).alias(f"{prefix}_mean"))

    if not spread:
        return known_of(within, F.col("_n"), F.col("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(F.col(key).alias("_key"), "_hour").agg(F.sum("_arrival").alias("_m"), F.sum(amount).alias("_total"))
    hours = hours.select("_key", F.col("_hour").alias("_of"), F.coalesce(F.sum("_m").over(earlier), F.lit(0)).alias("_m"),
                         F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)).alias("_total"))
    found = within.join(hours, (F.col(key) == F.col("_key")) & (F.col("_hour") == F.col("_of")))
    return known_of(found, F.col("_n") + F.col("_m"), F.col("_sum") + F.col("_total"))


def state_periods(events: DataFrame, keys: Sequence[str], state: str, time: str) -> DataFrame:
    """Periods of unchanged ``state`` per key: ``valid_from``, ``valid_to`` (null for the last) and ``n_events``.

    ``events`` has one row per key and time. All steps share one shuffle by the keys.
    """
    order = Window.partitionBy(*keys).orderBy(time)
    changed = ~F.col(state).eqNullSafe(F.lag(state).over(order)) | (F.row_number().over(order) == 1)
    numbered = events.withColumn("_changed", changed.cast("int")).withColumn(
        "_period", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    periods = numbered.groupBy(*keys, "_period").agg(
        F.first(state).alias(state), F.min(time).alias("valid_from"), F.count(F.lit(1)).alias("n_events"))
    until = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("_period"))
    return periods.select(*keys, state, "valid_from", until.alias("valid_to"), "n_events")


def present_value(rows: DataFrame, name: str) -> Column:
    """The column with empty text and NaN turned into null."""
    kind = dict(rows.dtypes)[name]
    if kind in ("double", "float"):
        return F.when(~F.isnan(name), F.col(name)).alias(name)
    return (F.when(F.col(name) != "", F.col(name)) if kind == "string" else F.col(name)).alias(name)


def compare_snapshots(rows: DataFrame, key: str, snapshot: str, version: str, columns: Sequence[str], old, new) -> DataFrame:
    """One row per ``key``: ``change`` between snapshots ``old`` and ``new``, ``changed_columns``, and both records.

    Within a snapshot the record with the largest ``version`` counts. The records are in ``_old`` and ``_new``. A single
    aggregate with a map-side step finds both.
    """
    record = F.struct(version, *[present_value(rows, c) for c in columns])
    both = rows.where(F.col(snapshot).isin(old, new)).groupBy(key).agg(
        F.max(F.when(F.col(snapshot) == old, record)).alias("_old"), F.max(F.when(F.col(snapshot) == new, record)).alias("_new"))
    differs = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]
    in_both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    found = both.withColumn("changed_columns", F.when(in_both, F.array_compact(F.array(*differs))).otherwise(
        F.array().cast("array<string>")))
    change = (F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "gone")
              .when(F.size("changed_columns") > 0, "changed").otherwise("unchanged"))
    return found.select(key, change.alias("change"), "changed_columns", "_old", "_new")


def rating_features(ratings: DataFrame) -> DataFrame:
    """For each rating, number and mean of the ratings known of its user and of its title when it was made.

    ``ratings`` has ``user_id, anime_id, rated_at, loaded_at, rating``, without invalid ratings. Rows equal in the
    first three are one rating: the earliest arrival counts, then the highest rating.
    """
    first = F.max(F.struct((-F.unix_micros("loaded_at")).alias("_early"), "rating", "loaded_at")).alias("_first")
    each = ratings.groupBy("user_id", "anime_id", "rated_at").agg(first).select(
        "user_id", "anime_id", "rated_at", "_first.loaded_at", F.col("_first.rating").cast("double").alias("rating"))
    # One user's ratings are few enough for a task; a popular title may hold a tenth of all.
    by_user = known_before(each, "user_id", "rating", "rated_at", "loaded_at", "user", spread=False)
    return known_before(materialize(by_user, "user-features"), "anime_id", "rating", "rated_at", "loaded_at", "title").drop("loaded_at")
