"""Skew-tolerant window operations that never process all rows of a key in a single task.

A standard window sorts all rows of a key in one task, which fails when a bot or a popular job
accounts for a large share of the rows. These operators split each key's ordered rows into buckets
called *slots*, such as hours. Windows are evaluated within a slot, and only one or two rows per
slot are needed to carry state to the next.

A ``slot`` expression must be non-decreasing in the sort order. Keys must be non-null unless noted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklytics.functions.numbers import floor_div
from tracklytics.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    time_bucket,
    is_within_seconds,
)
from tracklytics.operators.joins import lookup_join

_LOOKBACKS_PER_SLOT = 4


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    slot: Column,
    order: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``previous``, the ``value`` of the key's preceding row, or null for its first row.

    ``value`` must be non-null.
    """
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(*order)
    is_last = F.lead(F.lit(0)).over(slot_window).isNull()
    lagged = df.withColumn("_slot", slot).withColumns(
        {"previous": F.lag(value).over(slot_window), "_is_last": is_last}
    )
    is_first = F.col("previous").isNull()
    key_window = Window.partitionBy(*keys).orderBy(*order)
    slot_first_rows = (
        lagged.filter(is_first | F.col("_is_last"))
        .withColumns({"_is_first": is_first, "previous": F.lag(value).over(key_window)})
        .filter("_is_first")
    )
    columns = [*df.columns, "previous"]
    return (
        lagged.filter(~is_first)
        .select(*columns)
        .union(slot_first_rows.select(*columns))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slot: Column,
    order: str,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate, ordered by ``order``.

    Each aggregate must be able to merge its own partial results, like ``sum`` and ``max``.
    ``order`` must be non-null, and tied rows share a window frame. Null keys are treated as equal.
    """
    slotted = df.withColumn("_slot", slot)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        slotted.groupBy(*keys, "_slot")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    # The carryover row has a null order value, so it sorts first and seeds its slot's aggregates.
    running_window = Window.partitionBy(*keys, "_slot").orderBy(order)
    return (
        slotted.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .filter(F.col(order).isNotNull())
        .drop("_slot")
    )


def as_of_join(
    targets: DataFrame,
    sources: DataFrame,
    keys: Sequence[str],
    lookback_seconds: int,
    latest: Column,
) -> DataFrame:
    """Perform an as-of join and count the matches without generating row pairs.

    A source matches a target if it has the same key and its ``ts`` is at most ``lookback_seconds``
    before the target's, inclusive at both ends. Adds ``candidates``, the number of matches, and
    ``latest``, the maximum of that expression over the matches. ``latest`` must sort by time
    first. Each source adds 1 to a running sum on entering the lookback window and -1 on expiry.
    """
    ts_micros = F.unix_micros("ts")
    expiry_micros = ts_micros + lookback_seconds * MICROS_PER_SECOND + 1
    deltas = F.array(
        F.struct(
            ts_micros.alias("_at"), F.lit(1).alias("candidates"), latest.alias("latest")
        ),
        F.struct(
            expiry_micros.alias("_at"),
            F.lit(-1).alias("candidates"),
            F.lit(None).alias("latest"),
        ),
    )
    last_target = targets.groupBy(*keys).agg(F.max(ts_micros).alias("_until"))
    # Only changes up to a key's last target matter. Keep this an outer join, as Spark could
    # otherwise underestimate the size of a narrow scan of the sources and broadcast them.
    changes = (
        lookup_join(sources, last_target, keys, "left")
        .select(*keys, "_until", F.inline(deltas))
        .filter("nvl(_at <= _until, false)")
        .drop("_until")
    )
    target_rows = targets.withColumns(
        {"_at": ts_micros, "candidates": F.lit(0), "_is_target": F.lit(True)}
    )
    timeline = changes.unionByName(target_rows, allowMissingColumns=True)
    slot = floor_div(F.col("_at"), HOUR * MICROS_PER_SECOND)
    running = with_running_aggregates(
        timeline, keys, slot, "_at", {"candidates": F.sum, "latest": F.max}
    )
    latest_match = F.when(F.col("candidates") > 0, F.col("latest")).alias("latest")
    return running.filter("_is_target").select(
        *targets.columns, "candidates", latest_match
    )


def _assign_overlapping_slots(df: DataFrame, lookback_seconds: int) -> DataFrame:
    """Assign rows to time slots, each including the preceding ``lookback_seconds`` as context."""
    slot_width = _LOOKBACKS_PER_SLOT * lookback_seconds
    own_slot = time_bucket("ts", slot_width)
    last_slot = F.floor((F.unix_seconds("ts") + lookback_seconds) / slot_width)
    slotted = df.withColumn("_slot", F.explode(F.sequence(own_slot, last_slot)))
    return slotted.withColumn("_is_context", F.col("_slot") != own_slot)


def with_bounded_lag(
    df: DataFrame,
    keys: Sequence[str],
    lookback_seconds: int,
    tiebreakers: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``previous``, the ``value`` of the key's preceding row if within ``lookback_seconds``.

    Rows are ordered by ``ts``, then ``tiebreakers``. The bounded lookback needs only one shuffle.
    """
    slot_window = Window.partitionBy(*keys, "_slot").orderBy("ts", *tiebreakers)
    is_recent = is_within_seconds(F.lag("ts").over(slot_window), "ts", lookback_seconds)
    return (
        _assign_overlapping_slots(df, lookback_seconds)
        .withColumn("previous", F.when(is_recent, F.lag(value).over(slot_window)))
        .filter("NOT _is_context")
        .drop("_slot", "_is_context")
    )


def with_rolling_sum(
    df: DataFrame, keys: Sequence[str], lookback_seconds: int, value: Column
) -> DataFrame:
    """Add ``recent``, the per-key sum of ``value`` over rows less than ``lookback_seconds`` older.

    Includes the current row and others with the same ``ts``. Computed as the difference of two
    running sums, because Spark would re-aggregate a sliding frame for every row.
    """
    slot_window = Window.partitionBy(*keys, "_slot").orderBy("_at")
    running_window = slot_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = slot_window.rangeBetween(
        Window.unboundedPreceding, -lookback_seconds * MICROS_PER_SECOND
    )
    rolling_sum = F.sum(value).over(running_window) - F.coalesce(
        F.sum(value).over(expired_window), F.lit(0)
    )
    return (
        _assign_overlapping_slots(df, lookback_seconds)
        .withColumn("_at", F.unix_micros("ts"))
        .withColumn("recent", rolling_sum)
        .filter("NOT _is_context")
        .drop("_slot", "_is_context", "_at")
    )


def find_first_and_next_events(
    df: DataFrame,
    keys: Sequence[str],
    first: Column,
    then: Column,
    **max_columns: Column,
) -> DataFrame:
    """Return one row for each key that has an event matching the condition ``first``.

    ``first_at`` is the earliest ``ts`` matching ``first``, and ``next_at`` is the earliest ``ts``
    matching ``then`` at or after it. Each entry in ``max_columns`` adds its maximum per key.
    """
    ts = F.col("ts")
    first_at = F.col("first_at")
    then_at = F.col("_then_at")
    slot_stats = (
        df.withColumn("_slot", time_bucket(ts, HOUR))
        .withColumn(
            "first_at",
            F.min(F.when(first, ts)).over(Window.partitionBy(*keys, "_slot")),
        )
        .groupBy(*keys, "_slot")
        .agg(
            F.min(first_at).alias("first_at"),
            F.min(F.when(then, ts)).alias("_then_at"),
            F.min(F.when(then & (ts >= first_at), ts)).alias("next_at"),
            *[F.max(value).alias(name) for name, value in max_columns.items()],
        )
    )
    next_at = F.when(then_at >= first_at, then_at).otherwise(F.col("next_at"))
    return (
        slot_stats.withColumn(
            "first_at", F.min(first_at).over(Window.partitionBy(*keys))
        )
        .filter(first_at.isNotNull())
        .groupBy(*keys)
        .agg(
            F.min(first_at).alias("first_at"),
            F.min(next_at).alias("next_at"),
            *[F.max(name).alias(name) for name in max_columns],
        )
    )
