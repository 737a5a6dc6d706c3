"""Runs of consecutive equal values (gaps and islands), partitioned by hour to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklytics.functions.times import HOUR, time_bucket
from tracklytics.session import materialize


def find_equal_value_runs(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of a key's rows with the same non-null ``value_col``.

    Rows are ordered by ``ts``, then ``tiebreakers``. Each run has ``run_no``, ``value``,
    ``previous_value``, ``started_at``, ``next_started_at`` (the next run's start) and ``length``.
    """
    # A segment is a run within a single hour. An hour's first segment may continue an earlier run.
    slot_window = Window.partitionBy(*keys, "slot").orderBy("ts", *tiebreakers)
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments = materialize(
        df.withColumn("slot", time_bucket("ts", HOUR))
        .select(
            *keys,
            "slot",
            "ts",
            F.col(value_col).alias("value"),
            F.lag(value_col).over(slot_window).alias("previous_value"),
            F.row_number().over(slot_window).alias("place"),
            F.count("*").over(full_slot_window).alias("slot_rows"),
        )
        .filter("previous_value IS DISTINCT FROM value")
    )
    position_window = Window.partitionBy(*keys, "slot").orderBy("place")
    run_start = F.struct((F.col("rows_before") + F.col("place")).alias("place"), "ts")
    return (
        segments.join(_compute_slot_boundaries(segments, keys), [*keys, "slot"])
        .withColumn("previous_value", F.coalesce("previous_value", "value_before"))
        .filter("previous_value IS DISTINCT FROM value")
        .withColumns(
            {
                "run_no": F.col("runs_before") + F.row_number().over(position_window),
                "next": F.coalesce(
                    F.lead(run_start).over(position_window), "start_after"
                ),
            }
        )
        .selectExpr(
            *keys,
            "run_no",
            "value",
            "previous_value",
            "ts AS started_at",
            "next.ts AS next_started_at",
            "coalesce(next.place, key_rows + 1) - (rows_before + place) AS length",
        )
    )


def _compute_slot_boundaries(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and hour, compute the state carried from earlier hours and the next run's start."""
    is_change = F.col("place") > 1
    slot_stats = segments.groupBy(*keys, "slot").agg(
        F.max("slot_rows").alias("slot_rows"),
        F.min("ts").alias("first_ts"),
        F.min_by("value", "place").alias("first_value"),
        F.max_by("value", "place").alias("last_value"),
        F.count_if(is_change).alias("changes"),
        F.min(F.when(is_change, F.col("place"))).alias("change_place"),
        F.min(F.when(is_change, F.col("ts"))).alias("change_ts"),
    )
    asc_window = Window.partitionBy(*keys).orderBy("slot")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("slot"))
    later_slots_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_new_run = F.expr("value_before IS DISTINCT FROM first_value")
    run_count = F.col("changes") + starts_new_run.cast("long")
    first_row = F.expr("struct(rows_before + 1 AS place, first_ts AS ts)")
    first_change = F.expr(
        "struct(rows_before + change_place AS place, change_ts AS ts)"
    )
    first_run_start = F.when(starts_new_run, first_row).when(
        F.col("changes") > 0, first_change
    )
    return slot_stats.withColumns(
        {
            "value_before": F.lag("last_value").over(asc_window),
            "rows_before": F.sum("slot_rows").over(asc_window) - F.col("slot_rows"),
        }
    ).select(
        *keys,
        "slot",
        "value_before",
        "rows_before",
        (F.sum(run_count).over(asc_window) - run_count).alias("runs_before"),
        F.min(first_run_start).over(later_slots_window).alias("start_after"),
        F.sum("slot_rows").over(Window.partitionBy(*keys)).alias("key_rows"),
    )
