"""Range filters for data skipping when looking up a small batch of rows in a sorted table.

The batch's values are covered by a bounded number of ranges, which Parquet checks against file and
page statistics. The ranges can match extra rows, so the filter must be followed by an exact join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklytics.functions.times import DAY, MINUTE, time_bucket

MAX_RANGES = 64
_BUCKETS = 1 << 18


def hash_bucket(key: str) -> Column:
    """Return the hash bucket of ``key``. Sorting a table by it enables data skipping by key."""
    return F.pmod(F.xxhash64(key), F.lit(_BUCKETS)).alias("bucket")


def compute_covering_ranges(df: DataFrame, value: Column) -> list[tuple[int, int]]:
    """Return at most `MAX_RANGES` inclusive ranges covering all values, split at the widest gaps.

    ``value`` must be a coarse-grained integer, such as a bucket or a minute, because its distinct
    values are collected into a single row.
    """
    gaps = """transform(slice(seen, 2, size(seen)),
        (above, place) -> struct(above - seen[place] AS width, seen[place] AS below, above))"""
    min_value, max_value, widest_gaps = (
        df.agg(F.sort_array(F.collect_set(value)).alias("seen"))
        .selectExpr(
            "array_min(seen)",
            "array_max(seen)",
            f"slice(sort_array({gaps}, false), 1, {MAX_RANGES - 1})",
        )
        .first()
    )
    gaps = sorted((gap.below, gap.above) for gap in widest_gaps if gap.width > 1)
    bounds = [min_value, *(bound for gap in gaps for bound in gap), max_value]
    return [] if min_value is None else list(zip(bounds[::2], bounds[1::2]))


def build_bucket_filter(batch: DataFrame) -> Column:
    """Build a filter that matches at least the rows whose ``bucket`` occurs in ``batch``."""
    ranges = compute_covering_ranges(batch, F.col("bucket"))
    return _any_of([f"bucket BETWEEN {low} AND {high}" for low, high in ranges])


@dataclass(frozen=True)
class TimeRanges:
    """Half-open ``[start, end)`` time ranges in Unix seconds."""

    periods: list[tuple[int, int]]

    @classmethod
    def around(
        cls,
        batch: DataFrame,
        ts_col: str,
        seconds_before: int = 0,
        seconds_after: int = 0,
    ) -> TimeRanges:
        """Build ranges covering the batch's timestamps, with the given padding on each side."""
        minute_ranges = compute_covering_ranges(batch, time_bucket(ts_col, MINUTE))
        return cls(
            [
                (low * MINUTE - seconds_before, (high + 1) * MINUTE + seconds_after)
                for low, high in minute_ranges
            ]
        )

    def touch_days(self, first_day: int, num_days: int = 1) -> bool:
        """Return whether any range overlaps ``num_days`` UTC days from epoch day ``first_day``."""
        day_start = first_day * DAY
        day_end = (first_day + num_days) * DAY
        return any(start < day_end and end > day_start for start, end in self.periods)

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate that is true when ``[start_col, end_col]`` overlaps any range."""
        return _any_of(
            [
                f"{end_col} >= timestamp_seconds({start}) AND {start_col} < timestamp_seconds({end})"
                for start, end in self.periods
            ]
        )


def _any_of(conditions: list[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")
