"""Top-N selection, deduplication and uniqueness checks by key.

Spark applies a limit on ``row_number`` within each input partition before the shuffle, so even a
hot key sends only a few rows per task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based rank in ``rank_no``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Null keys are treated as equal."""
    return top_n(rows, keys, order, 1).drop("rank_no")


def keep_last(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``, treating null as the lowest value."""
    return deduplicate_by_key(rows, keys, [F.desc(column) for column in order])


def any_null(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when any key column is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in keys))


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    return (
        rows.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def assert_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` with an example if any key is duplicated."""
    duplicate = find_duplicate_keys(rows, keys).first()
    if duplicate is not None:
        raise ValueError(
            f"The key {tuple(keys)} is not unique, for example: {duplicate.asDict()}"
        )
