"""Skew-tolerant and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, whose keys may be skewed, with ``lookup_df``, which has few rows per key.

    No join hints are used. Spark broadcasts ``lookup_df`` if it is below the session's broadcast
    threshold. Otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed
    partitions across tasks. AQE can only do so if both sides were shuffled specifically for this
    join, which is not the case when ``lookup_df`` was just aggregated by ``keys``. Adding a one-bit
    hash of the keys as an extra join key forces both shuffles without changing the result.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in keys if df_types[key] != lookup_types[key]]:
        raise TypeError(
            f"The keys {mismatched_keys} must have the same type on both sides."
        )
    hash_col = "_key_hash"
    while hash_col in df_types or hash_col in lookup_types:
        hash_col += "_"
    key_hash = (F.xxhash64(*keys) > 0).alias(hash_col)
    joined = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [*keys, hash_col], how
    )
    return joined.drop(hash_col)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join on ``keys``, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    return joined.drop(*right_aliases.values())
