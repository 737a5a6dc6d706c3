"""Exact quantiles per key, without sorting or collecting a key's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklytics.functions.numbers import floor_div
from tracklytics.operators.joins import null_safe_join

_VALUES_PER_BAND = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *measures: Column,
) -> DataFrame:
    """Compute exact nearest-rank ``percentiles`` of the integer column ``value_col`` per key.

    Nulls are ignored, so a key with only null values gets null percentiles. ``measures`` are extra
    aggregates over the key's histogram: its distinct values, including null, and their ``weight``.

    Values are first counted in fixed-width bands; only bands containing a quantile are searched.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("weight"))
    banded = histogram.withColumns(
        {
            "band": floor_div(F.col(value_col), _VALUES_PER_BAND),
            "weight": F.when(F.col(value_col).isNotNull(), F.col("weight")),
        }
    )
    key_window = Window.partitionBy(*keys)
    bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("in_band"))
        .withColumns(
            {
                "below": F.sum("in_band").over(key_window.orderBy("band"))
                - F.col("in_band"),
                "total": F.sum("in_band").over(key_window),
            }
        )
    )

    def reaches_percentile(count: Column, percentile: int) -> Column:
        return count * 100 >= F.col("total") * percentile

    count_below = F.col("below")
    band_filters = [
        ~reaches_percentile(count_below, p)
        & reaches_percentile(count_below + F.col("in_band"), p)
        for p in percentiles.values()
    ]
    candidates = null_safe_join(
        banded, bands.filter(reduce(or_, band_filters)), [*keys, "band"], "inner"
    )
    cumulative_count = count_below + F.sum("weight").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    quantile_aggs = [
        F.min(
            F.when(reaches_percentile(F.col("through"), percentile), F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    quantiles = (
        candidates.withColumn("through", cumulative_count)
        .groupBy(*keys)
        .agg(*quantile_aggs)
    )
    summary = histogram.groupBy(*keys).agg(
        F.sum("weight").alias("row_count"), *measures
    )
    return null_safe_join(summary, quantiles, keys, "left")
