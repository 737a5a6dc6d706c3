"""Hourly metrics per job placement: the measures of the fact table."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    billed_amount,
    id_or_unknown,
    is_counted_event,
    is_event_type,
)
from tracklytics.functions.times import as_utc, utc_date, utc_hour
from tracklytics.schema import (
    COUNT_COLUMN_BY_KIND,
    FACT_SCHEMA,
    HOURLY_KEY,
    MEASURE_COLUMNS,
    PLACEMENT_COLUMNS,
    STORE_FEED,
)

# Message fields required to compute the metrics, in addition to job_id and ts.
METRIC_FIELDS = ("custom_track", "bid", *PLACEMENT_COLUMNS)


def hourly_key() -> list[Column]:
    """Return the job, UTC date, UTC hour and placement columns, with missing ids as "unknown"."""
    return [
        F.col("job_id"),
        utc_date("ts").alias("dates"),
        utc_hour("ts").alias("hours"),
        *[id_or_unknown(name) for name in PLACEMENT_COLUMNS],
    ]


def select_metric_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the hourly key, event type and click ``amount`` of events counted in the facts."""
    return events.filter(is_counted_event() & F.col("job_id").isNotNull()).select(
        *hourly_key(),
        "custom_track",
        F.when(is_event_type("click"), billed_amount()).alias("amount"),
        *extra_columns,
    )


def event_count_aggregates() -> list[Column]:
    """Return aggregates for the fact table's four event counts, yielding null instead of 0."""
    return [
        F.sum(F.when(is_event_type(event_type), 1)).alias(column)
        for event_type, column in COUNT_COLUMN_BY_KIND.items()
    ]


def bid_aggregates() -> list[Column]:
    """Return aggregates for the mean and total click amount over `select_metric_events` output."""
    return [F.avg("amount").alias("bid_set"), F.sum("amount").alias("spend_hour")]


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Compute all six measures per job placement and hour.

    Requires one scan and one pre-aggregated shuffle.
    """
    return (
        select_metric_events(events)
        .groupBy(*HOURLY_KEY)
        .agg(*bid_aggregates(), *event_count_aggregates())
    )


def aggregate_metrics_for_kind(events: DataFrame, event_type: str) -> DataFrame:
    """Compute hourly counts for one event type, plus the mean bid and spend for clicks."""
    bid_aggs = bid_aggregates() if event_type == "click" else []
    count_agg = F.count("*").alias(COUNT_COLUMN_BY_KIND[event_type])
    return (
        select_metric_events(events.filter(is_event_type(event_type)))
        .groupBy(*HOURLY_KEY)
        .agg(*bid_aggs, count_agg)
    )


def combine_metrics(*metrics: DataFrame) -> DataFrame:
    """Combine hourly tables with different measures, equivalent to a full outer join.

    Each table must have one row per hourly key; a measure is null where its table lacks the key.
    A union followed by an aggregation needs only one shuffle, regardless of the number of tables.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metrics
    )
    measures = [
        F.max(name).alias(name) for name in unioned.columns if name not in HOURLY_KEY
    ]
    return unioned.groupBy(*HOURLY_KEY).agg(*measures)


def fill_missing_measures(metrics: DataFrame) -> DataFrame:
    """Replace null measures with 0."""
    return metrics.fillna(0, subset=list(MEASURE_COLUMNS))


def to_fact_rows(
    metrics: DataFrame, run_time: datetime, feed: str = STORE_FEED
) -> DataFrame:
    """Add the source feed and load time to hourly metrics and select the fact table columns.

    ``metrics`` must already have a ``company_id`` column.
    """
    audit_columns = {"updated_at": F.lit(as_utc(run_time)), "sources": F.lit(feed)}
    return metrics.withColumns(audit_columns).selectExpr(*FACT_SCHEMA.names)
