"""Fact table audits: key uniqueness and reconciliation against the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.operators.hourly import select_metric_events, event_count_aggregates
from tracklytics.operators.keyed import any_null
from tracklytics.schema import (
    COUNT_COLUMNS,
    FACT_KEY,
    HOURLY_KEY,
    MEASURE_COLUMNS,
    STORE_FEED,
)
from tracklytics.sources.dataset import read_events, read_facts, read_staged


def find_duplicate_keys(df: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """Return duplicate fact keys, with ``versions`` counting each key's distinct sets of measures."""
    versions = df.groupBy(*FACT_KEY, *MEASURE_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min(id_column).alias("first_id"),
        F.max(id_column).alias("last_id"),
    )
    has_null_key = any_null(FACT_KEY).alias("has_null_key")
    return (
        versions.groupBy(*FACT_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
        .filter("row_count > 1")
        .select(F.lit(table_name).alias("table_name"), "*", has_null_key)
    )


def reconcile(events: DataFrame, facts: DataFrame, feed: str = STORE_FEED) -> DataFrame:
    """Compare event counts with the fact counts loaded by ``feed`` for each hourly key.

    A job's measures are repeated for each of its companies, so only the latest fact row per key
    is compared.
    """
    counts_expr = (
        f"struct({', '.join(f'nvl({name}, 0) AS {name}' for name in COUNT_COLUMNS)})"
    )
    event_counts = (
        select_metric_events(events).groupBy(*HOURLY_KEY).agg(*event_count_aggregates())
    )
    feed_facts = facts.filter(F.col("sources") == feed)
    combined_df = event_counts.selectExpr(
        *HOURLY_KEY, f"{counts_expr} AS events"
    ).unionByName(
        feed_facts.selectExpr(
            *HOURLY_KEY, f"struct(updated_at, id, {counts_expr} AS counts) AS version"
        ),
        allowMissingColumns=True,
    )

    def build_total_expr(struct_column: str) -> str:
        return (
            f"nvl({' + '.join(f'{struct_column}.{name}' for name in COUNT_COLUMNS)}, 0)"
        )

    return (
        combined_df.groupBy(*HOURLY_KEY)
        .agg(F.max("events").alias("events"), F.max("version")["counts"].alias("fact"))
        .selectExpr(
            *HOURLY_KEY,
            """CASE WHEN fact IS NULL THEN 'missing_fact'
                    WHEN events IS NULL THEN 'missing_events'
                    WHEN events = fact THEN 'match'
                    ELSE 'differs' END AS status""",
            "nvl(events.clicks, 0) AS event_clicks",
            "nvl(fact.clicks, 0) AS fact_clicks",
            f"{build_total_expr('events')} AS event_total",
            f"{build_total_expr('fact')} AS fact_total",
        )
    )


def fact_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the fact and staging tables, checking each table separately."""
    fact_duplicates = find_duplicate_keys(
        read_facts(spark, data_dir), "hourly_fact", "id"
    )
    return fact_duplicates.union(
        find_duplicate_keys(read_staged(spark, data_dir), "fact_staging", "stage_id")
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, stale and orphaned fact rows by recomputing counts from the event store."""
    return reconcile(read_events(spark, data_dir), read_facts(spark, data_dir))
