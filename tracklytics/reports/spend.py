"""Reports on click, bid and spend trends per campaign and job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    bid_amount,
    click_spend,
    click_and_conversion_counts,
    has_visitor,
    id_or_unknown,
    is_event_type,
)
from tracklytics.functions.numbers import sum_or_zero
from tracklytics.functions.times import MINUTE, utc_date, utc_hour
from tracklytics.operators.ordered import with_bounded_lag
from tracklytics.operators.runs import find_equal_value_runs
from tracklytics.sources.dataset import read_events


def spend_pacing(events: DataFrame) -> DataFrame:
    """Compute each campaign's hourly spend and cumulative share of daily spend.

    Returns 24 rows for each campaign and date with at least one click.
    """
    hourly_totals = (
        events.filter(is_event_type("click"))
        .groupBy(
            id_or_unknown("campaign_id"),
            utc_date("ts").alias("dates"),
            utc_hour("ts").alias("hours"),
        )
        .agg(
            F.struct(F.count("*").alias("clicks"), click_spend().alias("spend")).alias(
                "totals"
            )
        )
    )
    running_window = Window.partitionBy("campaign_id", "dates").orderBy("hours")
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_spend = F.sum("spend").over(running_window)
    return (
        hourly_totals.groupBy("campaign_id", "dates")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hours", "totals"))).alias(
                "by_hour"
            )
        )
        .withColumn("hours", F.expr("explode(sequence(0, 23))"))
        .selectExpr(
            "campaign_id",
            "dates",
            "hours",
            "nvl(by_hour[hours].clicks, 0) AS clicks",
            "nvl(by_hour[hours].spend, 0) AS spend",
        )
        .withColumns(
            {
                "running_spend": running_spend,
                "day_share": F.try_divide(
                    running_spend, F.sum("spend").over(day_window)
                ),
            }
        )
    )


def trailing_week(events: DataFrame) -> DataFrame:
    """Compute rolling totals per job over each active date and the previous six calendar days."""
    window_7d = (
        Window.partitionBy("job_id").orderBy(F.unix_date("dates")).rangeBetween(-6, 0)
    )
    return (
        events.filter(is_event_type("click", "conversion"))
        .groupBy("job_id", utc_date("ts").alias("dates"))
        .agg(*click_and_conversion_counts(), click_spend().alias("spend"))
        .withColumns(
            {
                f"{c}_7d": F.sum(c).over(window_7d)
                for c in ("clicks", "conversions", "spend")
            }
        )
        .withColumn(
            "cost_per_conversion_7d", F.try_divide("spend_7d", "conversions_7d")
        )
        .drop("spend")
    )


def bid_periods(events: DataFrame) -> DataFrame:
    """Return constant-bid periods per job and publisher. Invalid bids don't end a period."""
    bids = (
        events.filter(is_event_type("click"))
        .select(
            "job_id",
            id_or_unknown("publisher_id"),
            "ts",
            "event_date",
            bid_amount().alias("bid"),
        )
        .filter("bid IS NOT NULL")
    )
    return find_equal_value_runs(
        bids, ["job_id", "publisher_id"], ["event_date"], "bid"
    ).selectExpr(
        "job_id",
        "publisher_id",
        "run_no AS period_no",
        "value AS bid",
        "previous_value AS previous_bid",
        "started_at AS valid_from",
        "next_started_at AS valid_to",
        "length AS clicks",
    )


def repeat_clicks(events: DataFrame, within_seconds: int = MINUTE) -> DataFrame:
    """Aggregate daily clicks and spend, separating repeat clicks from billable ones.

    A click is a repeat if the same visitor clicked the same job up to ``within_seconds`` earlier.
    """
    clicks = events.filter(is_event_type("click")).withColumn("amount", bid_amount())
    lagged_clicks = with_bounded_lag(
        clicks, ["uid", "job_id"], within_seconds, ["event_date"], F.col("ts")
    )
    is_repeat = has_visitor() & F.col("previous").isNotNull()
    return lagged_clicks.groupBy(
        utc_date("ts").alias("dates"),
        id_or_unknown("campaign_id"),
        id_or_unknown("publisher_id"),
    ).agg(
        F.count("*").alias("clicks"),
        F.count_if(is_repeat).alias("repeat_clicks"),
        sum_or_zero(F.when(is_repeat, F.col("amount"))).alias("repeat_spend"),
        sum_or_zero(F.when(~is_repeat, F.col("amount"))).alias("billable_spend"),
    )


def campaign_hourly_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's hourly spend pacing, including hours with no clicks."""
    return spend_pacing(read_events(spark, data_dir))


def job_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's clicks, spend and cost per conversion over a rolling seven-day window."""
    return trailing_week(read_events(spark, data_dir))


def bid_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the bid history per job and publisher from click events."""
    return bid_periods(read_events(spark, data_dir))


def repeat_click_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potentially refundable spend on clicks repeated within a minute."""
    return repeat_clicks(read_events(spark, data_dir))
