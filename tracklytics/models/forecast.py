"""A seasonal forecast of hourly clicks per publisher."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.functions.events import id_or_unknown, is_event_type
from tracklytics.functions.times import (
    HOUR,
    start_of_day,
    time_bucket,
    utc_date,
    utc_hour,
)
from tracklytics.sources.dataset import read_events

_WEEK_HOURS = 168
# Prior strength: the number of clicks in an hour of the day at which a publisher's own history
# has the same weight as the global seasonality.
_SHRINKAGE_PRIOR_CLICKS = 200.0


def forecast_week(
    events: DataFrame, first_day: date, history_weeks: int = 3
) -> DataFrame:
    """Return predicted and actual clicks per publisher for the 168 hours from ``first_day``.

    A prediction is the product of the publisher's mean level, the global weekly seasonality and
    the publisher's hour-of-day adjustment. It uses only the ``history_weeks`` before
    ``first_day``. ``baseline_clicks`` is the non-seasonal mean, for comparison.
    """
    start = start_of_day(first_day)
    start_hour = int(start.timestamp()) // HOUR
    ts = F.col("ts")
    in_range = (ts >= start - timedelta(weeks=history_weeks)) & (
        ts < start + timedelta(weeks=1)
    )
    counts = F.struct(
        F.count_if(ts < start).alias("past"), F.count_if(ts >= start).alias("actual")
    )
    hourly_grid = (
        events.filter(is_event_type("click") & in_range)
        .withColumn(
            "week_hour", F.pmod(time_bucket(ts, HOUR) - start_hour, _WEEK_HOURS)
        )
        .groupBy(id_or_unknown("publisher_id"), "week_hour")
        .agg(counts.alias("counts"))
        .groupBy("publisher_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_hour", "counts"))).alias(
                "by_hour"
            ),
            (F.sum("counts.past") / (history_weeks * _WEEK_HOURS)).alias(
                "baseline_clicks"
            ),
        )
        .filter("baseline_clicks > 0")
        .withColumn("week_hour", F.expr(f"explode(sequence(0L, {_WEEK_HOURS - 1}L))"))
        .selectExpr(
            "publisher_id",
            "baseline_clicks",
            f"timestamp_seconds((week_hour + {start_hour}) * {HOUR}) AS ts",
            "nvl(by_hour[week_hour].past, 0) AS past",
            "nvl(by_hour[week_hour].actual, 0) AS actual_clicks",
        )
    )
    ts_window = Window.partitionBy("ts")
    publisher_hour_window = Window.partitionBy("publisher_id", utc_hour(ts))
    publisher_share = F.col("baseline_clicks") / F.sum("baseline_clicks").over(
        ts_window
    )
    hourly_adjustment = (
        F.sum("past").over(publisher_hour_window) + _SHRINKAGE_PRIOR_CLICKS
    ) / (F.sum("usual").over(publisher_hour_window) + _SHRINKAGE_PRIOR_CLICKS)
    return hourly_grid.withColumn(
        "usual", publisher_share * F.sum("past").over(ts_window)
    ).select(
        "publisher_id",
        utc_date(ts).alias("dates"),
        utc_hour(ts).alias("hours"),
        "actual_clicks",
        "baseline_clicks",
        (F.col("usual") * hourly_adjustment / history_weeks).alias("predicted_clicks"),
    )


def click_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 3, 24)
) -> DataFrame:
    """Forecast each publisher's hourly clicks a week ahead, with actuals for comparison."""
    return forecast_week(read_events(spark, data_dir), first_day)
