"""Track each job's current bid and the number of clicks since its last application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import bid_amount, is_event_type
from tracklytics.functions.numbers import sum_columns
from tracklytics.functions.times import from_micros, unix_day, utc_date
from tracklytics.operators.decode import decode_valid_events
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.keyed import keep_last
from tracklytics.operators.ranges import hash_bucket, build_bucket_filter
from tracklytics.schema import (
    DATE,
    DOUBLE,
    LONG,
    RECORD_POSITION_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tracklytics.session import cached
from tracklytics.sources.table import Progress, Table
from tracklytics.streaming.job import MaterializedTableJob
from tracklytics.streaming.replay import run_backfill

_JOB_KEY_SCHEMA = build_schema(bucket=LONG, job_id=TEXT)
_BID_SCHEMA = build_schema(
    build_schema(ts=TIMESTAMP), RECORD_POSITION_SCHEMA, amount=DOUBLE
)
_CLICK_TIME_SCHEMA = build_schema(_JOB_KEY_SCHEMA, ts=TIMESTAMP, day=DATE)
_STATE_SCHEMA = build_schema(
    _JOB_KEY_SCHEMA,
    clicks=LONG,
    conversions=LONG,
    converted_at=TIMESTAMP,
    last_bid=_BID_SCHEMA,
    since=LONG,
)


def _get_latest_states(states: DataFrame) -> DataFrame:
    return keep_last(
        states, _JOB_KEY_SCHEMA.names, [F.col("clicks") + F.col("conversions")]
    )


def _filter_clicks_after_conversion(clicks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each job's clicks after its ``converted_at``, or all its clicks if that is null."""
    joined = lookup_join(clicks, jobs.select("job_id", "converted_at"), ["job_id"])
    return joined.filter("converted_at IS NULL OR ts > converted_at").drop(
        "converted_at"
    )


class JobState(MaterializedTableJob):
    """Maintains the state of every job with a click or application. Events are not deduplicated.

    Each batch reads state only for the jobs it contains. A late application may fall between
    clicks that were already counted, so click timestamps are stored and read back to recount the
    affected jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._times = Table(
            spark, f"{path}/clicks", _CLICK_TIME_SCHEMA, "day", sort_by=["bucket", "ts"]
        )
        self.table = Table(
            spark,
            f"{path}/jobs",
            _STATE_SCHEMA,
            sort_by=["bucket"],
            key=["job_id"],
            merge=_get_latest_states,
        )
        self.memory = [self._times]

    def prepare(self, records: DataFrame) -> DataFrame:
        """Map each click or application to a partial state row."""
        return (
            decode_valid_events(records, ["custom_track", "bid"])
            .filter(is_event_type("click", "conversion"))
            .withColumn("amount", F.when(is_event_type("click"), bid_amount()))
            .select(
                hash_bucket("job_id"),
                "job_id",
                "ts",
                utc_date("ts").alias("day"),
                is_event_type("click").cast("int").alias("clicks"),
                is_event_type("conversion").cast("int").alias("conversions"),
                F.when(is_event_type("conversion"), F.col("ts")).alias("converted_at"),
                F.when(F.isnotnull("amount"), F.struct(*_BID_SCHEMA.names)).alias(
                    "last_bid"
                ),
            )
        )

    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Upsert the state of each job in the batch. Click timestamps are committed last."""
        if self._times.has_reached(progress):
            return
        with cached(batch) as new_events, cached(
            self._totals(new_events)
        ) as job_totals:
            new_clicks = _filter_clicks_after_conversion(
                new_events.filter("clicks = 1").select(*_CLICK_TIME_SCHEMA.names),
                job_totals,
            )
            clicks_to_count = new_clicks.unionByName(
                self._recounted(job_totals.filter("moved"))
            )
            click_counts = clicks_to_count.groupBy("job_id").agg(
                F.count("*").alias("added")
            )
            clicks_since_conversion = F.expr("IF(moved, 0, since) + nvl(added, 0)")
            states = job_totals.join(click_counts, "job_id", "left").withColumn(
                "since", clicks_since_conversion
            )
            self.table.append(states, progress)
            self._times.append(new_clicks, progress)

    def _totals(self, new_events: DataFrame) -> DataFrame:
        """Aggregate new events with the stored state of their jobs.

        ``since`` keeps its previous value; ``moved`` flags a change in the last application time.
        """
        candidate_states = self.table.read().filter(build_bucket_filter(new_events))
        existing_states = lookup_join(
            candidate_states,
            new_events.select("job_id").distinct(),
            ["job_id"],
            "left_semi",
        )
        return (
            existing_states.withColumn("converted_before", F.col("converted_at"))
            .unionByName(new_events, allowMissingColumns=True)
            .groupBy(*_JOB_KEY_SCHEMA.names)
            .agg(
                *sum_columns("clicks", "conversions", "since"),
                F.max("converted_at").alias("converted_at"),
                F.max("last_bid").alias("last_bid"),
                F.expr(
                    "max(converted_at) IS DISTINCT FROM max(converted_before)"
                ).alias("moved"),
            )
        )

    def _recounted(self, jobs: DataFrame) -> DataFrame:
        """Return the stored clicks after each job's updated ``converted_at``."""
        min_conversion_micros = jobs.agg(F.min(F.unix_micros("converted_at"))).first()[
            0
        ]
        if min_conversion_micros is None:
            return self._times.scan([])
        start_time = from_micros(min_conversion_micros)
        parts = [
            part
            for part in self._times.manifest().parts
            if part.day_no >= unix_day(start_time.date())
        ]
        is_after_start = F.col("ts") > F.timestamp_micros(F.lit(min_conversion_micros))
        return _filter_clicks_after_conversion(
            self._times.scan(parts).filter(build_bucket_filter(jobs) & is_after_start),
            jobs,
        )

    def read(self) -> DataFrame:
        """Return the current state of each job."""
        return self.table.read().selectExpr(
            "job_id",
            "clicks",
            "conversions",
            "converted_at AS last_conversion_at",
            "since AS clicks_since_conversion",
            "last_bid.amount AS current_bid",
            "last_bid.ts AS bid_at",
        )


def stream_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's current bid and clicks since its last application from the topic."""
    return run_backfill(JobState, spark, data_dir)
