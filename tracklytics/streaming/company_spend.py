"""Streaming daily spend per company, deduplicated so that a redelivered message is billed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import bid_amount, is_event_type
from tracklytics.functions.numbers import sum_columns
from tracklytics.functions.times import utc_date
from tracklytics.operators.companies import get_job_company_pairs
from tracklytics.operators.decode import decode_valid_events
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.ranges import hash_bucket, build_bucket_filter
from tracklytics.schema import BINARY, DATE, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from tracklytics.session import cached
from tracklytics.sources.dataset import read_jobs
from tracklytics.sources.table import Progress, Table
from tracklytics.streaming.job import MaterializedTableJob, read_rows_in_time_range
from tracklytics.streaming.replay import run_backfill

_TOTALS_SCHEMA = build_schema(
    dates=DATE, clicks=LONG, spend=DOUBLE, last_click_at=TIMESTAMP
)
_BILLING_LEDGER_SCHEMA = build_schema(
    dates=DATE, last_click_at=TIMESTAMP, digest=BINARY
)
_JOB_COMPANY_SCHEMA = build_schema(job_id=TEXT, company_id=TEXT, bucket=LONG)
_COMPANY_DAILY_SCHEMA = build_schema(build_schema(company_id=TEXT), _TOTALS_SCHEMA)


def _aggregate_daily_totals(rows: DataFrame, owner: str = "company_id") -> DataFrame:
    last_click = F.max("last_click_at").alias("last_click_at")
    return rows.groupBy(owner, "dates").agg(*sum_columns("clicks", "spend"), last_click)


class CompanySpend(MaterializedTableJob):
    """Daily clicks and spend per company. A click is fully attributed to each company of its job.

    A ledger stores the SHA-256 digest of every billed payload. Duplicates share an event time, so
    deduplication only reads the ledger pages that cover the batch's minutes. The job dimension is
    read once, at initialization.
    """

    def __init__(self, spark: SparkSession, path: str, dimension: DataFrame):
        self._links = Table(
            spark, f"{path}/links", _JOB_COMPANY_SCHEMA, sort_by=["bucket"]
        )
        self._links.overwrite(
            get_job_company_pairs(dimension).select("*", hash_bucket("job_id"))
        )
        self._ledger = Table(
            spark,
            f"{path}/ledger",
            _BILLING_LEDGER_SCHEMA,
            "dates",
            sort_by=["last_click_at"],
        )
        self.memory = [self._ledger]
        self.table = Table(
            spark,
            f"{path}/spend",
            _COMPANY_DAILY_SCHEMA,
            "dates",
            merge=_aggregate_daily_totals,
            key=_COMPANY_DAILY_SCHEMA.names[:2],
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        """Convert click events to ledger entries."""
        return (
            decode_valid_events(records, ["custom_track", "bid"])
            .filter(is_event_type("click"))
            .select(
                utc_date("ts").alias("dates"),
                F.lit(1).alias("clicks"),
                bid_amount().alias("spend"),
                F.col("ts").alias("last_click_at"),
                "job_id",
                hash_bucket("job_id"),
                F.unhex(F.sha2("payload", 256)).alias("digest"),
            )
        )

    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Bill clicks not yet in the ledger, which commits last so a retry still sees them as new."""
        if self._ledger.has_reached(progress):
            return
        with cached(batch.distinct()) as clicks:
            billed_clicks = read_rows_in_time_range(
                self._ledger, clicks, "last_click_at"
            )
            unbilled_clicks = clicks.join(billed_clicks, "digest", "left_anti")
            job_companies = (
                self._links.read().filter(build_bucket_filter(clicks)).drop("bucket")
            )
            company_charges = lookup_join(
                _aggregate_daily_totals(unbilled_clicks, "job_id"),
                job_companies,
                ["job_id"],
                "left",
            )
            self.table.append(company_charges, progress)
            self._ledger.append(unbilled_clicks, progress)


def stream_company_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return daily clicks and spend per company."""
    dimension = read_jobs(spark, data_dir)
    return run_backfill(
        lambda session, path: CompanySpend(session, path, dimension), spark, data_dir
    )
