"""The hourly fact table on Parquet, partitioned by date."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklytics.functions.times import from_micros
from tracklytics.operators.joins import null_safe_join
from tracklytics.operators.keyed import keep_last
from tracklytics.schema import FACT_SCHEMA, FACT_KEY, FACT_WITH_ID_SCHEMA
from tracklytics.sources.table import Progress, Table

# Maps each date to the selected hours. None selects the whole date.
Periods = Mapping[date, Collection[int] | None]


class FactSink(Protocol):
    """Storage-independent fact table interface used by the load jobs.

    Each write is committed atomically with its ``progress``.
    """

    def create(self) -> None:
        """Create the table with its declared schema and key if it does not exist."""

    def last_updated(self) -> datetime | None:
        """Return the latest ``updated_at``, or None if there is none."""

    def progress(self, name: str) -> int | None:
        """Return the last position committed under ``name``, if any."""

    def upsert(
        self, df: DataFrame, order: str | None = None, progress: Progress | None = None
    ) -> int:
        """Upsert ``df`` and return the number of rows written.

        If keys can repeat, ``order`` names a unique sequence column used to keep the latest row.
        """

    def replace(
        self,
        df: DataFrame,
        source: str,
        periods: Periods,
        progress: Progress | None = None,
    ) -> int:
        """Replace the facts for ``source`` in ``periods`` with ``df`` and return its row count."""


def last_updated(facts: DataFrame) -> datetime | None:
    """Return the latest ``updated_at`` in ``facts``, or None if there is none."""
    micros = facts.agg(F.max(F.unix_micros("updated_at"))).first()[0]
    return None if micros is None else from_micros(micros)


class FactTable:
    """Hourly fact table at ``path``. Each write rewrites only the affected dates, in one commit.

    Rows imported from a database keep their ``id``; rows written by load jobs have a null ``id``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = FACT_WITH_ID_SCHEMA
    ):
        self.table = Table(
            spark, path, schema, "dates", sort_by=("hours",), key=FACT_KEY
        )

    def create(self) -> None:
        """Create the table with its declared schema and key if it does not exist."""
        if (manifest := self.table.manifest()).version == 0:
            self.table.commit(manifest)

    def read(self) -> DataFrame:
        """Read the facts, selecting only the ``FACT_SCHEMA`` columns."""
        return self.table.read().selectExpr(*FACT_SCHEMA.names)

    def last_updated(self) -> datetime | None:
        """Return the latest ``updated_at``, or None if there is none."""
        segments = self.table.manifest().parts
        return last_updated(self.table.scan(segments)) if segments else None

    def progress(self, name: str) -> int | None:
        """Return the last position committed under ``name``, if any."""
        return self.table.manifest().progress.get(name)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self.table.overwrite(df)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Rewrite the table by applying ``transform``. Fails if a load commits concurrently."""
        manifest = self.table.manifest()
        staged = self.table.stage(transform(self.table.scan(manifest.parts)))
        self.table.commit(manifest, staged.parts, manifest.parts)
        return staged.row_count

    def upsert(
        self, df: DataFrame, order: str | None = None, progress: Progress | None = None
    ) -> int:
        """See `FactSink.upsert`. Each row replaces all stored rows with its key (null-safe)."""
        manifest = self.table.manifest()
        staged = self.table.stage(
            df if order is None else keep_last(df, FACT_KEY, [order])
        )
        if staged.row_count == 0:
            return 0
        retained_segments = ()
        if existing_segments := manifest.parts_in(staged.partitions):
            overlapping_dates = {segment.partition for segment in existing_segments}
            overlapping_segments = [
                segment
                for segment in staged.parts
                if segment.partition in overlapping_dates
            ]
            # Force a sort-merge join: keys compress so well that Spark could pick a huge broadcast.
            new_keys = (
                self.table.scan(overlapping_segments).select(*FACT_KEY).hint("merge")
            )
            retained_df = null_safe_join(
                self.table.scan(existing_segments), new_keys, FACT_KEY, "left_anti"
            )
            retained_segments = self.table.stage(retained_df).parts
        self.table.commit(
            manifest, retained_segments + staged.parts, existing_segments, progress
        )
        return staged.row_count

    def replace(
        self,
        df: DataFrame,
        source: str,
        periods: Periods,
        progress: Progress | None = None,
    ) -> int:
        """See `FactSink.replace`."""
        manifest = self.table.manifest()
        staged = self.table.stage(df)
        retained_segments = ()
        if existing_segments := manifest.parts_on(periods):
            # Use only stored dates, so the CASE expression is bounded by the manifest size.
            stored_days = {
                date.fromisoformat(segment.partition) for segment in existing_segments
            }
            when_clauses = " ".join(
                f"WHEN DATE '{day}' THEN {build_hours_predicate(periods[day])}"
                for day in stored_days
            )
            is_replaced = (F.col("sources") == source) & F.expr(
                f"CASE dates {when_clauses} END"
            )
            retained_segments = self.table.stage(
                self.table.scan(existing_segments).filter(~is_replaced.eqNullSafe(True))
            ).parts
        self.table.commit(
            manifest, retained_segments + staged.parts, existing_segments, progress
        )
        return staged.row_count


def build_hours_predicate(hours: Collection[int] | None) -> str:
    """Build the SQL predicate for one date's entry in `Periods`."""
    return (
        "1 = 1" if hours is None else f"hours IN ({', '.join(map(str, sorted(hours)))})"
    )
