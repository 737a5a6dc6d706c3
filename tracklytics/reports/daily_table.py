"""Materialized daily company report, refreshed incrementally from the fact table."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from tracklytics.plans.facts import apply_staged
from tracklytics.plans.loads import working_facts
from tracklytics.reports.companies import daily_totals
from tracklytics.session import new_scratch_path
from tracklytics.sources.dataset import read_staged
from tracklytics.sources.fact_table import FactTable
from tracklytics.sources.manifest import Manifest
from tracklytics.sources.table import Table


def _compute_partition_fingerprints(manifest: Manifest) -> dict[str, int]:
    """Return a fingerprint per non-empty date partition that changes on every write to it."""
    fingerprints = defaultdict(int)
    for part in manifest.parts:
        digest = hashlib.blake2b(part.write.encode(), digest_size=8).digest()
        fingerprints[part.partition] ^= int.from_bytes(digest)
    return fingerprints


class DailyReportTable:
    """The `daily_totals` of ``facts``, materialized at ``path`` for dashboards."""

    def __init__(self, facts: FactTable, path: str):
        self._facts = facts.table
        schema = daily_totals(self._facts.scan([])).schema.toNullable()
        self.table = Table(
            self._facts.spark, path, schema, "dates", key=("company_id", "dates")
        )

    def refresh(self) -> list[str]:
        """Recompute the dates whose facts have changed since the last refresh, and return them."""
        fact_manifest = self._facts.manifest()
        report_manifest = self.table.manifest()
        fingerprints = {
            **dict.fromkeys(report_manifest.progress, 0),
            **_compute_partition_fingerprints(fact_manifest),
        }
        changed_dates = sorted(
            day
            for day in fingerprints
            if fingerprints[day] != report_manifest.progress.get(day)
        )
        if changed_dates:
            staged = self.table.stage(
                daily_totals(self._facts.scan(fact_manifest.parts_in(changed_dates)))
            )
            self.table.commit(
                report_manifest,
                staged.parts,
                report_manifest.parts_in(changed_dates),
                fingerprints,
            )
        return changed_dates


def company_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report, upsert the staged fact rows, and return the refreshed report."""
    facts = working_facts(spark, data_dir)
    report = DailyReportTable(facts, new_scratch_path(spark, "daily-report"))
    report.refresh()
    apply_staged(read_staged(spark, data_dir), facts)
    report.refresh()
    return report.table.read()
