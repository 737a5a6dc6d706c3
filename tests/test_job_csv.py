"""Tests for loading the job dimension from CSV files, each parsed using its own header."""

from __future__ import annotations

import gzip

import pytest

from tests.support import counting_rows, collect_values
from tracklytics.schema import JOB_DIMENSION_SCHEMA
from tracklytics.session import using_settings
from tracklytics.sources.dataset import read_table
from tracklytics.sources.job_csv import read_export

HEADER = "job_id,group_id,campaign_id,company_id\n"


@pytest.fixture
def export(tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    return export_dir


def test_every_file_is_loaded_or_rejected_without_shuffling_data_rows(spark, export):
    (export / "_old").mkdir()
    for name in ("a.csv", "_b.csv", ".c.csv", "_old/d.csv"):
        (export / name).write_text(HEADER + "J1,G1,K1,C1\n" * 1000)
    for name in ("empty.csv", "_SUCCESS"):
        (export / name).touch()
    (export / "empty.csv.gz").write_bytes(gzip.compress(b""))
    with counting_rows(spark) as counts:
        parsed = read_export(spark, str(export))
        assert collect_values(parsed.listings, "file_name") == ["a.csv"] * 1000
    assert counts["shuffled"] < 10
    expected_rejected = [".c.csv", "_b.csv", "d.csv", "empty.csv", "empty.csv.gz"]
    assert collect_values(parsed.refused_files, "file_name") == expected_rejected


def test_large_file_is_split_across_tasks(spark, export):
    job_ids = [f"J{i:04}" for i in range(1000)]
    (export / "large.csv").write_text(
        HEADER + "".join(f"{job_id},G,K,C\n" for job_id in job_ids)
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert (
            collect_values(read_export(spark, str(export)).listings, "job_id")
            == job_ids
        )
