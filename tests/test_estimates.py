"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    event,
    run_sql_with_views,
    collect_rows,
    utc,
    write_dataset,
)
from tracklytics.reports import estimates
from tracklytics.sources.dataset import read_events, read_jobs


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write two days of clicks with visitor, job and bid cardinality too high to sketch exactly."""
    rng = random.Random(11)
    clicks = [
        event(
            utc("2025-03-03") + timedelta(seconds=4 * n),
            f"J{int(rng.paretovariate(0.15))}",
            uid=f"V{rng.randrange(30_000)}",
            bid=f"{rng.lognormvariate(0, 1):.4f}",
        )
        for n in range(43_200)
    ]
    listings = [
        {"job_id": job, "company_id": "C1"} for job in {c["job_id"] for c in clicks}
    ]
    output_dir = tmp_path_factory.mktemp("crowded")
    return write_dataset(output_dir, tracking_store=clicks, job_table=listings)


@pytest.fixture(params=["awkward_dir", "crowded_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_reach(actual: list[dict], expected: list[dict]) -> None:
    """Assert that reach (the last column) is within 5% or 2 and all other columns match exactly."""
    estimated_reach, exact_reach = (
        {tuple(row.values())[:-1]: tuple(row.values())[-1] for row in rows}
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    assert estimated_reach == pytest.approx(exact_reach, rel=0.05, abs=2)


def test_campaign_reach(spark, data_dir):
    reference_sql = """SELECT campaign, date_trunc('week', ts)::DATE, count(*), count(DISTINCT uid)
                  FROM store_clicks GROUP BY ALL"""
    actual = collect_rows(estimates.approx_campaign_reach(spark, data_dir))
    assert_close_reach(actual, run_sql_with_views(data_dir, reference_sql))


def test_rolling_reach(spark, data_dir):
    reference_sql = """
        WITH owned AS (SELECT company_id, dates, uid FROM visitor_clicks JOIN links USING (job_id))
        SELECT d.company_id, d.dates, count(*), count(DISTINCT uid)
        FROM (SELECT DISTINCT company_id, dates FROM owned) d JOIN owned o
          ON o.company_id = d.company_id AND d.dates - o.dates BETWEEN 0 AND 6
        GROUP BY ALL"""
    actual = collect_rows(estimates.approx_rolling_reach(spark, data_dir))
    assert_close_reach(actual, run_sql_with_views(data_dir, reference_sql))


def test_incremental_reach_sketches_match_batch_result(spark, tmp_path, awkward_dir):
    sketch_table = estimates.ReachSketchTable(spark, str(tmp_path))
    for predicate in ("hash(ts) < 0", "hash(ts) >= 0"):
        sketch_table.add(
            read_events(spark, awkward_dir).filter(predicate),
            read_jobs(spark, awkward_dir),
        )
    assert_same_rows(
        sketch_table.trailing_week(), estimates.approx_rolling_reach(spark, awkward_dir)
    )


def test_bid_quantiles(spark, data_dir):
    reference_sql = """
        SELECT publisher, date_trunc('week', ts)::DATE AS week, list_sort(list(amount)) AS bids
        FROM store_clicks WHERE amount IS NOT NULL GROUP BY ALL"""
    expected = {
        (row["publisher"], row["week"]): row["bids"]
        for row in run_sql_with_views(data_dir, reference_sql)
    }
    for row in collect_rows(estimates.approx_bid_quantiles(spark, data_dir)):
        bids = expected.pop((row["publisher_id"], row["week_start"]))
        assert (row["bids"], row["min_bid"], row["max_bid"]) == (
            len(bids),
            bids[0],
            bids[-1],
        )
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in bids
            assert bisect_left(bids, row[column]) / len(bids) <= quantile + 0.005
            assert bisect_right(bids, row[column]) / len(bids) >= quantile - 0.005
    assert not expected


def test_heavy_hitter_jobs(spark, data_dir):
    clicks_by_day = defaultdict(Counter)
    for row in run_sql_with_views(data_dir, "SELECT dates, job_id FROM store_clicks"):
        clicks_by_day[row["dates"]][row["job_id"]] += 1
    actual = collect_rows(estimates.approx_heavy_jobs(spark, data_dir))
    for row in actual:
        exact_clicks, total = (
            clicks_by_day[row["dates"]][row["job_id"]],
            clicks_by_day[row["dates"]].total(),
        )
        assert row["day_clicks"] == total
        assert exact_clicks >= 0.008 * total
        assert abs(row["estimated_clicks"] - exact_clicks) <= 0.002 * total
    for day, clicks_by_job in clicks_by_day.items():
        total = clicks_by_job.total()
        heavy_hitters = {
            job for job, count in clicks_by_job.items() if count * 100 >= total
        }
        assert heavy_hitters <= {row["job_id"] for row in actual if row["dates"] == day}
