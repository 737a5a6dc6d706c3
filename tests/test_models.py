"""Tests for model quality on holdout data, data leakage and edge-case scoring."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    event,
    df_from_dicts,
    run_sql_with_views,
    collect_rows,
    utc,
    collect_values,
    write_dataset,
)
from tracklytics.models.anomalies import visitor_anomaly_scores
from tracklytics.models.forecast import click_forecast, forecast_week
from tracklytics.models.propensity import (
    DATASET_HOLDOUT_START,
    conversion_model,
    qualification_model,
    score_applications,
    score_clicks,
)
from tracklytics.models.recommendations import job_recommendations
from tracklytics.models.segments import job_segments, segment_jobs
from tracklytics.schema import STORED_EVENT_SCHEMA
from tracklytics.sources.dataset import read_events

HOLDOUT_PREDICATE = "ts >= TIMESTAMP '2025-03-24 00:00:00'"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize(
    ("model", "outcome", "data"),
    [
        (conversion_model, "converted", "sample_dir"),
        (conversion_model, "converted", "large_dir"),
        (qualification_model, "is_qualified", "large_dir"),
    ],
)
def test_propensity_models_meet_auc_and_calibration_thresholds(
    spark, request, model, outcome, data
):
    scored_pdf = pd.DataFrame(collect_rows(model(spark, request.getfixturevalue(data))))
    assert roc_auc(scored_pdf[outcome], scored_pdf.probability) >= 0.65
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf[outcome].mean(), abs=0.03
    )


def test_holdout_clicks_are_labelled_and_scored_without_leakage(spark, awkward_dir):
    expected_sql = f"""
        SELECT event_date, ts, job_id, uid,
               EXISTS (FROM store a WHERE a.custom_track = 'conversion' AND a.uid = c.uid
                       AND a.job_id = c.job_id AND a.ts BETWEEN c.ts AND c.ts + INTERVAL 1 DAY
               ) AS converted
        FROM visitor_clicks c WHERE {HOLDOUT_PREDICATE}"""
    scored_df = conversion_model(spark, awkward_dir)
    assert_same_rows(
        scored_df.drop("probability"), run_sql_with_views(awkward_dir, expected_sql)
    )
    assert all(
        0 < probability < 1 for probability in collect_values(scored_df, "probability")
    )
    no_holdout_labels_df = read_events(spark, awkward_dir).where(
        f"custom_track = 'click' OR NOT {HOLDOUT_PREDICATE}"
    )
    rescored_df = score_clicks(no_holdout_labels_df, DATASET_HOLDOUT_START)
    assert_same_rows(rescored_df.drop("converted"), scored_df.drop("converted"))


def test_flipping_holdout_labels_does_not_change_probabilities(spark, awkward_dir):
    flip_label_sql = (
        "decode(custom_track, 'qualified', 'unqualified', 'unqualified', 'qualified')"
    )
    flipped_df = read_events(spark, awkward_dir).withColumn(
        "custom_track",
        F.expr(f"IF({HOLDOUT_PREDICATE}, {flip_label_sql}, custom_track)"),
    )
    rescored_df = score_applications(flipped_df, DATASET_HOLDOUT_START)
    restored_df = rescored_df.withColumn("is_qualified", ~F.col("is_qualified"))
    assert_same_rows(restored_df, qualification_model(spark, awkward_dir))


def test_single_class_training_data_falls_back_to_base_rate(spark):
    events = [
        event(day, kind="qualified")
        for day in ("2025-03-03", "2025-03-04", "2025-03-25")
    ]
    scored_df = score_applications(
        df_from_dicts(spark, events, STORED_EVENT_SCHEMA), DATASET_HOLDOUT_START
    )
    assert collect_values(scored_df, "probability") == [0.75]


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    forecast_pdf = pd.DataFrame(collect_rows(click_forecast(spark, large_dir)))
    squared_errors = (
        forecast_pdf[["predicted_clicks", "baseline_clicks"]].sub(
            forecast_pdf.actual_clicks, axis=0
        )
        ** 2
    )
    assert (
        squared_errors.predicted_clicks.sum()
        <= 0.7 * squared_errors.baseline_clicks.sum()
    )


def test_forecast_covers_every_hour_without_leakage(spark, awkward_dir):
    expected_sql = """
        SELECT p.publisher AS publisher_id, h::DATE AS dates, hour(h)::INTEGER AS hours,
               count(c.ts) AS actual_clicks, p.past / 504 AS baseline_clicks
        FROM (SELECT publisher, count(*) AS past,
                     unnest(range(DATE '2025-03-24', DATE '2025-03-31', INTERVAL 1 HOUR)) AS h
              FROM store_clicks WHERE dates BETWEEN '2025-03-03' AND '2025-03-23'
              GROUP BY publisher) p
        LEFT JOIN store_clicks c ON c.publisher = p.publisher AND date_trunc('hour', c.ts) = h
        GROUP BY p.publisher, h, p.past"""
    forecast_df = click_forecast(spark, awkward_dir)
    assert_same_rows(
        forecast_df.drop("predicted_clicks"),
        run_sql_with_views(awkward_dir, expected_sql),
    )
    assert all(
        0 <= clicks < math.inf
        for clicks in collect_values(forecast_df, "predicted_clicks")
    )
    train_df = read_events(spark, awkward_dir).where(f"NOT {HOLDOUT_PREDICATE}")
    train_only_forecast_df = forecast_week(train_df, date(2025, 3, 24))
    assert_same_rows(
        train_only_forecast_df.drop("actual_clicks"), forecast_df.drop("actual_clicks")
    )


def jobs_by_visitor(data_dir: str, predicate: str) -> dict[str, set[str]]:
    query = f"SELECT uid, list(job_id) AS jobs FROM visitor_clicks WHERE {predicate} GROUP BY 1"
    return {row["uid"]: set(row["jobs"]) for row in run_sql_with_views(data_dir, query)}


def collect_recommendations(spark, data_dir: str) -> dict[str, list[dict]]:
    by_visitor = defaultdict(list)
    for row in sorted(
        collect_rows(job_recommendations(spark, data_dir)), key=lambda r: r["rank_no"]
    ):
        by_visitor[row["uid"]].append(row)
    return by_visitor


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    seen = jobs_by_visitor(large_dir, f"NOT {HOLDOUT_PREDICATE}")
    recs = collect_recommendations(spark, large_dir)
    visitor_counts = Counter(job for jobs in seen.values() for job in jobs)
    popular_jobs = sorted(visitor_counts, key=lambda job: (-visitor_counts[job], job))
    hits = baseline_hits = 0
    for uid, holdout_jobs in jobs_by_visitor(large_dir, HOLDOUT_PREDICATE).items():
        if uid in seen:
            hits += any(rec["job_id"] in holdout_jobs for rec in recs[uid])
            unseen_jobs = (job for job in popular_jobs if job not in seen[uid])
            baseline_hits += not holdout_jobs.isdisjoint(islice(unseen_jobs, 10))
    assert hits > 1.1 * baseline_hits > 0


def test_recommends_up_to_ten_unseen_jobs_per_visitor(spark, awkward_dir):
    seen = jobs_by_visitor(awkward_dir, f"NOT {HOLDOUT_PREDICATE}")
    all_jobs = set().union(*seen.values())
    recs = collect_recommendations(spark, awkward_dir)
    assert set(recs) <= set(seen)
    for uid, seen_jobs in seen.items():
        jobs, scores = (
            [rec[name] for rec in recs[uid]] for name in ("job_id", "score")
        )
        assert (
            len(jobs)
            == len(set(jobs) & (all_jobs - seen_jobs))
            == min(10, len(all_jobs - seen_jobs))
        )
        assert [rec["rank_no"] for rec in recs[uid]] == list(range(1, len(jobs) + 1))
        assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_segments_form_compact_clusters(spark, request, data):
    jobs_pdf = pd.DataFrame(
        collect_rows(job_segments(spark, request.getfixturevalue(data)))
    )
    features = np.column_stack(
        [np.log(jobs_pdf.clicks), jobs_pdf.mean_bid, jobs_pdf.conversion_rate]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(jobs_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[jobs_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == jobs_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[jobs_pdf.index, jobs_pdf.segment].sum()
        <= 0.6 * (features**2).sum()
    )


def test_segment_features_match_reference_sql(spark, awkward_dir):
    expected_sql = """
        SELECT job_id, count(*) FILTER (custom_track = 'click') AS clicks,
               coalesce(avg(amount) FILTER (custom_track = 'click'), 0) AS mean_bid,
               count(*) FILTER (custom_track = 'conversion') / clicks AS conversion_rate
        FROM store GROUP BY job_id HAVING clicks >= 10"""
    assert_same_rows(
        job_segments(spark, awkward_dir).drop("segment"),
        run_sql_with_views(awkward_dir, expected_sql),
    )


def test_jobs_with_identical_features_share_a_segment(spark):
    clicks = [
        event(f"2025-03-03 10:0{n}", job, bid="0.1")
        for job in "ABCDE"
        for n in range(10)
    ]
    assert (
        collect_values(
            segment_jobs(df_from_dicts(spark, clicks, STORED_EVENT_SCHEMA)), "segment"
        )
        == [0] * 5
    )


def test_synthetic_bots_get_highest_anomaly_scores(spark, tmp_path):
    rng, start = random.Random(2), utc("2025-03-03")

    def make_clicks(
        uid: str, count: int, interval_seconds: int, num_jobs: int
    ) -> list[dict]:
        first_ts = start + timedelta(microseconds=rng.randrange(10**11))
        timestamps = [
            first_ts + timedelta(seconds=interval_seconds * n) for n in range(count)
        ]
        return [event(ts, f"J{rng.randrange(num_jobs)}", uid=uid) for ts in timestamps]

    human_clicks = [
        c
        for n in range(300)
        for c in make_clicks(f"V{n}", rng.randrange(1, 9), 200, 50)
    ]
    bot_clicks = make_clicks("burst", 40, 1, 2) + make_clicks("steady", 90, 3600, 1)
    bot_clicks += make_clicks("crawl", 200, 9, 999)
    data_dir = write_dataset(tmp_path, tracking_store=human_clicks + bot_clicks)
    ranking = collect_values(
        visitor_anomaly_scores(spark, data_dir), "anomaly_score", "uid"
    )
    assert {uid for _, uid in ranking[-3:]} == {"burst", "steady", "crawl"}


def test_every_visitor_gets_a_finite_anomaly_score(spark, awkward_dir):
    scores_df = visitor_anomaly_scores(spark, awkward_dir)
    visitors = run_sql_with_views(
        awkward_dir, "SELECT DISTINCT uid FROM store WHERE uid IS NOT NULL"
    )
    assert_same_rows(scores_df.select("uid"), visitors)
    assert all(
        0 <= score < math.inf for score in collect_values(scores_df, "anomaly_score")
    )
