"""Tests comparing skew-aware operators with plain Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, groupby, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import df_from_tuples, utc, collect_values
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.ordered import (
    as_of_join,
    with_lag,
    with_rolling_sum,
    with_running_aggregates,
)
from tracklytics.operators.overlap import compute_pairwise_overlaps, find_most_similar
from tracklytics.operators.quantiles import exact_quantiles
from tracklytics.operators.runs import find_equal_value_runs

START = utc("1969-12-31 20:00")


@pytest.fixture(scope="module")
def timeline() -> list[tuple]:
    """Return sorted ``(key, ts, value)`` rows that span the Unix epoch and have one hot key."""
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["b", ""]
    key_minutes = {(rng.choice(keys), rng.randrange(600)) for _ in range(400)} | {
        ("alone", 0)
    }
    return [
        (
            key,
            START + timedelta(minutes=minute),
            int(minute // 150 != 1 and rng.random() < 0.2),
        )
        for key, minute in sorted(key_minutes)
    ]


@pytest.fixture
def rows(spark, timeline):
    return df_from_tuples(
        spark, timeline, "key string, ts timestamp, value bigint"
    ).repartition(3)


def group_by_key(timeline) -> dict[str, list[tuple]]:
    return {
        key: [row[1:] for row in group]
        for key, group in groupby(timeline, lambda r: r[0])
    }


def test_lag_spans_time_buckets(rows, timeline):
    result_df = with_lag(rows, ["key"], F.date_trunc("hour", "ts"), ["ts"], F.col("ts"))
    expected = [
        (key, ts, group[i - 1][0] if i else None)
        for key, group in group_by_key(timeline).items()
        for i, (ts, _) in enumerate(group)
    ]
    assert collect_values(result_df, "key", "ts", "previous") == expected


def test_running_sum_spans_time_buckets(rows, timeline):
    result_df = with_running_aggregates(
        rows, ["key"], F.date_trunc("hour", "ts"), "ts", {"value": F.sum}
    )
    expected = [
        (key, ts, sum(value for other_ts, value in group if other_ts <= ts))
        for key, group in group_by_key(timeline).items()
        for ts, _ in group
    ]
    assert collect_values(result_df, "key", "ts", "value") == expected


def test_rolling_sum_excludes_lower_bound(rows, timeline):
    lookback = timedelta(minutes=7)
    expected = [
        (key, ts, sum(ts - lookback < other_ts <= ts for other_ts, _ in group))
        for key, group in group_by_key(timeline).items()
        for ts, _ in group
    ]
    result_df = with_rolling_sum(rows, ["key"], lookback.seconds, F.lit(1))
    assert collect_values(result_df, "key", "ts", "recent") == expected


def test_as_of_join_includes_both_bounds(rows, timeline):
    lookback, expected = timedelta(minutes=70), []
    for key, group in group_by_key(timeline).items():
        for ts, _ in group:
            matches = [
                other_ts
                for other_ts, value in group
                if value and ts - lookback <= other_ts <= ts
            ]
            expected.append((key, ts, len(matches), max(matches, default=None)))
    joined_df = as_of_join(
        rows, rows.filter("value = 1"), ["key"], lookback.seconds, F.col("ts")
    )
    assert collect_values(joined_df, "key", "ts", "candidates", "latest") == expected


def test_equal_value_runs_span_hourly_buckets(rows, timeline):
    expected = []
    for key, group in group_by_key(timeline).items():
        runs = [list(run) for _, run in groupby(group, lambda row: row[1])]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        for run_no, (run, next_start) in enumerate(
            zip(runs, next_starts, strict=True), start=1
        ):
            expected.append((key, run_no, run[0][0], next_start, len(run)))
    result_df = find_equal_value_runs(rows, ["key"], [], "value")
    assert (
        collect_values(
            result_df, "key", "run_no", "started_at", "next_started_at", "length"
        )
        == expected
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(5)
    values_by_key = {
        "wide": [rng.randrange(-(10**12), 10**12) for _ in range(301)],
        "tied": [rng.choice([-4097, -4096, 0, 4095, 4096]) for _ in range(200)],
        None: [1, 2],
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    result_df = exact_quantiles(
        df_from_tuples(spark, rows, "key string, v bigint"), ["key"], "v", percentiles
    )
    assert {
        row[0]: list(row[1:]) for row in collect_values(result_df, "key", *percentiles)
    } == {
        key: [
            sorted(values)[math.ceil(len(values) * p / 100) - 1]
            for p in percentiles.values()
        ]
        for key, values in values_by_key.items()
    }


@pytest.fixture(scope="module")
def audiences() -> dict[str, set[str]]:
    """Map items to members. Most members view a few items; crawlers view many, and one views all."""
    rng = random.Random(7)
    items = [f"J{n:02}" for n in range(40)]
    members_by_item = defaultdict(set)
    item_counts = [rng.randrange(1, 5) for _ in range(45)] + [12, 20, 25, 30, 40]
    for member, item_count in enumerate(item_counts):
        for item in rng.sample(items, item_count):
            members_by_item[item].add(f"V{member}")
    return dict(sorted(members_by_item.items()))


@pytest.fixture
def memberships(spark, audiences):
    pairs = [
        (item, member) for item, members in audiences.items() for member in members
    ]
    return df_from_tuples(spark, pairs + pairs[:20], "item string, member string")


@pytest.mark.parametrize("heavy_items", [0, 5, 1000])
def test_most_similar_is_exact_for_any_heavy_member_threshold(
    memberships, audiences, heavy_items
):
    candidates = defaultdict(list)
    for a, b in permutations(audiences, 2):
        overlap = len(audiences[a] & audiences[b])
        if overlap >= 2:
            candidates[a].append(
                (-overlap / len(audiences[a] | audiences[b]), -overlap, b)
            )
    expected = [
        (a, rank, b, -negated_overlap)
        for a, item_candidates in candidates.items()
        for rank, (_, negated_overlap, b) in enumerate(
            sorted(item_candidates)[:3], start=1
        )
    ]
    result_df = find_most_similar(memberships, 3, heavy_items)
    assert collect_values(result_df, "a", "rank_no", "b", "shared") == expected


def test_pairwise_overlaps_count_light_and_heavy_members(memberships, audiences):
    expected = [
        (a, b, len(audiences[a] & audiences[b])) for a, b in combinations(audiences, 2)
    ]
    assert (
        collect_values(
            compute_pairwise_overlaps(memberships, heavy_items=5), "a", "b", "shared"
        )
        == expected
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(
            df_from_tuples(spark, [], "key int"),
            df_from_tuples(spark, [], "key bigint"),
            ["key"],
        )
