"""Tests comparing the graph and Markov algorithms with reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    event,
    collect_rows,
    df_from_tuples,
    collect_values,
    write_dataset,
)
from tracklytics.operators.graph import connected_components, two_core
from tracklytics.operators.markov import compute_removal_effects
from tracklytics.reports.attribution import channel_removal_effect
from tracklytics.reports.jobs import job_navigation_rank
from tracklytics.sources.dataset import read_events

START = object()
SUCCESS = object()
FAILURE = object()


@pytest.fixture(scope="module")
def histories(spark, awkward_dir) -> list[list[dict]]:
    """Return each visitor's events in chronological order."""
    by_visitor = defaultdict(list)
    events = collect_rows(read_events(spark, awkward_dir).filter("uid IS NOT NULL"))
    for row in sorted(events, key=lambda e: (e["ts"], e["job_id"], e["event_date"])):
        by_visitor[row["uid"]].append(row)
    return list(by_visitor.values())


def filter_by_event_type(history: list[dict], event_type: str) -> list[dict]:
    return [row for row in history if row["custom_track"] == event_type]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*pairwise(chain), *[(299, leaf) for leaf in range(200, 299)], (500, 500)]
    components_df = connected_components(df_from_tuples(spark, edges, "a int, b int"))
    actual = dict(collect_values(components_df, "node", "component"))
    assert actual == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys(range(201, 300), 200),
    }


def test_two_core_keeps_cycles_and_bridge_and_prunes_dangling_path(spark):
    def make_path(
        name: str, start: str, end: str, length: int
    ) -> list[tuple[str, str]]:
        jobs = [start, *[f"{name} job {n}" for n in range(length)], end]
        return [
            (f"{name} {n}", job)
            for n, endpoints in enumerate(pairwise(jobs))
            for job in endpoints
        ]

    core = (
        make_path("ring a", "A", "A", 1)
        + make_path("ring b", "B", "B", 3)
        + make_path("bridge", "A", "B", 20)
    )
    edges_df = df_from_tuples(
        spark, core + make_path("tail", "B", "end", 300), "uid string, job string"
    )
    assert collect_values(two_core(edges_df, "uid", "job"), "uid", "job") == sorted(
        core
    )


def test_navigation_rank_matches_reference_page_rank(spark, awkward_dir, histories):
    click_histories = [filter_by_event_type(history, "click") for history in histories]
    jobs = sorted({click["job_id"] for clicks in click_histories for click in clicks})
    transitions = np.zeros((len(jobs), len(jobs)), int)
    for a, b in (pair for clicks in click_histories for pair in pairwise(clicks)):
        if a["job_id"] != b["job_id"] and b["ts"] - a["ts"] <= timedelta(minutes=30):
            transitions[jobs.index(a["job_id"]), jobs.index(b["job_id"])] += 1
    expected = [
        {
            "job_id": job,
            "moves_in": int(in_degree),
            "moves_out": int(out_degree),
            "score": float(score),
        }
        for job, in_degree, out_degree, score in zip(
            jobs,
            transitions.sum(axis=0),
            transitions.sum(axis=1),
            reference_page_rank(transitions),
            strict=True,
        )
    ]
    assert_same_rows(job_navigation_rank(spark, awkward_dir), expected)


def test_navigation_rank_redistributes_dangling_node_scores(spark, tmp_path):
    visits = [
        ("V1", "A"),
        ("V1", "B"),
        ("V1", "A"),
        ("V1", "B"),
        ("V1", "C"),
        ("V2", "D"),
    ]
    clicks = [
        event(f"2025-03-03 10:0{n}", job, uid=uid)
        for n, (uid, job) in enumerate(visits)
    ]
    ranked_df = job_navigation_rank(
        spark, write_dataset(tmp_path, tracking_store=clicks)
    )
    transitions = np.array([[0, 2, 0, 0], [1, 0, 1, 0], [0, 0, 0, 0], [0, 0, 0, 0]])
    scores = [score for _, score in collect_values(ranked_df, "job_id", "score")]
    assert scores == pytest.approx(reference_page_rank(transitions), abs=1e-12)


def reference_page_rank(transitions: np.ndarray) -> np.ndarray:
    weights = np.where(transitions.any(axis=1, keepdims=True), transitions, 1)
    scores = np.full(len(transitions), 1 / len(transitions))
    for _ in range(20):
        scores = 0.15 / len(transitions) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return scores


def conversion_probability(paths: list[list], removed_state=None) -> float:
    """Return the Markov chain's conversion probability, dropping transitions into ``removed_state``."""
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    states = [*outgoing_counts, SUCCESS, FAILURE]
    transition_matrix = np.zeros((len(states), len(states)))
    for (source, target), count in transition_counts.items():
        if target != removed_state:
            transition_matrix[states.index(source), states.index(target)] = (
                count / outgoing_counts[source]
            )
    return float(
        np.linalg.inv(np.eye(len(states)) - transition_matrix)[states.index(START), -2]
    )


def reference_removal_effects(
    paths: list[list], state_col: str, count_col: str
) -> list[dict]:
    baseline = conversion_probability(paths)
    return [
        {
            state_col: state,
            count_col: count,
            "base_probability": baseline,
            "probability_without": conversion_probability(paths, state),
            "removal_effect": (
                1 - conversion_probability(paths, state) / baseline
                if baseline
                else None
            ),
        }
        for state, count in Counter(
            state for path in paths for state in path[1:-1]
        ).items()
    ]


def test_publisher_removal_effects_match_reference(spark, awkward_dir, histories):
    paths = []
    for history in histories:
        clicks, conversions = filter_by_event_type(
            history, "click"
        ), filter_by_event_type(history, "conversion")
        if conversions:
            clicks = [click for click in clicks if click["ts"] <= conversions[0]["ts"]]
        publishers = [
            "0" if c["publisher_id"] is None else c["publisher_id"] for c in clicks
        ]
        if publishers:
            paths.append([START, *publishers, SUCCESS if conversions else FAILURE])
    expected = reference_removal_effects(paths, "publisher_id", "touches")
    assert_same_rows(channel_removal_effect(spark, awkward_dir), expected)


@pytest.mark.parametrize("won", [["ab", "bbc", "ca"], ["ab" * 300], []])
def test_removal_effects_handle_cycles(spark, won):
    paths = [[START, *p, SUCCESS] for p in won] + [
        [START, *p, FAILURE] for p in ["a", "cab", "d"]
    ]
    transitions = [
        (None if source is START else source, target, path[-1] is SUCCESS, 1)
        for path in paths
        for source, target in pairwise(path[:-1])
    ]
    transitions_df = df_from_tuples(
        spark,
        transitions,
        "source string, target string, succeeds boolean, steps bigint",
    )
    expected = reference_removal_effects(paths, "state", "visits")
    assert_same_rows(compute_removal_effects(transitions_df), expected)
