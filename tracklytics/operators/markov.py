"""Removal effects in a first-order Markov chain of paths that end in success or failure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklytics.functions.numbers import sum_or_zero, sum_columns
from tracklytics.operators.joins import lookup_join
from tracklytics.session import materialize, materialize_with_metrics

_TOLERANCE = 1e-13


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute the overall success probability with and without each ``state``.

    ``transitions`` holds the transition count (``steps``) from ``source`` (null at the start of a
    path) to ``target``, split by whether the path ends in success (``succeeds``).

    Removing a state makes every path that enters it fail. The loss is the probability of reaching
    the state times the probability of success from there. Both derive from the fundamental matrix
    (the expected visits between all states), so one matrix covers every removal. Self-transitions
    affect neither probability and are excluded from the matrix.
    """
    success_count = F.when(F.col("succeeds"), F.col("steps"))
    is_start = F.isnull("source")
    transitions, path_counts = materialize_with_metrics(
        transitions,
        all=sum_or_zero(F.when(is_start, F.col("steps"))),
        won=sum_or_zero(F.when(is_start, success_count)),
    )
    # A successful path ends in the state where its arrivals exceed its departures by one.
    entries = F.expr("IF(source = target, 0, steps)")
    arrivals = transitions.select("target", "steps", entries, success_count)
    departures = transitions.filter(~is_start).select(
        "source", F.lit(0), F.lit(0), -success_count
    )
    count_columns = ("visits", "entries", "ends")
    states = (
        arrivals.union(departures)
        .toDF("state", *count_columns)
        .groupBy("state")
        .agg(*sum_columns(*count_columns))
    )
    states = materialize(states)

    outgoing = lookup_join(
        transitions, states.withColumnRenamed("state", "source"), ["source"]
    )
    transition_probs = outgoing.filter("source != target").selectExpr(
        "source", "target", "steps / entries"
    )
    state_stats = (
        lookup_join(
            _expected_visits(transition_probs, states),
            states.toDF("target", *count_columns),
            ["target"],
        )
        .groupBy(F.col("source").alias("state"))
        .agg(
            F.expr("sum(expected * ends / entries)").alias("success"),
            F.expr("sum(IF(source = target, expected, 0))").alias("returns"),
        )
    )
    base_prob = F.lit(path_counts["won"] / max(path_counts["all"], 1))
    remaining_prob = base_prob - F.col("entries") / path_counts["all"] / F.col(
        "returns"
    ) * F.col("success")
    prob_without = F.when(
        remaining_prob > base_prob * _TOLERANCE, F.least(remaining_prob, base_prob)
    ).otherwise(0.0)
    return states.join(state_stats, "state").select(
        "state",
        "visits",
        base_prob.alias("base_probability"),
        prob_without.alias("probability_without"),
        (1 - F.try_divide(prob_without, base_prob)).alias("removal_effect"),
    )


def _expected_visits(transition_probs: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the fundamental matrix ``expected`` = I + Q + Q^2 + ... for transition matrix Q.

    The series is evaluated by repeated squaring as (I + Q)(I + Q^2)..., so each iteration takes
    one join and doubles the path length covered.
    """
    identity = states.selectExpr("state", "state", "0D", "1D")
    matrices = transition_probs.selectExpr("*", "0D").union(identity)
    residual = {"mass": 1.0}
    while residual["mass"] >= _TOLERANCE:
        matrices = matrices.toDF("source", "target", "power", "expected")
        left_factor = matrices.filter("power > 0").selectExpr(
            "source", "target AS via", "power AS p"
        )
        products = lookup_join(
            left_factor, matrices.withColumnRenamed("source", "via"), ["via"]
        )
        matrices, residual = materialize_with_metrics(
            matrices.withColumn("power", F.lit(0.0))
            .union(products.selectExpr("source", "target", "p * power", "p * expected"))
            .groupBy("source", "target")
            .agg(*sum_columns("power", "expected")),
            mass=sum_or_zero("power"),
        )
    return matrices
