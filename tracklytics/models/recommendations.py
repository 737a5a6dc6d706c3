"""Job recommendations from a mixture of visitor interests and global popularity.

A job's *topic* is the most frequent search term (``utm_term``) among its clicks. The model assumes
a visitor's next job is sampled by popularity, either from a topic of their previously clicked jobs
or from all jobs. The score is the resulting probability.

Within a topic, and among all jobs outside the visitor's topics, score is monotonic in popularity.
The top entries of a few ranked lists therefore contain the visitor's exact top jobs, which avoids
a cross join of visitors and jobs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import has_visitor, is_event_type
from tracklytics.functions.numbers import sum_or_zero
from tracklytics.functions.times import as_utc
from tracklytics.models.propensity import DATASET_HOLDOUT_START
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.keyed import deduplicate_by_key, top_n
from tracklytics.operators.ordered import with_running_aggregates
from tracklytics.session import materialize, materialize_with_metrics
from tracklytics.sources.dataset import read_events

# Prior strength: global popularity has the same weight as this many of the visitor's clicked jobs.
_PRIOR_JOBS = 2.0
_ALL_JOBS = "all jobs"
_TIE_BUCKETS = 256
_RANKS_PER_PAGE = 1024


def recommend_jobs(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` unclicked jobs for each visitor with at least one click."""
    clicks = events.filter(is_event_type("click") & has_visitor())
    visitor_job_pairs = clicks.select("uid", "job_id").distinct()
    interactions = materialize(
        lookup_join(visitor_job_pairs, _assign_job_topics(clicks), ["job_id"])
    )
    rankings, metrics = materialize_with_metrics(
        _rank_jobs_by_popularity(interactions),
        visits=sum_or_zero(F.when(F.col("list") == _ALL_JOBS, F.col("visitors"))),
    )
    interests = (
        _explode_candidate_lists(interactions)
        .groupBy("uid", "list")
        .agg(F.count("*").alias("own_jobs"))
    )
    is_global = F.col("list") == _ALL_JOBS
    visitor_job_counts = interests.filter(is_global).selectExpr(
        "uid", "own_jobs AS visitor_jobs"
    )
    # Over-fetch from each list to allow for jobs the visitor has already clicked.
    candidate_ranks = _explode_ranks(
        lookup_join(interests, visitor_job_counts, ["uid"]), f"own_jobs + {n}"
    )
    global_score = _PRIOR_JOBS * F.col("visitors") / max(metrics["visits"], 1)
    topic_score = F.when(is_global, 0.0).otherwise(
        F.col("own_jobs") * F.col("list_share")
    )
    score = (global_score + topic_score) / (F.col("visitor_jobs") + _PRIOR_JOBS)
    scored = lookup_join(candidate_ranks, rankings, ["list", "rank"]).select(
        "uid", "job_id", score.alias("score")
    )
    candidates = (
        scored.unionByName(
            interactions.select("uid", "job_id"), allowMissingColumns=True
        )
        .groupBy("uid", "job_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("is_seen"),
        )
        .filter("NOT is_seen")
    )
    recommendations = top_n(candidates, ["uid"], [F.desc("score"), "job_id"], n)
    return recommendations.select("uid", "rank_no", "job_id", "score")


def _assign_job_topics(clicks: DataFrame) -> DataFrame:
    """Assign each job a ``topic``. Jobs whose clicks have no search term share a default topic."""
    term_counts = clicks.groupBy("job_id", "utm_term").count()
    top_terms = deduplicate_by_key(
        term_counts, ["job_id"], [F.isnull("utm_term"), F.desc("count"), "utm_term"]
    )
    return top_terms.select(
        "job_id", F.concat_ws(":", F.lit("term"), "utm_term").alias("topic")
    )


def _explode_candidate_lists(df: DataFrame) -> DataFrame:
    return df.withColumn("list", F.explode(F.array("topic", F.lit(_ALL_JOBS))))


def _rank_jobs_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank the jobs in each ``list`` by descending popularity, avoiding a single-task sort."""
    jobs = _explode_candidate_lists(
        interactions.groupBy("job_id", "topic").agg(F.count("*").alias("visitors"))
    )
    bucket = F.struct(-F.col("visitors"), F.pmod(F.xxhash64("job_id"), _TIE_BUCKETS))
    rank_input = jobs.withColumns({"place": F.col("job_id"), "rank": F.lit(1)})
    ranked = with_running_aggregates(
        rank_input, ["list"], bucket, "place", {"rank": F.sum}
    )
    totals = jobs.groupBy("list").agg(F.sum("visitors").alias("list_visitors"))
    return lookup_join(ranked, totals, ["list"]).selectExpr(
        "list", "rank", "job_id", "visitors", "visitors / list_visitors AS list_share"
    )


def _explode_ranks(df: DataFrame, max_rank_expr: str) -> DataFrame:
    """Explode to one row per ``rank`` from 1 to ``max_rank_expr``, in pages to bound memory use."""
    pages = df.withColumn(
        "page", F.expr(f"explode(sequence(1, {max_rank_expr}, {_RANKS_PER_PAGE}))")
    )
    return pages.withColumn(
        "rank",
        F.expr(
            f"explode(sequence(page, least(page + {_RANKS_PER_PAGE - 1}, {max_rank_expr})))"
        ),
    )


def job_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DATASET_HOLDOUT_START
) -> DataFrame:
    """Recommend ten jobs per visitor, based on all clicks before ``holdout_start``."""
    return recommend_jobs(
        read_events(spark, data_dir).filter(F.col("ts") < as_utc(holdout_start))
    )
