"""Job similarity and ranking based on visitor clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import has_visitor, is_event_type
from tracklytics.functions.numbers import sum_columns
from tracklytics.operators.graph import page_rank
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.ordered import with_bounded_lag
from tracklytics.operators.overlap import find_most_similar
from tracklytics.operators.sessions import SESSION_GAP
from tracklytics.session import materialize
from tracklytics.sources.dataset import read_events


def find_jobs_with_similar_audiences(events: DataFrame, n: int = 5) -> DataFrame:
    """Find each job's ``n`` most similar jobs by Jaccard similarity of their clicking visitors."""
    audiences = events.filter(is_event_type("click") & has_visitor()).select(
        "job_id", "uid"
    )
    return find_most_similar(audiences.toDF("item", "member"), n).selectExpr(
        "a AS job_id",
        "rank_no",
        "b AS similar_job_id",
        "shared AS shared_visitors",
        "jaccard",
    )


def navigation_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for clicked jobs over job-to-job transitions within a session."""
    clicks = events.filter(is_event_type("click") & has_visitor())
    job = F.col("job_id")
    previous_job = F.col("previous")
    # Keep non-transition clicks with a null source so that every node appears as a target.
    inbound_counts = materialize(
        with_bounded_lag(clicks, ["uid"], SESSION_GAP, ["job_id", "event_date"], job)
        .groupBy(
            F.when(previous_job != job, previous_job).alias("source"),
            job.alias("target"),
        )
        .agg(F.count_if(previous_job != job).alias("moves"))
    )
    transitions = inbound_counts.filter("source IS NOT NULL")
    nodes = materialize(
        inbound_counts.selectExpr(
            "target AS node", "moves AS moves_in", "0 AS moves_out"
        )
        .union(transitions.selectExpr("source", "0", "moves"))
        .groupBy("node")
        .agg(*sum_columns("moves_in", "moves_out"))
    )
    edges = materialize(
        lookup_join(
            transitions, nodes.withColumnRenamed("node", "source"), ["source"]
        ).selectExpr("source", "target", "moves / moves_out AS share")
    )
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "job_id"
    )


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's five most similar jobs by audience overlap."""
    return find_jobs_with_similar_audiences(read_events(spark, data_dir))


def job_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank jobs by PageRank over the visitor navigation graph."""
    return navigation_rank(read_events(spark, data_dir))
