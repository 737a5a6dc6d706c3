"""Segment jobs by volume, price and conversion rate, so that bids can be set per segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    bid_amount,
    click_and_conversion_counts,
    is_event_type,
)
from tracklytics.session import materialize_with_metrics
from tracklytics.sources.dataset import read_events

_SEED = 7
# A standard deviation this small relative to the mean is rounding error in a constant feature.
_MIN_STDDEV = 1e-12


def segment_jobs(
    events: DataFrame, num_segments: int = 4, min_clicks: int = 10
) -> DataFrame:
    """Run k-means on log clicks, mean bid and conversion rate for jobs with ``min_clicks`` or more."""
    features = {
        "volume": F.log("clicks"),
        "price": F.col("mean_bid"),
        "rate": F.col("conversion_rate"),
    }
    mean_bid = F.coalesce(
        F.avg(F.when(is_event_type("click"), bid_amount())), F.lit(0.0)
    )
    jobs, stats = materialize_with_metrics(
        events.filter(is_event_type("click", "conversion"))
        .groupBy("job_id")
        .agg(*click_and_conversion_counts(), mean_bid.alias("mean_bid"))
        .filter(F.col("clicks") >= min_clicks)
        .selectExpr(
            "job_id", "clicks", "mean_bid", "conversions / clicks AS conversion_rate"
        ),
        jobs=F.count("*"),
        **{f"{name}_mean": F.avg(feature) for name, feature in features.items()},
        **{
            f"{name}_spread": F.stddev_pop(feature)
            for name, feature in features.items()
        },
    )
    if stats["jobs"] == 0:
        return jobs.withColumn("segment", F.lit(0))
    standardized = []
    for name, feature in features.items():
        mean = stats[f"{name}_mean"]
        stddev = stats[f"{name}_spread"]
        has_variance = stddev > _MIN_STDDEV * abs(mean)
        standardized.append((feature - mean) / stddev if has_variance else F.lit(0.0))
    job_features = jobs.withColumn("features", array_to_vector(F.array(*standardized)))
    kmeans = KMeans(
        k=num_segments, seed=_SEED, maxIter=50, tol=5e-3, predictionCol="segment"
    )
    return kmeans.fit(job_features).transform(job_features).drop("features")


def job_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the jobs with at least ten clicks into four segments."""
    return segment_jobs(read_events(spark, data_dir))
