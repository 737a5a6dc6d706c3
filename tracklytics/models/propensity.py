"""Propensity models for click-to-application conversion and application qualification.

Each model has two stages. A logistic regression on hashed categorical features learns the channel
effect: publisher, source, device and price. A per-job effect is then added, shrunk towards zero
for jobs with few examples. Job effects are kept in DataFrames, so the regression's network traffic
doesn't grow with the number of jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import bid_amount, has_visitor, is_event_type
from tracklytics.functions.numbers import sum_or_zero, sum_columns
from tracklytics.functions.times import DAY, as_utc, time_bucket, is_within_seconds
from tracklytics.operators.joins import lookup_join
from tracklytics.schema import EVENT_KEY
from tracklytics.session import materialize, materialize_with_metrics, new_scratch_path
from tracklytics.sources.dataset import read_events

DATASET_HOLDOUT_START = datetime(2025, 3, 24, tzinfo=timezone.utc)

CLICK_CHANNEL_COLUMNS = ("publisher_id", "utm_source", "md", "bid_band")
APPLICATION_CHANNEL_COLUMNS = ("publisher_id", "utm_source", "bid_band")

# Inverse variance of the Gaussian prior on each effect; shrinks rare categories towards the mean.
_PRIOR_PRECISION = 5.0
# Number of examples at which a job's observed rate has the same weight as its channels' rate.
_PRIOR_EXAMPLES = 30
_NUM_HASHED_FEATURES = 2**14


def _sigmoid(log_odds_col: str) -> Column:
    return 1 / (1 + F.exp(-F.col(log_odds_col)))


@dataclass(frozen=True)
class PropensityModel:
    """A fitted model. Falls back to ``base_rate`` unless the training data has both classes."""

    base_rate: float
    hasher: FeatureHasher | None = None
    regression: LogisticRegressionModel | None = None
    job_effects: DataFrame | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` to a DataFrame with ``job_id`` and the model's channel columns."""
        if self.regression is None:
            return df.withColumn("probability", F.lit(self.base_rate))
        scored = self.regression.transform(self.hasher.transform(df)).select(
            *df.columns, vector_to_array("rawPrediction")[1].alias("log_odds")
        )
        if self.job_effects is not None:
            scored = lookup_join(scored, self.job_effects, ["job_id"], "left")
            scored = scored.withColumn("log_odds", F.expr("log_odds + nvl(effect, 0)"))
        return scored.select(*df.columns, _sigmoid("log_odds").alias("probability"))


def fit_propensity(
    examples: DataFrame, channel_cols: Sequence[str], label_col: str
) -> PropensityModel:
    """Fit a model of the boolean ``label_col`` on the string ``channel_cols`` and ``job_id``."""
    counts, metrics = materialize_with_metrics(
        examples.groupBy("job_id", *channel_cols).agg(
            F.count("*").alias("examples"), F.count_if(label_col).alias("positives")
        ),
        examples=sum_or_zero("examples"),
        positives=sum_or_zero("positives"),
    )
    base_rate = (metrics["positives"] + 1) / (metrics["examples"] + 2)
    if not 0 < metrics["positives"] < metrics["examples"]:
        return PropensityModel(base_rate)
    hasher = FeatureHasher(
        inputCols=list(channel_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    model = PropensityModel(
        base_rate, hasher, _fit_channel_model(counts, hasher, metrics["examples"])
    )
    return replace(
        model, job_effects=materialize(_estimate_job_effects(model.score(counts)))
    )


def _estimate_job_effects(scored_counts: DataFrame) -> DataFrame:
    """Return the log odds ratio of each job's smoothed rate to the channel model's prediction."""
    expected = F.expr("sum(examples * probability) / sum(examples)")
    observed = (F.sum("positives") + _PRIOR_EXAMPLES * expected) / (
        F.sum("examples") + _PRIOR_EXAMPLES
    )
    odds_ratio = F.try_divide(observed * (1 - expected), expected * (1 - observed))
    return scored_counts.groupBy("job_id").agg(F.log(odds_ratio).alias("effect"))


def _fit_channel_model(
    counts: DataFrame, hasher: FeatureHasher, example_count: int
) -> LogisticRegressionModel:
    """Fit the logistic regression on one weighted row per channel and label."""
    channel_cols = hasher.getInputCols()
    label_weights = F.expr(
        "stack(2, 1D, positives, 0D, examples - positives) AS (label, weight)"
    )
    totals = counts.groupBy(*channel_cols).agg(*sum_columns("examples", "positives"))
    weighted = materialize(
        totals.select(*channel_cols, label_weights).filter("weight > 0")
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / example_count,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    # Save and reload to drop the training summary, whose session can't be serialized to executors.
    model_path = new_scratch_path(counts.sparkSession, "model")
    regression.fit(hasher.transform(weighted)).save(model_path)
    return LogisticRegressionModel.load(model_path)


def _with_bid_band(events: DataFrame) -> DataFrame:
    """Add ``bid_band``, a categorical log-scale bin of the bid with two bins per doubling."""
    amount = bid_amount()
    band = F.floor(2 * F.log2(F.when(amount > 0, amount)))
    return events.withColumn("bid_band", band.cast("string"))


def label_clicks(events: DataFrame, horizon: int = DAY) -> DataFrame:
    """Label each visitor click with whether it ``converted`` on its job within ``horizon`` seconds.

    With time buckets of that length, only the last application in the click's bucket and the first
    in the next one matter. Each click therefore joins to at most one aggregated row, however often
    the visitor applies.
    """
    join_keys = ["uid", "job_id", "slot"]
    bucket = time_bucket("ts", horizon)
    ts = F.col("ts")
    visitor_events = events.filter(has_visitor())
    applications = (
        visitor_events.filter(is_event_type("conversion"))
        .withColumn("slot", F.explode(F.array(bucket - 1, bucket)))
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(bucket == F.col("slot"), ts)).alias("last_in_slot"),
            F.min(F.when(bucket > F.col("slot"), ts)).alias("first_in_next"),
        )
    )
    converted = (F.col("last_in_slot") >= ts) | is_within_seconds(
        ts, "first_in_next", horizon
    )
    clicks = visitor_events.filter(is_event_type("click")).withColumn("slot", bucket)
    return (
        lookup_join(clicks, applications, join_keys, "left")
        .withColumn("converted", converted.eqNullSafe(True))
        .drop("slot", "last_in_slot", "first_in_next")
    )


def score_clicks(events: DataFrame, holdout_start: datetime) -> DataFrame:
    """Score clicks from ``holdout_start`` on, training on clicks whose labels were final by then."""
    start = as_utc(holdout_start)
    clicks = _with_bid_band(label_clicks(events))
    clicks = clicks.select(*EVENT_KEY, "uid", "converted", *CLICK_CHANNEL_COLUMNS)
    training_clicks = clicks.filter(F.col("ts") < start - timedelta(seconds=DAY))
    model = fit_propensity(training_clicks, CLICK_CHANNEL_COLUMNS, "converted")
    return model.score(clicks.filter(F.col("ts") >= start)).drop(*CLICK_CHANNEL_COLUMNS)


def score_applications(events: DataFrame, holdout_start: datetime) -> DataFrame:
    """Score applications reviewed from ``holdout_start`` on, training on earlier outcomes."""
    labeled = _with_bid_band(
        events.filter(is_event_type("qualified", "unqualified"))
    ).select(
        *EVENT_KEY,
        *APPLICATION_CHANNEL_COLUMNS,
        is_event_type("qualified").alias("is_qualified"),
    )
    is_training = F.col("ts") < as_utc(holdout_start)
    model = fit_propensity(
        labeled.filter(is_training), APPLICATION_CHANNEL_COLUMNS, "is_qualified"
    )
    scored = model.score(labeled.filter(~is_training))
    return scored.select(*EVENT_KEY, "publisher_id", "is_qualified", "probability")


def conversion_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DATASET_HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each holdout click leads to an application within a day."""
    return score_clicks(read_events(spark, data_dir), holdout_start)


def qualification_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DATASET_HOLDOUT_START
) -> DataFrame:
    """Predict each holdout application's qualification probability from its channel and job."""
    return score_applications(read_events(spark, data_dir), holdout_start)
