"""Replay archived topic records through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.times import as_utc, from_micros
from tracklytics.session import new_scratch_path
from tracklytics.sources.dataset import table_path
from tracklytics.sources.topic import EARLIEST, FolderTopic
from tracklytics.streaming.job import MaterializedTableJob, TopicJob


def open_archived_topic(
    spark: SparkSession, data_dir: str, paced: bool = True
) -> FolderTopic:
    """Open a dataset's archived records as a topic, reading them in place."""
    return FolderTopic(spark, table_path(data_dir, "topic_records"), paced)


def run_backfill(
    job_factory: Callable[[SparkSession, str], MaterializedTableJob],
    spark: SparkSession,
    data_dir: str,
    paced: bool = True,
) -> DataFrame:
    """Run a new job over all of a dataset's topic records and return its result."""
    base_path = new_scratch_path(spark, "live")
    job = job_factory(spark, f"{base_path}/table")
    job.catch_up(
        open_archived_topic(spark, data_dir, paced), f"{base_path}/checkpoint", EARLIEST
    )
    return job.read()


def split_by_arrival(
    archive: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split records by ``appended_at`` into ``len(cutoffs) + 1`` start-inclusive intervals."""
    boundary_filters = [
        F.lit(True),
        *[F.col("appended_at") >= as_utc(cutoff) for cutoff in cutoffs],
        F.lit(False),
    ]
    return [
        archive.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(boundary_filters)
    ]


def simulate_topic_arrivals(
    archive: DataFrame, portions: int = 2
) -> Iterator[FolderTopic]:
    """Append ``archive`` to a new topic in roughly equal chunks, yielding the topic after each."""
    quantiles = [i / portions for i in range(portions)]
    chunk_starts = archive.agg(
        F.percentile_approx(F.unix_micros("appended_at"), quantiles)
    ).first()[0]
    cutoffs = [from_micros(start) for start in sorted(set(chunk_starts or ()))[1:]]
    spark = archive.sparkSession
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"), paced=False)
    for records in split_by_arrival(archive, cutoffs):
        topic.append(records)
        yield topic


def replay(job: TopicJob, archive: DataFrame, portions: int = 2) -> None:
    """Replay ``archive`` through ``job`` in arrival order, in up to ``portions`` micro-batches.

    Like a scheduled consumer, the job stops after each micro-batch and resumes using only its
    checkpoint and tables.
    """
    checkpoint = new_scratch_path(archive.sparkSession, "checkpoint")
    for topic in simulate_topic_arrivals(archive, portions):
        job.catch_up(topic, checkpoint, EARLIEST)
