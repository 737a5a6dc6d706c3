"""Tests for query plan properties that affect scalability on large, skewed data."""

from __future__ import annotations

import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    STRESS_SPARK_CONF,
    counting_rows,
    get_physical_plan,
    collect_values,
)
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.keyed import keep_last
from tracklytics.operators.overlap import find_most_similar
from tracklytics.operators.ranges import MAX_RANGES, compute_covering_ranges
from tracklytics.plans.metrics import hourly_metrics_zero_filled
from tracklytics.reports.attribution import last_click_attribution, linear_attribution
from tracklytics.schema import FACT_KEY
from tracklytics.session import materialize, get_shared_dir, using_settings
from tracklytics.sources.dataset import read_staged
from tracklytics.sources.table import Table

# Lower the AQE size thresholds so that a few thousand rows count as a large partition.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one third of the rows have key 0."""
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value")


def test_hourly_metrics_use_one_column_pruned_scan_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(hourly_metrics_zero_filled(spark, sample_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scanned_columns.split(",")) == 7
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "In(custom_track" in plan


def test_keep_last_deduplicates_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        keep_last(read_staged(spark, sample_dir), FACT_KEY, ["stage_id"])
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_lookup_join_splits_hot_key_when_broadcast_is_disabled(spark, skewed):
    with using_settings(spark, {**STRESS_SPARK_CONF, **SMALL_PARTITIONS_CONF}):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("value") != 0)
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 15_000


def test_most_similar_avoids_shuffling_item_pairs_for_heavy_members(spark):
    clicks_df = spark.range(2000 * 16).selectExpr(
        "id DIV 16 AS item", "id % 16 AS member"
    )
    sampled_df = clicks_df.filter("xxhash64(item, member) > 0")
    with counting_rows(spark) as counts:
        actual = collect_values(find_most_similar(sampled_df, 5), "a", "rank_no", "b")
    assert counts["shuffled"] < 400_000

    membership_matrix = np.zeros((2000, 16))
    membership_matrix[
        tuple(np.transpose(collect_values(sampled_df, "item", "member")))
    ] = 1
    overlaps = membership_matrix @ membership_matrix.T
    sizes = membership_matrix.sum(axis=1)
    np.fill_diagonal(overlaps, 0)
    top_matches = np.lexsort(
        (-overlaps, -overlaps / (sizes[:, None] + sizes - overlaps))
    )[:, :5]
    ranked_pairs = [
        (a, rank, b)
        for a, matches in enumerate(top_matches)
        for rank, b in enumerate(matches, 1)
    ]
    assert actual == [
        (a, rank, b) for a, rank, b in ranked_pairs if overlaps[a, b] >= 2
    ]


@pytest.mark.parametrize("query", [linear_attribution, last_click_attribution])
def test_attribution_does_not_rescan_event_store(spark, sample_dir, query):
    assert "tracking_store" not in "".join(query(spark, sample_dir).inputFiles())


@pytest.mark.parametrize("count", [0, 1, 3, 500])
def test_ranges_cover_all_values_within_max_ranges(spark, count):
    ranges = compute_covering_ranges(spark.range(count), F.expr("id * id"))
    assert len(ranges) == min(count - (count > 1), MAX_RANGES)
    assert all(any(low <= n * n <= high for low, high in ranges) for n in range(count))


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path, skewed):
    df = skewed.withColumn("day", F.expr("DATE '2025-03-03'"))
    table = Table(spark, str(tmp_path), df.schema, "day")
    with using_settings(spark, SMALL_PARTITIONS_CONF):
        table.overwrite(df)
    assert len(table.read().inputFiles()) >= 4


def test_materialize_writes_to_checkpoint_dir_and_truncates_lineage(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert "Range" not in get_physical_plan(materialized_df)


def test_shared_dir_must_be_configured_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_dir(session)
