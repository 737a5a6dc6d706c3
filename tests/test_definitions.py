"""Tests that queries match their reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import inspect
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import (
    STRESS_SPARK_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tracklytics.catalog import discover_queries, get_reference_sql
from tracklytics.session import using_settings

QUERIES = list(discover_queries().values())
QUERIES_WITH_SQL = [query for query in QUERIES if get_reference_sql(query)]

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not UNSCALABLE_OPERATORS.search(plan)
    assert (
        "Broadcast" not in plan
    ), "nothing may be broadcast beyond the session's size limit"


@pytest.fixture(scope="module")
def checked_writes():
    """Assert that every Parquet write has a scalable plan while auto-broadcast is disabled."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **options):
        if writer._spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
            assert_scalable(writer._df)
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


def test_every_reference_sql_file_has_a_query():
    packages = {Path(inspect.getfile(query)).parent for query in QUERIES}
    sql_files = [file for package in packages for file in package.glob("sql/*.sql")]
    assert {file.stem for file in sql_files} == {
        query.__name__ for query in QUERIES_WITH_SQL
    }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(result_of, sample_dir, query):
    rows = result_of(
        query, lambda spark, query_fn: collect_rows(query_fn(spark, sample_dir))
    )
    assert_same_rows(rows, run_sql(sample_dir, get_reference_sql(query)))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_data(
    result_of, awkward_dir, checked_writes, query
):
    def run_query(spark, query_fn):
        with using_settings(spark, STRESS_SPARK_CONF):
            result_df = query_fn(spark, awkward_dir)
            rows = collect_rows(result_df)
            assert_scalable(result_df)
            return rows

    rows = result_of(query, run_query)
    assert rows, "the data should give every query something to return"
    assert_same_rows(rows, run_sql(awkward_dir, get_reference_sql(query)))


@pytest.mark.parametrize("query", QUERIES)
def test_handles_empty_tables(result_of, empty_dir, query):
    rows = result_of(
        query, lambda spark, query_fn: collect_rows(query_fn(spark, empty_dir))
    )
    assert_same_rows(
        rows,
        (
            run_sql(empty_dir, get_reference_sql(query))
            if query in QUERIES_WITH_SQL
            else []
        ),
    )
