"""Readers for a dataset: a directory of ``<table>.parquet`` tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklytics import schema

TABLE_SCHEMAS = {
    "topic_records": schema.TOPIC_RECORD_SCHEMA,
    "tracking_store": schema.STORED_EVENT_SCHEMA,
    "job_table": schema.JOB_DIMENSION_SCHEMA,
    "job_csv_lines": schema.CSV_LINE_SCHEMA,
    "hourly_fact": schema.FACT_WITH_ID_SCHEMA,
    "fact_staging": schema.STAGED_FACT_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events."""
    return read_table(spark, data_dir, "tracking_store")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic records."""
    return read_table(spark, data_dir, "topic_records")


def read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job dimension table."""
    return read_table(spark, data_dir, "job_table")


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly fact table."""
    return read_table(spark, data_dir, "hourly_fact")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly fact rows staged for upsert."""
    return read_table(spark, data_dir, "fact_staging")
