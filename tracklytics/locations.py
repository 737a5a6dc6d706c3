"""Resolve a location URI to a topic or table. Any format not listed here is a directory path.

* ``kafka://<servers>/<topic>``, optionally followed by ``?<connector option>=<value>&...``
* ``cassandra://<keyspace>/<table>``, with the hosts in the connector's own Spark settings
* ``<JDBC URL>#<table>``, with the credentials in the ``spark.tracklytics.jdbc.*`` settings
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from tracklytics.plans.loads import database_facts
from tracklytics.schema import FACT_WITH_ID_SCHEMA
from tracklytics.sources.database import Database
from tracklytics.sources.event_store import (
    ConnectorEventStore,
    EventSource,
    EventStore,
    open_store,
)
from tracklytics.sources.fact_database import DatabaseFactTable
from tracklytics.sources.fact_table import FactTable
from tracklytics.sources.job_dimension import open_dimension, read_dimension
from tracklytics.sources.table import Table
from tracklytics.sources.topic import FolderTopic, KafkaTopic, Topic

_KAFKA = "kafka://"
_CASSANDRA = "cassandra://"
_JDBC = "jdbc:"


def _split_location(location: str, separator: str) -> tuple[str, str]:
    prefix, _, name = location.rpartition(separator)
    if not prefix or not name:
        raise ValueError(f"The address must end in {separator}<name>.")
    return prefix, name


def is_database(location: str) -> bool:
    """Return whether the location refers to a JDBC table."""
    return location.startswith(_JDBC)


def resolve_database_table(spark: SparkSession, location: str) -> tuple[Database, str]:
    """Return the database connection and table name for a JDBC location."""
    url, table = _split_location(location, "#")
    return Database.from_settings(spark, url), table


def resolve_topic(spark: SparkSession, location: str) -> Topic:
    """Return a Kafka or directory-backed topic to read from or publish to."""
    if location.startswith(_KAFKA):
        address, _, options = location.removeprefix(_KAFKA).partition("?")
        return KafkaTopic(
            spark, *_split_location(address, "/"), **dict(parse_qsl(options))
        )
    return FolderTopic(spark, location)


def resolve_event_store(
    spark: SparkSession, location: str, key: Sequence[str] | None = None
) -> EventStore | ConnectorEventStore:
    """Return a writable event store. A directory need not exist yet; see `EventStore` for ``key``."""
    if not location.startswith(_CASSANDRA):
        return EventStore(spark, location, key)
    if key is not None:
        raise ValueError("A Cassandra table has the key that it was created with.")
    keyspace, table = _split_location(location.removeprefix(_CASSANDRA), "/")
    return ConnectorEventStore(spark, keyspace=keyspace, table=table)


def resolve_event_source(spark: SparkSession, location: str) -> EventSource:
    """Return a readable event source: an event store, or plain Parquet with the same schema."""
    if location.startswith(_CASSANDRA):
        return resolve_event_store(spark, location)
    return open_store(spark, location)


def read_job_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Read the job dimension from a JDBC table or a directory."""
    if is_database(location):
        return read_dimension(*resolve_database_table(spark, location))
    return open_dimension(spark, location)


def resolve_fact_table(
    spark: SparkSession, location: str
) -> FactTable | DatabaseFactTable:
    """Return a fact table. Rows rejected by a database are saved in the shared directory."""
    if is_database(location):
        return database_facts(*resolve_database_table(spark, location))
    return FactTable(spark, location)


def read_fact_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read facts from a fact table, or from plain Parquet with the same schema."""
    if is_database(location) or Table.is_at(spark, location):
        return resolve_fact_table(spark, location).read()
    return spark.read.schema(FACT_WITH_ID_SCHEMA).parquet(location)
