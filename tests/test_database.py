"""Tests for fact and job dimension storage in a SQL database, using Spark's embedded Derby."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import (
    utc,
)
from tracklytics.schema import (
    JOB_DIMENSION_SCHEMA,
    FACT_WITH_ID_SCHEMA,
    STAGED_FACT_SCHEMA,
    STORED_EVENT_SCHEMA,
)
from tracklytics.session import using_settings
from tracklytics.sources.database import SETTINGS_PREFIX, Database


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)


def test_credentials_are_read_from_settings_and_hidden_from_repr(spark):
    # Dummy credentials; no such server or account exists.
    config = {
        "url": "jdbc:mysql://db.example/ads",
        "user": "nobody",
        "password": "made-up",
    }
    with using_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in config.items()}
    ):
        database = Database.from_settings(spark)
    assert {"url": database.url, **database.properties} == config
    assert not any(value in repr(database) for value in config.values())
