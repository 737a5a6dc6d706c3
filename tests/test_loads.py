"""Tests for the fact table's load watermark."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import event, fact, df_from_dicts, utc
from tracklytics.schema import (
    JOB_DIMENSION_SCHEMA,
    FACT_WITH_ID_SCHEMA,
    STAGED_FACT_SCHEMA,
    STORED_EVENT_SCHEMA,
)
from tracklytics.sources.event_store import DataFrameEventSource
from tracklytics.sources.fact_table import FactTable

FIRST_RUN = utc("2025-03-10 10:30")
SECOND_RUN = utc("2025-03-10 11:30")
MARCH_10 = date(2025, 3, 10)
# Two clicks before the first run, one after it, and one late-arriving click from before it.
SPLIT_HOUR_EVENTS = [
    event("2025-03-10 10:10"),
    event("2025-03-10 10:20"),
    event("2025-03-10 10:40"),
    event("2025-03-10 10:25", written_at=utc("2025-03-10 10:50")),
]


@pytest.fixture
def facts(spark, tmp_path) -> FactTable:
    return FactTable(spark, f"{tmp_path}/facts")


@pytest.fixture
def jobs(spark):
    return df_from_dicts(
        spark, [{"job_id": "J1", "company_id": "C1"}] * 2, JOB_DIMENSION_SCHEMA
    )


@pytest.fixture
def store_of(spark):
    return lambda events: DataFrameEventSource(
        df_from_dicts(spark, events, STORED_EVENT_SCHEMA)
    )


def test_watermark_moves_back_when_latest_row_is_replaced(spark, facts):
    existing_rows = [
        fact(updated_at=SECOND_RUN),
        fact("2025-03-09", updated_at=utc("2025-03-09")),
    ]
    facts.overwrite(df_from_dicts(spark, existing_rows, FACT_WITH_ID_SCHEMA))
    assert facts.last_updated() == SECOND_RUN
    facts.upsert(
        df_from_dicts(spark, [fact(updated_at=FIRST_RUN)], FACT_WITH_ID_SCHEMA)
    )
    assert facts.last_updated() == FIRST_RUN
