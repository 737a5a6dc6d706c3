"""Column expressions for tracking events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklytics.functions.numbers import finite_number, sum_or_zero
from tracklytics.schema import COUNT_COLUMN_BY_KIND, UNKNOWN_ID


def is_event_type(*event_types: str) -> Column:
    """Check whether the event type is one of ``event_types`` (case- and whitespace-sensitive)."""
    return F.col("custom_track").isin(*event_types)


def is_counted_event() -> Column:
    """Check whether the event type is one of the four counted in the hourly facts."""
    return is_event_type(*COUNT_COLUMN_BY_KIND)


def has_visitor() -> Column:
    """Check whether the event has a non-null visitor id."""
    return F.col("uid").isNotNull()


def id_or_unknown(name: str) -> Column:
    """Return the id column ``name`` with nulls replaced by the ``UNKNOWN_ID`` sentinel."""
    return F.coalesce(name, F.lit(UNKNOWN_ID)).alias(name)


def bid_amount() -> Column:
    """Parse the bid as a number, returning null if it is missing or malformed."""
    return finite_number(F.col("bid"))


def billed_amount() -> Column:
    """Return the bid amount used in the hourly facts: 0 if missing, null if malformed."""
    return F.when(F.col("bid").isNull(), 0.0).otherwise(bid_amount())


def click_spend() -> Column:
    """Sum the valid bids of click events, returning 0 if there are none."""
    return sum_or_zero(F.when(is_event_type("click"), bid_amount()))


def click_and_conversion_counts() -> list[Column]:
    """Return the ``clicks`` and ``conversions`` aggregates, which count events of each type."""
    return [
        F.count_if(is_event_type("click")).alias("clicks"),
        F.count_if(is_event_type("conversion")).alias("conversions"),
    ]
