"""Joins to the job dimension, which has no unique key and may map a job to several companies.

The dimension grows with the business, so a broadcast is never forced; see `lookup_join`. Callers
pre-aggregate their events, so even a hot job key has few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklytics.functions.events import id_or_unknown
from tracklytics.operators.joins import lookup_join

LISTING_JOIN_KEY = ("job_id", "campaign_id", "group_id")


def get_job_company_pairs(dimension: DataFrame) -> DataFrame:
    """Return the distinct ``(job_id, company_id)`` pairs where both are non-null."""
    return dimension.select("job_id", "company_id").dropna().distinct()


def with_companies(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join each row to the distinct ``company_id`` values of its job.

    A listing's null company counts as a distinct value. Jobs missing from the dimension get null.
    """
    return lookup_join(
        df, dimension.select("job_id", "company_id").distinct(), ["job_id"], "left"
    )


def with_listing_counts(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join like `with_companies`, adding ``listings``: the dimension row count per job and company."""
    listing_counts = dimension.groupBy("job_id", "company_id").agg(
        F.count("*").alias("listings")
    )
    return lookup_join(df, listing_counts, ["job_id"], "left").fillna(0, ["listings"])


def with_placement_companies(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join each row to the companies that list its job in the same campaign and group.

    ``companies`` is the match count. Unmatched rows are kept once, with a null ``company_id``.
    """
    listings = (
        dimension.dropna(subset=["job_id", "company_id"])
        .select(
            "job_id",
            id_or_unknown("campaign_id"),
            id_or_unknown("group_id"),
            "company_id",
        )
        .distinct()
    )
    company_counts = listings.groupBy(*LISTING_JOIN_KEY).agg(
        F.count("*").alias("companies")
    )
    listings_with_counts = lookup_join(listings, company_counts, LISTING_JOIN_KEY)
    return lookup_join(df, listings_with_counts, LISTING_JOIN_KEY, "left").select(
        *df.columns, "company_id", F.coalesce("companies", F.lit(0)).alias("companies")
    )
