"""Company-level reports. A shared job counts in full for each company unless explicitly split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    click_spend,
    click_and_conversion_counts,
    has_visitor,
    id_or_unknown,
    is_event_type,
)
from tracklytics.functions.numbers import sum_or_zero, sum_columns
from tracklytics.functions.times import seconds_between, utc_date, utc_week
from tracklytics.operators.companies import get_job_company_pairs
from tracklytics.operators.graph import connected_components
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.keyed import top_n
from tracklytics.operators.ordered import find_first_and_next_events
from tracklytics.operators.quantiles import exact_quantiles
from tracklytics.sources.dataset import read_events, read_facts, read_jobs


def daily_totals(facts: DataFrame) -> DataFrame:
    """Aggregate clicks, spend, applications and unit costs by company and date."""
    clicks, conversions, spend = map(
        sum_or_zero, ["clicks", "conversion", "spend_hour"]
    )
    qualified = sum_or_zero("qualified_application")
    disqualified = sum_or_zero("disqualified_application")
    clicks_with_bid = F.sum(F.when(F.col("bid_set").isNotNull(), F.col("clicks")))
    return (
        facts.filter("company_id IS NOT NULL AND dates IS NOT NULL")
        .groupBy("company_id", "dates")
        .agg(
            F.count_distinct("job_id").alias("jobs"),
            clicks.alias("clicks"),
            conversions.alias("conversions"),
            qualified.alias("qualified"),
            disqualified.alias("disqualified"),
            spend.alias("spend"),
            F.try_divide(
                F.sum(F.col("bid_set") * F.col("clicks")), clicks_with_bid
            ).alias("avg_bid"),
            F.try_divide(spend, clicks).alias("cost_per_click"),
            F.try_divide(spend, conversions).alias("cost_per_conversion"),
            F.try_divide(qualified, qualified + disqualified).alias("qualified_rate"),
        )
    )


def monthly_subtotals(facts: DataFrame) -> DataFrame:
    """Roll up monthly totals at ``depth`` 1 to 4: company, campaign, group and job.

    There is no grand total across companies because it would double-count shared jobs.
    """
    base_keys = ["month_start", "company_id"]
    levels = ["campaign_id", "group_id", "job_id"]
    measures = {"clicks": "clicks", "conversions": "conversion", "spend": "spend_hour"}
    job_totals = (
        facts.filter("company_id IS NOT NULL AND dates IS NOT NULL")
        .groupBy(
            F.trunc("dates", "month").alias("month_start"),
            "company_id",
            *map(id_or_unknown, levels),
        )
        .agg(*[sum_or_zero(column).alias(name) for name, column in measures.items()])
    )
    grouping_sets = [base_keys + levels[:depth] for depth in range(len(levels) + 1)]
    depth = len(grouping_sets) - F.bit_count(F.grouping_id())
    return (
        job_totals.groupingSets(grouping_sets, *base_keys, *levels)
        .agg(depth.alias("depth"), *[F.sum(name).alias(name) for name in measures])
        .select(*base_keys, "depth", *levels, *measures)
    )


def split_spend(events: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Compute daily clicks and spend per company, in full and split equally for shared jobs."""
    daily = (
        events.filter(is_event_type("click"))
        .groupBy("job_id", utc_date("ts").alias("dates"))
        .agg(F.count("*").alias("clicks"), click_spend().alias("spend"))
    )
    job_companies = get_job_company_pairs(job_dim)
    owner_counts = lookup_join(
        job_companies,
        job_companies.groupBy("job_id").agg(F.count("*").alias("owners")),
        ["job_id"],
    )
    num_owners = F.coalesce("owners", F.lit(1))
    return (
        lookup_join(daily, owner_counts, ["job_id"], "left")
        .groupBy("company_id", "dates")
        .agg(
            F.sum("clicks").alias("full_clicks"),
            F.sum("spend").alias("full_spend"),
            F.sum(F.col("clicks") / num_owners).alias("split_clicks"),
            F.sum(F.col("spend") / num_owners).alias("split_spend"),
        )
    )


def decompose_spend_changes(events: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Decompose each company's week-over-week spend change into four additive effects.

    ``started`` and ``stopped`` cover jobs with clicks in only one of the two weeks. For other jobs,
    ``volume`` is the change in clicks at the previous mean price, and ``price`` is the remainder.

    A week is reported only if both it and the previous week fall within the store's ``written_at``
    date range. Otherwise, missing data would make jobs appear to have started or stopped.
    """
    date_range = events.agg(
        *(utc_date(agg_fn("written_at")) for agg_fn in (F.min, F.max))
    ).first()
    first_day, last_day = (F.lit(day).cast("date") for day in date_range)
    weekly = (
        events.filter(is_event_type("click"))
        .groupBy("job_id", utc_week("ts").alias("week"))
        .agg(F.count("*").alias("n"), click_spend().alias("amount"))
    )
    current_and_previous_expr = """
        stack(2, week, n, amount, 0L, 0D, week + 7, 0L, 0D, n, amount)
        AS (week_start, clicks, spend, previous_clicks, previous_spend)"""
    effects = {
        "started": "IF(previous_clicks = 0, spend, 0)",
        "stopped": "IF(clicks = 0, -previous_spend, 0)",
        "volume": "at_old_price - previous_spend",
        "price": "spend - at_old_price",
    }
    spend_at_old_price = F.expr(
        "nullif(clicks, 0) * try_divide(previous_spend, previous_clicks)"
    )
    job_effects = (
        weekly.selectExpr("job_id", current_and_previous_expr)
        .filter(F.col("week_start").between(first_day + 7, last_day - 6))
        .groupBy("job_id", "week_start")
        .agg(*sum_columns("clicks", "spend", "previous_clicks", "previous_spend"))
        .withColumn("at_old_price", spend_at_old_price)
        .withColumns({name: F.expr(expr) for name, expr in effects.items()})
    )
    company_jobs = lookup_join(job_effects, get_job_company_pairs(job_dim), ["job_id"])
    return company_jobs.groupBy("company_id", "week_start").agg(
        *sum_columns("previous_spend", "spend", *effects)
    )


def top_jobs_by_company(events: DataFrame, job_dim: DataFrame, n: int = 5) -> DataFrame:
    """Return each company's top ``n`` jobs by qualified applications, applications, then clicks."""
    rank_columns = ["qualified", "conversions", "clicks"]
    job_totals = (
        events.filter(is_event_type("qualified", "conversion", "click"))
        .groupBy("job_id")
        .agg(
            F.count_if(is_event_type("qualified")).alias("qualified"),
            *click_and_conversion_counts(),
        )
    )
    company_jobs = lookup_join(get_job_company_pairs(job_dim), job_totals, ["job_id"])
    top_jobs = top_n(
        company_jobs, ["company_id"], [*map(F.desc, rank_columns), "job_id"], n
    )
    return top_jobs.select("company_id", "rank_no", "job_id", *rank_columns)


def verdict_waits(events: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Summarise the seconds from a visitor's first application to its verdict, per company."""
    is_verdict = is_event_type("qualified", "unqualified")
    funnel_events = events.filter(
        has_visitor() & (is_event_type("conversion") | is_verdict)
    )
    applications = find_first_and_next_events(
        funnel_events, ["uid", "job_id"], is_event_type("conversion"), is_verdict
    )
    wait_times = applications.select(
        "job_id", seconds_between("first_at", "next_at").alias("wait")
    )
    return exact_quantiles(
        lookup_join(wait_times, get_job_company_pairs(job_dim), ["job_id"]),
        ["company_id"],
        "wait",
        {"p50_seconds": 50, "p90_seconds": 90},
        sum_or_zero(F.when(F.col("wait").isNull(), F.col("weight"))).alias("pending"),
        F.max("wait").alias("max_seconds"),
    ).selectExpr(
        "company_id",
        "row_count AS applications",
        "pending",
        "p50_seconds",
        "p90_seconds",
        "max_seconds",
    )


def cluster_companies(job_dim: DataFrame) -> DataFrame:
    """Find connected components of companies that share jobs, labelled by minimum company id.

    Linking each job's companies to its minimum company id avoids generating all pairs.
    """
    job_companies = get_job_company_pairs(job_dim)
    min_company_by_job = job_companies.groupBy("job_id").agg(
        F.min("company_id").alias("b")
    )
    components = connected_components(
        lookup_join(job_companies.toDF("job_id", "a"), min_company_by_job, ["job_id"])
    )
    companies = (
        job_dim.select("company_id", F.lit(0).alias("jobs"))
        .filter("company_id IS NOT NULL")
        .union(min_company_by_job.select("b", F.lit(1)))
        .groupBy("company_id")
        .agg(F.sum("jobs").alias("jobs"))
        .join(components.toDF("company_id", "cluster_id"), "company_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "company_id"))
    )
    cluster_sizes = companies.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_companies"), F.sum("jobs").alias("cluster_jobs")
    )
    return lookup_join(companies, cluster_sizes, ["cluster_id"]).select(
        "company_id", *cluster_sizes.columns
    )


def company_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily clicks, spend, applications and unit costs per company from the hourly facts."""
    return daily_totals(read_facts(spark, data_dir))


def company_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly subtotals down to job level, for statements and drill-down."""
    return monthly_subtotals(read_facts(spark, data_dir))


def company_spend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split spend among each job's companies to avoid double-billing shared jobs."""
    return split_spend(read_events(spark, data_dir), read_jobs(spark, data_dir))


def company_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's week-over-week spend change by job churn, volume and price."""
    return decompose_spend_changes(
        read_events(spark, data_dir), read_jobs(spark, data_dir)
    )


def top_jobs_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top five jobs by qualified applications."""
    return top_jobs_by_company(read_events(spark, data_dir), read_jobs(spark, data_dir))


def time_to_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from application to qualification verdict for each company."""
    return verdict_waits(read_events(spark, data_dir), read_jobs(spark, data_dir))


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of companies whose spend is not additive because they share jobs."""
    return cluster_companies(read_jobs(spark, data_dir))
