"""Check every audit and exact report against hand-calculated results on small synthetic inputs."""

from __future__ import annotations

from collections import Counter
from datetime import date
from typing import NamedTuple

import pytest

from tests.support import (
    assert_same_rows,
    event,
    fact,
    message,
    make_record,
    collect_rows,
    utc,
    collect_values,
    write_dataset,
)
from tracklytics.catalog import discover_queries
from tracklytics.sources.dataset import read_events

# A version 1 UUID with the timestamp 2022-02-22 19:22:22 UTC.
EVENT_ID = "c232ab00-9414-11ec-b3c8-9f6bdeced846"
NOON = "2025-04-01 12:00:00"


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str = "true"


def march_timestamp(day_time: str):
    """Return a UTC timestamp in March 2025 from a string like ``03 10:00``. The 3rd is a Monday."""
    return utc(f"2025-03-{day_time}")


def click(
    when: str, job: str = "J1", uid: str | None = "V", at: str | None = "P", **more
) -> dict:
    return event(march_timestamp(when), job, uid=uid, publisher_id=at, **more)


def conversion_event(*args: str | None, **more) -> dict:
    return click(*args, kind="conversion", **more)


def make_input_tables(*events: dict, listings: str = "") -> dict[str, list[dict]]:
    """Build the event and job tables. ``listings`` holds space-separated ``job:company`` pairs."""
    pairs = (listing.split(":") for listing in listings.split())
    jobs = [{"job_id": job, "company_id": company or None} for job, company in pairs]
    return {"tracking_store": list(events), "job_table": jobs}


def sent(*payloads: dict | bytes) -> dict[str, list[dict]]:
    return {
        "topic_records": [
            make_record(offset, body) for offset, body in enumerate(payloads)
        ]
    }


AUDIT_EXAMPLES = {
    "topic_offset_gaps": Example(
        {
            "topic_records": [
                *(make_record(n, None) for n in (5, 6, 10)),
                make_record(8, None, partition=1),
            ]
        },
        "partition_no first_missing last_missing missing_count",
        [(0, 7, 9, 3)],
    ),
    "payload_field_drift": Example(
        sent({"bid": "1"}, {"bid": 1, "Bid": []}, {"bid": 2}, {}, b"[]"),
        "field_name json_type declared record_count",
        [
            ("bid", "string", True, 1),
            ("bid", "number", True, 2),
            ("bid", "missing", True, 1),
            ("Bid", "array", False, 1),
        ],
        where="lower(field_name) = 'bid'",
    ),
    "key_collision_loss": Example(
        sent(
            *[message(NOON, job, create_time="a") for job in ("J1", "J1", "J2", "J2")],
            message(NOON, kind="conversion", create_time="b"),
        ),
        "job_id record_count distinct_events kept_create_time kept_track lost_clicks",
        [("J1", 3, 2, "b", "conversion", 1)],
    ),
    "topic_store_backlog": Example(
        sent(
            *[
                message(NOON, job, bid="1")
                for job in ("same", "same", "changed", "missing")
            ]
        )
        | make_input_tables(
            event(NOON, "same", bid="1"), event(NOON, "changed"), event(NOON, "unsent")
        ),
        "record_count key_count missing_keys same_keys changed_keys",
        [(4, 3, 1, 1, 1)],
    ),
    # The 10:10 load reads events after 10:05, so it misses the first click and includes the second.
    "late_event_loss": Example(
        make_input_tables(
            *[
                click(f"03 10:0{n}", bid="2", written_at=march_timestamp("03 10:07"))
                for n in (5, 6)
            ]
        ),
        "event_count lost_events lost_clicks lost_spend max_delay_seconds",
        [(2, 1, 1, 2.0, 120)],
    ),
    "split_hour_loss": Example(
        make_input_tables(
            *[
                click(f"03 {time}", bid="2")
                for time in ("10:01", "10:02", "10:31", "11:01")
            ]
        ),
        "loaded_events overwritten_events overwritten_clicks overwritten_spend",
        [(4, 2, 2, 4.0)],
    ),
    "arrival_delay_profile": Example(
        make_input_tables(
            *[
                click(f"03 10:0{n}", written_at=march_timestamp("03 10:10"))
                for n in range(10)
            ]
        ),
        "event_count p50_seconds p90_seconds p99_seconds max_seconds",
        [(10, 300, 540, 600, 600)],
    ),
    "event_clock_skew": Example(
        make_input_tables(
            *[
                event(f"2022-02-22 19:{n}:22", create_time=EVENT_ID)
                for n in (20, 22, 23, 24)
            ],
            event("2022-02-22", create_time="cut short"),
        ),
        "event_count checked ahead behind min_skew median_skew max_skew",
        [(5, 4, 1, 1, -120, 0, 120)],
    ),
    "store_column_profile": Example(
        make_input_tables(
            *[click(f"1{n}", dt=dt) for n, dt in enumerate([*"bbaa", "", " 😀", None])]
        ),
        "null_count empty_count padded_count distinct_values max_length top_value top_count",
        [(1, 1, 1, 4, 2, "a", 2)],
        where="column_name = 'dt'",
    ),
    "repeated_event_ids": Example(
        make_input_tables(
            *[
                click(f"0{n}", create_time=event_id, bid=str(n))
                for n, event_id in enumerate("xXxy", 1)
            ]
        ),
        "event_id copies extra_clicks extra_spend",
        [("x", 3, 2, 3.0)],
    ),
    "journey_gaps": Example(
        make_input_tables(
            click("03", kind="qualified"),
            click("04"),
            conversion_event("05"),
            conversion_event("05", "J2"),
        ),
        "applications without_click verdicts without_application",
        [(2, 1, 1, 1)],
    ),
    "job_dimension_audit": Example(
        make_input_tables(
            click("03"),
            click("04", campaign_id="other"),
            click("03", "J5"),
            listings="J1:A J1:A J2:A J2:B J3: J4:A",
        ),
        "job_id listings companies event_count unplaced_events status",
        [
            ("J1", 2, 1, 2, 1, "ok"),
            ("J2", 2, 2, 0, 0, "shared"),
            ("J3", 1, 0, 0, 0, "no_company"),
            ("J4", 1, 1, 0, 0, "idle"),
            ("J5", 0, 0, 1, 1, "unlisted"),
        ],
    ),
    "fact_key_violations": Example(
        {
            "hourly_fact": [
                fact(id=n, company_id=None, clicks=n % 2) for n in (1, 2, 3)
            ],
            "fact_staging": [fact(stage_id=1, company_id=None)],
        },
        "table_name row_count versions first_id last_id has_null_key",
        [("hourly_fact", 3, 2, 1, 3, True)],
    ),
    "fact_reconciliation": Example(
        make_input_tables(*[click(f"10 0{hour}:00", at=None) for hour in (1, 2, 3)])
        | {"hourly_fact": [fact(hours=n, id=n, clicks=n) for n in (1, 2, 4)]},
        "hours status event_clicks fact_clicks",
        [
            (1, "match", 1, 1),
            (2, "differs", 1, 2),
            (3, "missing_fact", 1, 0),
            (4, "missing_events", 0, 4),
        ],
    ),
}

_TWO_FACTS = {
    "hourly_fact": [
        fact(
            id=1,
            clicks=1,
            bid_set=4.0,
            spend_hour=4.0,
            conversion=2,
            qualified_application=1,
        ),
        fact(
            id=2,
            job_id="J2",
            clicks=3,
            bid_set=2.0,
            spend_hour=2.0,
            disqualified_application=3,
        ),
    ]
}

COMPANY_REPORT_EXAMPLES = {
    "company_daily_report": Example(
        _TWO_FACTS,
        "jobs clicks spend avg_bid cost_per_click cost_per_conversion qualified_rate",
        [(2, 4, 6.0, 2.5, 1.5, 3.0, 0.25)],
    ),
    "company_spend_rollup": Example(
        _TWO_FACTS,
        "depth job_id clicks spend",
        [
            *[(depth, None, 4, 6.0) for depth in (1, 2, 3)],
            (4, "J1", 1, 4.0),
            (4, "J2", 3, 2.0),
        ],
    ),
    "company_spend_split": Example(
        make_input_tables(
            click("03", bid="3"), click("03", "J2", bid="5"), listings="J1:A J1:A J1:B"
        ),
        "company_id full_spend split_clicks split_spend",
        [("A", 3.0, 0.5, 1.5), ("B", 3.0, 0.5, 1.5), (None, 5.0, 1.0, 5.0)],
    ),
    # The data covers two full weeks. The following week must not report every job as stopped.
    "company_spend_change": Example(
        make_input_tables(
            click("03", bid="1"),
            click("04", "old", bid="5"),
            *[click(day, bid="2") for day in ("10", "11")],
            click("16", "new", bid="7"),
            listings="J1:A old:A new:A",
        ),
        "week_start previous_spend spend started stopped volume price",
        [(date(2025, 3, 10), 6.0, 11.0, 7.0, -5.0, 1.0, 2.0)],
    ),
    "company_clusters": Example(
        make_input_tables(listings="J1:C J1:B J2:B J2:A J3:D"),
        "company_id cluster_id cluster_companies cluster_jobs",
        [*[(company, "A", 3, 2) for company in "ABC"], ("D", "D", 1, 1)],
    ),
    "top_jobs_per_company": Example(
        make_input_tables(
            *[click("03", job) for job in "abcde"],
            conversion_event("03", "f"),
            listings="a:A b:A c:A d:A e:A f:A",
        ),
        "rank_no job_id",
        list(enumerate("fabcd", 1)),
    ),
    "time_to_verdict": Example(
        make_input_tables(
            click("03 09:00", kind="qualified"),
            conversion_event("03 10:00"),
            click("03 10:02", kind="unqualified"),
            conversion_event("04", "J1", "W"),
            listings="J1:A",
        ),
        "applications pending p50_seconds max_seconds",
        [(2, 1, 120, 120)],
    ),
    "campaign_hourly_pacing": Example(
        make_input_tables(click("03 01:00", bid="1"), click("03 03:00", bid="3")),
        "hours clicks running_spend day_share",
        [(0, 0, 0.0, 0.0), (1, 1, 1.0, 0.25), (2, 0, 1.0, 0.25), (23, 0, 4.0, 1.0)],
        where="hours IN (0, 1, 2, 23)",
    ),
    "job_rolling_week": Example(
        make_input_tables(
            click("03", bid="6"), conversion_event("09"), conversion_event("10")
        ),
        "clicks_7d conversions_7d cost_per_conversion_7d",
        [(1, 0, None), (1, 1, 6.0), (0, 2, 0.0)],
    ),
    "bid_change_history": Example(
        make_input_tables(
            *[
                click(f"1{n}", bid=bid)
                for n, bid in enumerate(["1.5", "x", "1.50", "2"])
            ]
        ),
        "period_no bid previous_bid valid_to clicks",
        [(1, 1.5, None, march_timestamp("13"), 2), (2, 2.0, 1.5, None, 1)],
    ),
}

PUBLISHER_REPORT_EXAMPLES = {
    "publisher_scorecard": Example(
        make_input_tables(
            click("09"),
            *map(click, ["10", "11", "12"]),
            conversion_event("13"),
            click("14", at="Q"),
        ),
        "publisher_id clicks visitors conversion_rate click_share previous_clicks",
        [
            ("P", 1, 1, 0.0, 1.0, 0),
            ("P", 3, 1, 1 / 3, 0.75, 1),
            ("Q", 1, 1, 0.0, 0.25, 0),
        ],
    ),
    "publisher_lift": Example(
        make_input_tables(
            click("03"),
            click("04"),
            conversion_event("05"),
            click("06", at="Q"),
            conversion_event("07", at="Q"),
        ),
        "publisher_id expected_conversions lift",
        [("P", 2.0, 0.5), ("Q", 0.5, 2.0)],
    ),
    "publisher_click_spikes": Example(
        make_input_tables(
            *map(click, ["03 10:00", "04", "05", *[f"06 10:0{n}" for n in range(5)]])
        ),
        "dates hours clicks baseline_days baseline_clicks expected_clicks",
        [(date(2025, 3, 6), 10, 5, 3, 1, 1 / 3)],
    ),
    "publisher_silences": Example(
        make_input_tables(
            *map(click, ["03 00:00", "03 03:00", "03 14:00"]),
            click("03 01:00", at="dead"),
        ),
        "publisher_id silent_from seconds ongoing",
        [
            ("P", march_timestamp("03 03:00"), 11 * 3600, False),
            ("dead", march_timestamp("03 01:00"), 13 * 3600, True),
        ],
    ),
    "publisher_audience_overlap": Example(
        make_input_tables(
            click("03"), click("04"), click("05", at=None), click("06", uid="W")
        ),
        "publisher_a publisher_b visitors_a visitors_b shared_visitors jaccard",
        [("0", "P", 1, 2, 1, 0.5)],
    ),
    "local_hour_profile": Example(
        make_input_tables(
            click("03 01:00", tz="-0330"), conversion_event("03", tz="+1500")
        ),
        "local_weekday local_hour clicks conversions",
        [(7, 21, 1, 0), (None, None, 0, 1)],
    ),
    "utm_channel_cube": Example(
        make_input_tables(
            click("03", utm_source=" Mail"),
            click("04", utm_source="mail"),
            conversion_event("05"),
        ),
        "utm_source clicks conversions visitors",
        [("mail", 2, 0, 1), ("(none)", 0, 1, 1), (None, 2, 1, 1)],
        where="utm_medium IS NULL AND utm_campaign IS NULL",
    ),
    # Rates of 1 and 0 give a pooled rate of 0.5, so the standard error is sqrt(0.5).
    "creative_comparison": Example(
        make_input_tables(
            click("03", utm_content="Red"),
            click("04", utm_content="blue"),
            conversion_event("10"),
            click("05", uid="W", utm_content="blue"),
            conversion_event("12 00:00:01", "J1", "W"),
        ),
        "utm_content visitors applicants rate_low rate_high z_score",
        [
            ("red", 1, 1, 1 / 4.8416, 1.0, 2**0.5),
            ("blue", 1, 0, 0.0, 3.8416 / 4.8416, -(2**0.5)),
        ],
    ),
    "referrer_host_report": Example(
        make_input_tables(
            click("03", rl="HTTPS://u@www.a.example:80/x"),
            click("04", rl="a"),
            conversion_event("05"),
        ),
        "host clicks conversions",
        [("a.example", 1, 0), ("(invalid)", 1, 0), ("(direct)", 0, 1)],
    ),
    "device_breakdown": Example(
        make_input_tables(
            click("03", bn="Lark 4.2", md=" TRUE", sr="768 x 1"),
            conversion_event("04", sr="0x1"),
        ),
        "browser mobile screen conversion_rate",
        [("lark", True, "medium", 0.0), ("(unknown)", None, "(unknown)", None)],
    ),
}

VISITOR_REPORT_EXAMPLES = {
    "visitor_sessions": Example(
        make_input_tables(
            click("03 23:45"), conversion_event("04 00:15", "J2"), click("04 00:45:01")
        ),
        "session_no event_count jobs entry_job_id exit_job_id",
        [(1, 2, 2, "J1", "J2"), (2, 1, 1, "J1", "J1")],
    ),
    "application_funnel": Example(
        make_input_tables(
            click("03"),
            conversion_event("04"),
            click("05", kind="qualified"),
            click("06", kind="unqualified"),
            conversion_event("07", "J1", "W"),
            click("08", uid="W"),
        ),
        "clicked converted qualified unqualified conversion_rate",
        [(2, 1, 0, 1, 0.5)],
    ),
    # The third visitor-job pair is right-censored after two hours of observation.
    "application_delay_curve": Example(
        make_input_tables(
            *[click("03", job) for job in ("J1", "J2")],
            conversion_event("03 01:00"),
            conversion_event("11 08:00", "J2"),
            click("11 06:00", uid="W"),
        ),
        "hours_later waiting applied applied_share",
        [(1, 3, 1, 1 / 3), (200, 1, 1, 1.0)],
    ),
    "weekly_retention": Example(
        make_input_tables(
            click("03"), click("09", uid="W"), click("17", at="Q"), click("18")
        ),
        "publisher_id weeks_later active_visitors retention",
        [("P", 0, 2, 1.0), ("P", 2, 1, 0.5)],
    ),
    "similar_jobs": Example(
        make_input_tables(
            *[click(f"0{uid}", job, uid) for job, uid in "a1 a2 a3 b1 b2 c3".split()]
        ),
        "job_id similar_job_id shared_visitors jaccard",
        [("a", "b", 2, 2 / 3), ("b", "a", 2, 2 / 3)],
    ),
    "last_click_attribution": Example(
        make_input_tables(
            click("03"),
            click("04", at=None),
            conversion_event("10"),
            conversion_event("11 00:00:01"),
        ),
        "candidate_clicks click_ts click_publisher_id",
        [(2, march_timestamp("04"), "0"), (0, None, None)],
    ),
    "linear_attribution": Example(
        make_input_tables(
            click("03"),
            click("04", "J2"),
            click("05", at="Q"),
            conversion_event("10"),
            conversion_event("10 00:00:01"),
            conversion_event("10 01:00", "J1", None),
        ),
        "publisher_id credit assisted_conversions",
        [("P", 2 / 3 + 1 / 2, 2), ("Q", 1 / 3 + 1 / 2, 2), (None, 1.0, 1)],
    ),
    "repeat_click_spend": Example(
        make_input_tables(
            *[click(f"03 10:{time}", bid="2") for time in ("00", "01", "02", "03:01")]
        ),
        "clicks repeat_clicks repeat_spend billable_spend",
        [(4, 2, 4.0, 4.0)],
    ),
    "click_bursts": Example(
        make_input_tables(
            *[click(f"03 10:00:0{n}") for n in range(10)],
            click("03 10:01"),
            click("04"),
        ),
        "peak_clicks peak_at burst_clicks clicks",
        [(10, march_timestamp("03 10:00:09"), 2, 12)],
    ),
    "click_ring_core": Example(
        make_input_tables(
            *[
                click(f"0{uid} 10:0{n}", job, uid)
                for job, uid in "a1 b1 a2 b2 b3 c3".split()
                for n in range(4)
            ]
        ),
        "uid job_id visitor_jobs job_visitors",
        [(uid, job, 2, 2) for uid in "12" for job in "ab"],
    ),
}

EXAMPLES = (
    AUDIT_EXAMPLES
    | COMPANY_REPORT_EXAMPLES
    | PUBLISHER_REPORT_EXAMPLES
    | VISITOR_REPORT_EXAMPLES
)

# Query name -> (expression, event filter). The expression's sum over the query result must equal
# the number of stored events that match the filter.
CONTROL_TOTALS = {
    "company_spend_split": ("split_clicks", "custom_track = 'click'"),
    "local_hour_profile": (
        "clicks + conversions",
        "custom_track IN ('click', 'conversion')",
    ),
    "visitor_sessions": ("event_count", "uid IS NOT NULL"),
    "linear_attribution": ("credit", "custom_track = 'conversion'"),
    "topic_store_backlog": (
        "abs(key_count - missing_keys - same_keys - changed_keys)",
        "false",
    ),
    "company_spend_change": (
        "abs(spend - previous_spend - started - stopped - volume - price)",
        "false",
    ),
}


def test_every_audit_has_an_example():
    audits = [
        name
        for name, query in discover_queries().items()
        if ".audits." in query.__module__
    ]
    assert Counter(audits) == Counter(AUDIT_EXAMPLES.keys())


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(result_of, tmp_path_factory, name):
    def run_example(spark, query_name):
        tables, columns, _, condition = EXAMPLES[query_name]
        result = discover_queries()[query_name](
            spark, write_dataset(tmp_path_factory.mktemp(query_name), **tables)
        )
        return collect_rows(result.filter(condition).select(columns.split()))

    _, columns, expected_rows, _ = EXAMPLES[name]
    assert_same_rows(
        result_of(name, run_example),
        [dict(zip(columns.split(), row)) for row in expected_rows],
    )


@pytest.mark.parametrize("name", CONTROL_TOTALS)
def test_control_total_matches_event_count(result_of, spark, awkward_dir, name):
    def compute_control_total(session, query_name):
        result = discover_queries()[query_name](session, awkward_dir)
        return sum(
            collect_values(
                result.selectExpr(f"{CONTROL_TOTALS[query_name][0]} AS part"), "part"
            )
        )

    events = read_events(spark, awkward_dir).filter(CONTROL_TOTALS[name][1])
    assert result_of(name, compute_control_total) == pytest.approx(
        events.count(), abs=1e-6
    )
