"""Command-line interface with one subcommand per job, for spark-submit or any scheduler."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tracklytics import locations
from tracklytics.catalog import discover_queries
from tracklytics.plans import loads
from tracklytics.plans.compaction import describe_partitions
from tracklytics.plans.dimension import EmptyExport, load_csv_export
from tracklytics.plans.facts import apply_staged, deduplicate_table, restate_table
from tracklytics.plans.records import publish_events, replay_bad_timestamps
from tracklytics.plans.retention import expire_visitor_details
from tracklytics.schema import STAGED_FACT_SCHEMA
from tracklytics.session import build_session, new_scratch_path
from tracklytics.sources.event_store import EVENT_KEY_WITH_ID, EventStore
from tracklytics.sources.fact_table import FactTable
from tracklytics.sources.files import HadoopFileSystem
from tracklytics.sources.job_dimension import DimensionTable, write_dimension
from tracklytics.sources.manifest import unused_paths
from tracklytics.sources.quarantine import Quarantine
from tracklytics.sources.table import Table
from tracklytics.sources.topic import EARLIEST, LATEST
from tracklytics.streaming.alerts import ClickAlerts
from tracklytics.streaming.closed_hours import WatermarkedHourlyAggregation
from tracklytics.streaming.company_spend import CompanySpend
from tracklytics.streaming.ingest import (
    IngestJob,
    ingest_and_load,
    run_incremental_fact_load,
)
from tracklytics.streaming.job import TopicJob
from tracklytics.streaming.job_state import JobState
from tracklytics.streaming.matches import ClickApplicationMatches
from tracklytics.streaming.sessions import LiveSessions
from tracklytics.streaming.summaries import (
    IngestHealth,
    LiveHourlyMetrics,
    SlidingWindowClicks,
    DeduplicatedEvents,
)

LIVE_TABLES = {
    "hourly-metrics": LiveHourlyMetrics,
    "closed-hours": WatermarkedHourlyAggregation,
    "sliding-clicks": SlidingWindowClicks,
    "ingest-health": IngestHealth,
    "unique-events": DeduplicatedEvents,
    "company-spend": CompanySpend,
    "matches": ClickApplicationMatches,
    "sessions": LiveSessions,
    "job-state": JobState,
    "click-alerts": ClickAlerts,
}

_FLAG = {"action": "store_true"}
_OPTIONS = {
    "topic": {"help": "kafka://<servers>/<topic>, or a folder"},
    "store": {"help": "cassandra://<keyspace>/<table>, or a folder"},
    "dimension": {"help": "<JDBC URL>#<table>, or a folder"},
    "facts": {"help": "<JDBC URL>#<table>, or a folder"},
    "quarantine": {"help": "folder for rejected records"},
    "checkpoint": {"help": "durable folder for the stream's progress"},
    "input": {"help": "folder to read"},
    "output": {"help": "folder to write"},
    "start-at": {
        "choices": [LATEST, EARLIEST],
        "default": LATEST,
        "help": "without a checkpoint",
    },
    "every": {
        "help": "keep running, with this interval between batches, such as '1 minute'"
    },
    "utc-dates": {**_FLAG, "help": "file events under the UTC date of their time"},
    "key-by-event-id": {
        **_FLAG,
        "help": "keep different events of one job and instant apart",
    },
    "mode": {"choices": ["recompute", "watermark"], "default": "recompute"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC unless stated; default now",
    },
    "first-day": {"type": date.fromisoformat},
    "last-day": {"type": date.fromisoformat},
    "days": {"type": date.fromisoformat, "nargs": "+", "help": "only these dates"},
    "keep-days": {
        "type": int,
        "help": "for how long an event keeps its visitor's details",
    },
    "compact": {**_FLAG, "help": "first rewrite the job's tables as large files"},
    "force": {**_FLAG, "help": "load an export even if it has no listing"},
    "zero-fill": {**_FLAG, "help": "store 0 rather than null for absent measures"},
    "strict-companies": {**_FLAG, "help": "match companies by campaign and group too"},
}
_FACT_RULE_OPTIONS = ["run-time", "zero-fill", "strict-companies"]


def _consume(spark: SparkSession, args: Namespace, job: TopicJob) -> None:
    stream_args = (
        locations.resolve_topic(spark, args.topic),
        args.checkpoint,
        args.start_at,
    )
    if args.every:
        job.start(*stream_args, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(*stream_args)


def _build_load_kwargs(spark: SparkSession, args: Namespace) -> dict:
    return {
        "store": locations.resolve_event_source(spark, args.store),
        "dimension": locations.read_job_dimension(spark, args.dimension),
        "run_time": args.run_time,
        "rules": loads.FactRules(
            zero_fill=args.zero_fill, strict_companies=args.strict_companies
        ),
    }


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not Table.is_at(spark, path):
        raise SystemExit(f"There is no table at {path}.")
    return path


def _require_new_path(spark: SparkSession, path: str) -> str:
    if Table.is_at(spark, path):
        raise SystemExit(f"There is a table at {path} already.")
    return path


def _import_events(spark: SparkSession, args: Namespace) -> dict:
    """Create an event store from plain Parquet or from a Cassandra table."""
    events = locations.resolve_event_source(spark, args.store).read()
    return {
        "rows_written": EventStore(
            spark, _require_new_path(spark, args.output)
        ).import_events(events)
    }


def _import_facts(spark: SparkSession, args: Namespace) -> dict:
    """Create a fact table from plain Parquet or from a database table."""
    facts = locations.read_fact_rows(spark, args.facts)
    return {
        "rows_written": FactTable(
            spark, _require_new_path(spark, args.output)
        ).overwrite(facts)
    }


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the event store."""
    key_cols = EVENT_KEY_WITH_ID if args.key_by_event_id else None
    store = locations.resolve_event_store(spark, args.store, key_cols)
    _consume(
        spark,
        args,
        IngestJob(store, Quarantine(spark, args.quarantine), args.utc_dates),
    )


def _run_live_table(spark: SparkSession, args: Namespace) -> None:
    """Update a live table from the topic."""
    extra_inputs = []
    if LIVE_TABLES[args.name] is CompanySpend:
        if not args.dimension:
            raise SystemExit("company-spend needs --dimension.")
        extra_inputs.append(locations.read_job_dimension(spark, args.dimension))
    job = LIVE_TABLES[args.name](spark, args.output, *extra_inputs)
    if args.compact:
        for table in (job.table, *job.memory):
            table.compact()
    _consume(spark, args, job)


def _load(spark: SparkSession, args: Namespace) -> dict:
    """Incrementally load the hourly facts from the event store."""
    load_fn = (
        loads.load_new_events
        if args.mode == "watermark"
        else loads.recompute_touched_hours
    )
    return asdict(
        load_fn(
            facts=locations.resolve_fact_table(spark, args.facts),
            **_build_load_kwargs(spark, args),
        )
    )


def _preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show some of the rows that the next watermark load would write."""
    load_kwargs = _build_load_kwargs(spark, args)
    watermark = loads.watermark_from(
        locations.resolve_fact_table(spark, args.facts).last_updated()
    )
    return loads.build_facts(load_kwargs.pop("store").after(watermark), **load_kwargs)


def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the facts for a date range."""
    date_range = {"first_day": args.first_day, "last_day": args.last_day}
    fact_table = locations.resolve_fact_table(spark, args.facts)
    return asdict(
        loads.backfill(
            facts=fact_table, **date_range, **_build_load_kwargs(spark, args)
        )
    )


def _run(spark: SparkSession, args: Namespace) -> dict | None:
    """Ingest the topic and then update the facts, either once or continuously."""
    pipeline_args = (
        locations.resolve_topic(spark, args.topic),
        IngestJob(EventStore(spark, args.store), Quarantine(spark, args.quarantine)),
        args.checkpoint,
        locations.read_job_dimension(spark, args.dimension),
        locations.resolve_fact_table(spark, args.facts),
    )
    if args.every:
        return run_incremental_fact_load(*pipeline_args, args.every, args.run_time)
    return asdict(ingest_and_load(*pipeline_args, args.run_time))


def _load_jobs(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the job dimension from a folder of CSV files."""
    is_database = locations.is_database(args.dimension)
    dimension_table = DimensionTable(
        spark, new_scratch_path(spark, "jobs") if is_database else args.dimension
    )
    try:
        report = load_csv_export(args.input, dimension_table, args.force)
    except EmptyExport as exc:
        raise SystemExit(f"{exc} Use --force to empty the dimension.") from exc
    if is_database:
        write_dimension(
            dimension_table.read(),
            *locations.resolve_database_table(spark, args.dimension),
        )
    return asdict(report)


def _upsert_facts(spark: SparkSession, args: Namespace) -> dict:
    """Upsert staged hourly rows from Parquet into the fact table."""
    staged = spark.read.schema(STAGED_FACT_SCHEMA).parquet(args.input)
    fact_table = locations.resolve_fact_table(spark, args.facts)
    return {"rows_written": apply_staged(staged, fact_table)}


def _repair_facts(spark: SparkSession, args: Namespace) -> dict:
    """Deduplicate the fact table by key and, if a dimension is given, fill in missing companies."""
    fact_table = locations.resolve_fact_table(spark, args.facts)
    if locations.is_database(args.facts):
        if args.dimension:
            raise SystemExit(
                "In a database, fill in missing companies with a backfill."
            )
        return {"rows_removed": fact_table.repair()}
    _require_existing_path(spark, args.facts)
    if not args.dimension:
        return {"rows_written": deduplicate_table(fact_table)}
    return {
        "rows_written": restate_table(
            fact_table, locations.read_job_dimension(spark, args.dimension)
        )
    }


def _export_facts(spark: SparkSession, args: Namespace) -> None:
    """Export the current facts to a new folder of plain Parquet, partitioned by date."""
    facts = locations.read_fact_rows(spark, args.facts)
    facts.hint("rebalance", "dates").write.partitionBy("dates").parquet(args.output)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the event store in key order, and show a summary of its partitions."""
    store = EventStore(spark, _require_existing_path(spark, args.store))
    store.compact(args.days)
    return describe_partitions(store, args.days)


def _expire(spark: SparkSession, args: Namespace) -> dict:
    """Erase visitor details from old events, and list the files that still contain them."""
    store = EventStore(spark, _require_existing_path(spark, args.store))
    return asdict(
        expire_visitor_details(store, timedelta(days=args.keep_days), args.run_time)
    )


def _list_orphaned_paths(spark: SparkSession, args: Namespace) -> dict:
    """List the orphaned files and folders that a table no longer references."""
    return {"unused": unused_paths(HadoopFileSystem(spark, args.input))}


def _replay_rejects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay quarantined records with a bad timestamp into the event store."""
    rejects = Quarantine(spark, args.quarantine).read()
    replayed = replay_bad_timestamps(
        rejects, locations.resolve_event_store(spark, args.store)
    )
    return replayed.groupBy("recovered").count()


def _publish_events(spark: SparkSession, args: Namespace) -> None:
    """Publish stored events to a topic."""
    store = locations.resolve_event_source(spark, args.store)
    events = store.on_dates(args.days) if args.days else store.read()
    publish_events(events, locations.resolve_topic(spark, args.topic))


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query on a dataset, and write the result as Parquet or show its first rows."""
    result = discover_queries()[args.name](spark, args.input)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return None


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tracklytics", description="Job-ad tracking on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*required, *optional]:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        return subparser

    stream_options = ["topic", "store", "quarantine", "checkpoint"]
    table_options = ["store", "dimension", "facts"]
    add_command(
        "ingest",
        _ingest,
        stream_options,
        ["start-at", "every", "utc-dates", "key-by-event-id"],
    )
    add_command("load", _load, table_options, ["mode", *_FACT_RULE_OPTIONS])
    add_command("preview", _preview, table_options, _FACT_RULE_OPTIONS)
    add_command(
        "backfill",
        _backfill,
        [*table_options, "first-day", "last-day"],
        _FACT_RULE_OPTIONS,
    )
    add_command(
        "run", _run, [*stream_options, "dimension", "facts"], ["run-time", "every"]
    )
    add_command("load-jobs", _load_jobs, ["input", "dimension"], ["force"])
    add_command("upsert-facts", _upsert_facts, ["input", "facts"])
    add_command("repair-facts", _repair_facts, ["facts"], ["dimension"])
    add_command("import-events", _import_events, ["store", "output"])
    add_command("import-facts", _import_facts, ["facts", "output"])
    add_command("export-facts", _export_facts, ["facts", "output"])
    add_command("compact", _compact, ["store"], ["days"])
    add_command("expire", _expire, ["store", "keep-days"], ["run-time"])
    add_command("unused-paths", _list_orphaned_paths, ["input"])
    add_command("replay-rejects", _replay_rejects, ["quarantine", "store"])
    add_command("publish", _publish_events, ["store", "topic"], ["days"])
    live_options = ["start-at", "every", "dimension", "compact"]
    live_parser = add_command(
        "live", _run_live_table, ["topic", "output", "checkpoint"], live_options
    )
    live_parser.add_argument("name", choices=LIVE_TABLES)
    query_parser = add_command("query", _run_query, ["input"], ["output"])
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. A job's report is printed as a line of JSON."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(stream=sys.stderr, level=logging.WARNING)
    result = args.run(build_session(), args)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(json.dumps(result, default=str))
