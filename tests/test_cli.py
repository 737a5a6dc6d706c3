"""End-to-end CLI tests, from a CSV export and raw messages to exported facts."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.support import fact, df_from_dicts, message, make_record, collect_values
from tracklytics import cli, locations
from tracklytics.schema import STAGED_FACT_SCHEMA, TOPIC_RECORD_SCHEMA
from tracklytics.sources.database import Database
from tracklytics.sources.event_store import ConnectorEventStore
from tracklytics.sources.topic import FolderTopic, KafkaTopic
from tracklytics.streaming.summaries import LiveHourlyMetrics

# A version 1 UUID with timestamp 2022-02-22 19:22:22 UTC.
EVENT_ID = "c232ab00-9414-11ec-b3c8-9f6bdeced846"


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that converts keyword arguments to flags and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: str, **options: object) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([*args, *flags])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def at(spark, tmp_path):
    """Provide a factory for directory options, seeding ``export`` and ``topic`` with input data."""
    (tmp_path / "export").mkdir()
    (tmp_path / "export/jobs.csv").write_text(
        "job_id,group_id,campaign_id,company_id\nJ1,,,C1\n"
    )
    payloads = [
        message("2025-04-01 10:00:00", bid="1.5"),
        message("2025-04-01 10:30:00", bid="2.5"),
        message("clock not set", bid="9", create_time=EVENT_ID),
    ]
    records = [make_record(offset, payload) for offset, payload in enumerate(payloads)]
    FolderTopic(spark, f"{tmp_path}/topic").append(
        df_from_dicts(spark, records, TOPIC_RECORD_SCHEMA)
    )
    return lambda *names: {name: f"{tmp_path}/{name}" for name in names}


def test_end_to_end_from_raw_messages_to_exported_facts(spark, tmp_path, run, at):
    stream_options = at("topic", "quarantine", "checkpoint")
    tables = at("store", "dimension", "facts")
    load_stats = json.loads(
        run("load-jobs", input=tmp_path / "export", **at("dimension"))
    )
    assert load_stats == {"listings": 1, "malformed_lines": 0, "refused_files": 0}
    assert json.loads(run("run", **stream_options, **tables))["rows_written"] == 1

    assert "true" in run("replay-rejects", **at("quarantine", "store"))
    assert json.loads(run("load", **tables))["rows_written"] == 1
    assert "2022-02-22" in run("compact", **at("store"))
    assert json.loads(run("load", **tables))["status"] == "no_new_data"
    unused_paths = json.loads(run("unused-paths", input=tmp_path / "store"))["unused"]
    assert [Path(path).parent.name for path in unused_paths] == ["_manifests"] * 2 + [
        "data"
    ] * 2
    expire_result = json.loads(run("expire", **at("store"), keep_days=30))
    assert expire_result == {"rows_expired": 0, "paths_to_delete": unused_paths}

    run(
        "backfill",
        "--zero-fill",
        **tables,
        first_day="2025-04-01",
        last_day="2025-04-01",
    )
    assert json.loads(run("repair-facts", **at("facts"))) == {"rows_written": 2}
    run("export-facts", **at("facts", "output"))
    exported_df = spark.read.parquet(f"{tmp_path}/output")
    actual = collect_values(exported_df, "company_id", "spend_hour", "conversion")
    assert actual == [("C1", 4.0, 0), ("C1", 9.0, None)]


def test_end_to_end_with_jdbc_dimension_and_fact_tables(spark, tmp_path, run, at):
    url = Database.embedded(spark).url
    tables = {**at("store"), "dimension": f"{url}#jobs", "facts": f"{url}#facts"}
    run("load-jobs", input=tmp_path / "export", dimension=tables["dimension"])
    run(
        "ingest",
        **at("topic", "store", "quarantine", "checkpoint"),
        start_at="earliest",
    )
    assert "C1" in run("preview", **tables)
    assert json.loads(run("load", **tables, mode="watermark"))["status"] == "loaded"
    df_from_dicts(
        spark, [fact(stage_id=1, clicks=7)], STAGED_FACT_SCHEMA
    ).write.parquet(f"{tmp_path}/input")
    run("upsert-facts", **at("input"), facts=tables["facts"])
    assert collect_values(
        locations.resolve_fact_table(spark, tables["facts"]).read(), "clicks"
    ) == [2, 7]
    run("replay-rejects", **at("quarantine", "store"))
    assert json.loads(run("load", **tables))["rows_written"] == 1
    assert json.loads(run("repair-facts", facts=tables["facts"])) == {"rows_removed": 0}
    assert collect_values(
        locations.resolve_fact_table(spark, tables["facts"]).read(), "clicks"
    ) == [1, 2, 7]


def test_empty_export_requires_force_to_overwrite_dimension(spark, tmp_path, run, at):
    options = {"input": tmp_path / "export", **at("dimension")}
    run("load-jobs", **options)
    (tmp_path / "export/jobs.csv").write_text("no header\n")
    with pytest.raises(SystemExit, match="--force"):
        run("load-jobs", **options)
    assert locations.read_job_dimension(spark, options["dimension"]).count() == 1
    run("load-jobs", "--force", **options)
    assert locations.read_job_dimension(spark, options["dimension"]).isEmpty()


def test_published_events_populate_live_table(spark, tmp_path, run, at, awkward_dir):
    topic = tmp_path / "replayed"
    run(
        "publish",
        store=f"{awkward_dir}/tracking_store.parquet",
        topic=topic,
        days="2025-03-04",
    )
    run(
        "live",
        "hourly-metrics",
        topic=topic,
        **at("output", "checkpoint"),
        start_at="earliest",
    )
    run(
        "live", "hourly-metrics", "--compact", topic=topic, **at("output", "checkpoint")
    )
    metrics_df = LiveHourlyMetrics(spark, f"{tmp_path}/output").read()
    assert {str(day) for day in collect_values(metrics_df, "dates")} == {"2025-03-04"}


def test_uri_scheme_selects_connector(spark):
    topic = locations.resolve_topic(
        spark, "kafka://broker.example:9092/ads?maxOffsetsPerTrigger=500"
    )
    assert isinstance(topic, KafkaTopic)
    assert topic.source_options("latest")["maxOffsetsPerTrigger"] == "500"
    assert isinstance(
        locations.resolve_event_source(spark, "cassandra://ads/tracking"),
        ConnectorEventStore,
    )
    with pytest.raises(ValueError, match="must end in"):
        locations.resolve_topic(spark, "kafka://broker.example:9092")
