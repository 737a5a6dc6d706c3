"""Tests that each corpus pipeline stage is applied and clean documents are retained."""

from __future__ import annotations

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_values
from tracklytics.llm.tables import read_documents
from tracklytics.session import materialize

NO_LETTER, NULL_TEXT, FOREIGN, TOXIC, COPY, NEAR_COPY, PRIVATE, LONG = range(
    10_000, 10_008
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, sample_dir):
    rows, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    clean_rows = [
        row for row in rows if row["doc_id"] in clean_ids and row["lang"] == "en"
    ]
    first, second, third = [
        row["text"] for row in clean_rows if 1500 < row["n_chars"] < 3000
    ][:3]
    # The insults and the email address are synthetic test data.
    injected_texts = {
        NO_LETTER: "12 + 30 = 42",
        NULL_TEXT: None,
        FOREIGN: "Совсем другой язык, которого никто здесь не учил.",
        TOXIC: f"{first[:600]} idiot stupid moron scum loser",
        COPY: second,
        NEAR_COPY: f"{second} the end",
        PRIVATE: f"{third[:600]} jo.doe@mail.example.com",
        LONG: "\n".join(row["text"] for row in clean_rows) * 4,
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    data_dir = write_corpus(tmp_path, rows + injected_rows + injected_rows[-2:], labels)

    docs = read_documents(spark, data_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(
            docs, "score", "rejected", "predicted", "kept", "spans", "piece"
        )
        docs = materialize(stage(spark, input_df, data_dir))
        results.append(docs)

    ids_by_stage = [set(collect_values(result, "doc_id")) for result in results]
    assert [min(ids & injected_texts.keys()) for ids in ids_by_stage] == [
        TOXIC,
        COPY,
        PRIVATE,
        PRIVATE,
        PRIVATE,
    ]
    assert all(result.schema == DOCUMENT_SCHEMA for result in results[:-1])
    assert clean_ids <= ids_by_stage[1]
    assert LONG in ids_by_stage[2] == ids_by_stage[3] == ids_by_stage[4]
    redacted_doc = collect_by_id(results[3])[PRIVATE]
    assert "jo.doe" not in redacted_doc["text"]
    assert redacted_doc["n_chars"] == len(redacted_doc["text"])


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    plan = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert plan.collect() == []
    assert {"doc_id", "sequence_id", "offset"} <= set(plan.columns)
