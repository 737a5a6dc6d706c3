"""Pseudonymise PII and credentials with surrogates that are consistent across a corpus.

A surrogate is a keyed function of its entity, so all mentions agree without a lookup table. A
collision check over all distinct entities then regenerates any surrogate that equals another
surrogate or a real entity. Only these overrides are joined back to the documents. Below the
broadcast threshold, Spark broadcasts them and avoids shuffling the texts; above it, Spark uses a
shuffle join.

The intermediate tables contain raw PII, so protect the shared directory like the corpus itself.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.llm.batches import (
    apply_text_udf,
    make_struct_array,
    unique_column_name,
)
from tracklytics.llm.pii_detection import find_mentions
from tracklytics.llm.surrogates import format_surrogate, surrogate
from tracklytics.llm.tables import read_documents
from tracklytics.operators.joins import lookup_join
from tracklytics.session import materialize, materialize_with_metrics

SURROGATE_SECRET_CONF_KEY = "spark.tracklytics.surrogate.secret"
_INSECURE_DEFAULT_KEY = "not a secret"
_MAX_ATTEMPTS = 64
_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Read `SURROGATE_SECRET_CONF_KEY`, falling back to an insecure default for testing only."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF_KEY, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set: anyone could test guesses against the surrogates.",
            SURROGATE_SECRET_CONF_KEY,
        )
    return (secret or _INSECURE_DEFAULT_KEY).encode()


def pseudonymize_pii(
    docs: DataFrame, secret: bytes, text_col: str = "text"
) -> DataFrame:
    """Replace PII in ``text_col`` and add or overwrite ``spans`` with the surrogate positions.

    Covers names; street, e-mail and IP addresses; phone, card, bank and social security numbers;
    and credentials. Across ``docs``, entities map one-to-one to surrogates, and no surrogate equals
    a real entity. On a collision, the entity that sorts first by attempt, kind and value keeps its
    surrogate.

    All rows are returned, including duplicates. Null texts and texts without entities are left
    unchanged and have no spans.
    """
    text_hash_col = unique_column_name(docs)
    attempts_col = f"{text_hash_col}_"
    hashed_docs = docs.withColumn(text_hash_col, F.xxhash64(text_col))
    entities_expr = apply_text_udf(
        _extract_entities, "array<struct<kind: string, value: string>>", text_col
    )
    mentions = hashed_docs.select(text_hash_col, entities_expr.alias("found")).select(
        text_hash_col, F.inline("found")
    )
    mentions = materialize(mentions)

    resolved = resolve_collisions(mentions.select("kind", "value").distinct(), secret)
    overrides = materialize(
        lookup_join(mentions, resolved.filter("attempt > 0"), ["kind", "value"])
        .groupBy(text_hash_col)
        .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias(attempts_col))
    )
    replace_expr = apply_text_udf(
        lambda texts, attempts: _replace_mentions(texts, attempts, secret),
        "text string, spans array<struct<kind: string, start: long, end: long>>",
        text_col,
        F.col(attempts_col),
    )
    result = F.col(attempts_col)
    return (
        lookup_join(hashed_docs, overrides, [text_hash_col], "left")
        .withColumn(attempts_col, replace_expr)
        .withColumns(
            {text_col: F.coalesce(result["text"], text_col), "spans": result["spans"]}
        )
        .drop(text_hash_col, attempts_col)
    )


def resolve_collisions(entities: DataFrame, secret: bytes) -> DataFrame:
    """Return the first unused ``surrogate`` and its ``attempt`` per distinct ``kind, value``."""

    def build_surrogate_expr(attempt: int) -> Column:
        def generate_surrogates(kinds, values):
            pairs = zip(kinds.to_pylist(), values.to_pylist())
            return pa.array(
                [surrogate(secret, *pair, attempt) for pair in pairs], pa.string()
            )

        return F.arrow_udf(generate_surrogates, "string")("kind", "value")

    # Reserve every real value as attempt -1, so that it outranks any generated surrogate.
    reserved = entities.withColumns({"surrogate": F.col("value"), "attempt": F.lit(-1)})
    priority_window = Window.partitionBy("surrogate").orderBy(
        "attempt", "kind", "value"
    )
    for attempt in range(_MAX_ATTEMPTS):
        candidates = entities.withColumns(
            {"surrogate": build_surrogate_expr(attempt), "attempt": F.lit(attempt)}
        )
        candidates, counts = materialize_with_metrics(
            candidates.unionByName(reserved)
            .withColumn("lost", F.row_number().over(priority_window) > 1)
            .filter(F.col("attempt") == attempt),
            lost=F.count_if("lost"),
        )
        reserved = reserved.unionByName(candidates.filter("NOT lost").drop("lost"))
        if not counts["lost"]:
            return reserved.filter("attempt >= 0")
        entities = candidates.filter("lost").select("kind", "value")
    raise RuntimeError(
        "The corpus holds so many entities of one format that none is left free."
    )


def _extract_entities(texts: pa.Array) -> pa.Array:
    distinct_entities = [
        sorted({mention[2:] for mention in mentions})
        for mentions in find_mentions(texts)
    ]
    return pa.array(distinct_entities, _ENTITIES_TYPE)


def _replace_mentions(
    texts: pa.Array, overrides: pa.Array, secret: bytes
) -> pa.StructArray:
    """Return each pseudonymised text (null if unchanged) and the spans of its surrogates."""
    new_texts = [None] * len(texts)
    new_spans = [[] for _ in range(len(texts))]
    for row, mentions in enumerate(find_mentions(texts)):
        if not mentions:
            continue
        row_overrides = overrides[row].as_py() or ()
        attempts = {
            (entity["kind"], entity["value"]): entity["attempt"]
            for entity in row_overrides
        }
        text = texts[row].as_py()
        parts = []
        read_pos = 0
        write_pos = 0
        for start, end, kind, value in mentions:
            replacement = surrogate(secret, kind, value, attempts.get((kind, value), 0))
            parts += [
                text[read_pos:start],
                format_surrogate(text[start:end], kind, replacement),
            ]
            write_pos += start - read_pos + len(parts[-1])
            new_spans[row].append((kind, write_pos - len(parts[-1]), write_pos))
            read_pos = end
        new_texts[row] = "".join(parts) + text[read_pos:]
    return make_struct_array(
        text=pa.array(new_texts, pa.string()), spans=pa.array(new_spans, _SPANS_TYPE)
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents pseudonymised, with surrogate spans and replacement counts."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymized = pseudonymize_pii(docs, get_surrogate_secret(spark))
    return pseudonymized.withColumn("n_replaced", F.size("spans").cast("long"))
