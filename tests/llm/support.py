"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import df_from_dicts, collect_rows
from tracklytics.schema import INT, LONG, TEXT, build_schema

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
LABEL_SCHEMA = build_schema(doc_id=LONG, quality=INT, toxic=INT)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 345 !?",
    "x" * 30_000,
    "é😀中\u0000 \u001c▁ ΟΔΟΣ İ é ́\r\n  end  ",
    "a few words again and " * 60_000,
]


def documents(spark: SparkSession, docs: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows, numbered from 0 by default."""
    rows = [doc if isinstance(doc, dict) else {"text": doc} for doc in docs]
    return df_from_dicts(
        spark, [{"doc_id": n, **row} for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    intermediate_columns = (
        "id key version payload weight size count part draw group block _ _key_hash a.b"
    )
    return df.withColumns(
        dict.fromkeys([*intermediate_columns.split(), *extra_columns], F.lit("extra"))
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that IDs are unique."""
    rows = collect_rows(df)
    assert len(rows) == len({row[id_col] for row in rows})
    return {row[id_col]: row for row in rows}


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def brute_force_components(
    items: dict[int, object], is_linked
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and map each ID to (degree, lowest ID in its connected component)."""
    neighbors = {
        a: {b for b in items if a != b and is_linked(items[a], items[b])} for a in items
    }
    labels = {a: a for a in items}
    while (
        new_labels := {a: min(labels[b] for b in {a, *neighbors[a]}) for a in items}
    ) != labels:
        labels = new_labels
    return {a: (len(neighbors[a]), labels[a]) for a in items}


def write_corpus(output_dir: Path, docs: list[dict], labels: list[dict]) -> str:
    for name, rows, schema in [
        ("documents", docs, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
    ]:
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
