"""Near-duplicate detection for embeddings using Euclidean p-stable LSH.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance.
Quantised random projections assign vectors to buckets in multiple hash tables (see
`stable_hashing`). Candidate pairs in each bucket are then verified by exact cosine similarity
(see `links`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tracklytics.llm.batches import flatten_with_offsets, prepare_executors
from tracklytics.llm.hashing import hash_words
from tracklytics.llm.links import SIGNATURE_SCHEMA, cluster_near_duplicates
from tracklytics.llm.stable_hashing import HashTables, shared_buckets
from tracklytics.llm.tables import is_finite_vector, read_embeddings

# Codes within a region are only hashed, not compared pairwise, so a region can exceed a block.
_BLOCKS_PER_REGION = 8


def _compute_signatures(
    batch: pa.RecordBatch, tables: HashTables
) -> Iterator[pa.RecordBatch]:
    """Yield LSH signatures for a batch of valid vectors, one output batch per vector length."""
    dims = np.diff(flatten_with_offsets(batch["payload"].field("vector"))[1])
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        spaces = rows["payload"].field("space").to_pylist()
        values = flatten_with_offsets(rows["payload"].field("vector"))[0].to_numpy()
        unit_vectors = _l2_normalize(values.astype(np.float64).reshape(-1, dim))
        keys = np.column_stack([hash_words(spaces), tables.codes(unit_vectors)]).view(
            np.int64
        )
        digests = [
            xxh3_128_digest(space.encode() + vec.tobytes())
            for space, vec in zip(spaces, unit_vectors)
        ]
        yield pa.record_batch(
            {
                "id": rows["id"],
                "version": rows["version"],
                "fingerprint": pa.array(digests, pa.binary()),
                "keys": pa.array(list(keys), pa.list_(pa.int64())),
                "size": np.full(len(rows), dim),
            }
        )


@dataclass(frozen=True)
class CosineMatcher:
    """Matches vectors in the same space with float64 cosine similarity >= ``min_cosine``."""

    min_cosine: float

    def prepare(self, payloads: pa.StructArray) -> list[tuple[int, np.ndarray]]:
        """Return (space ID, unit vector) pairs, with vectors zero-padded to a common length."""
        values, offsets = flatten_with_offsets(payloads.field("vector"))
        dims = np.diff(offsets)
        vectors = np.zeros((len(dims), dims.max()))
        vectors[np.arange(dims.max()) < dims[:, None]] = values.to_numpy()
        space_ids = payloads.field("space").dictionary_encode().indices.to_numpy()
        return list(zip(space_ids, _l2_normalize(vectors)))

    def linked(self, rows: list, columns: list) -> np.ndarray:
        """Return a boolean matrix of pairwise matches between ``rows`` and ``columns``."""
        row_spaces, row_vectors = map(np.array, zip(*rows))
        col_spaces, col_vectors = map(np.array, zip(*columns))
        return (row_vectors @ col_vectors.T >= self.min_cosine) & (
            row_spaces[:, None] == col_spaces
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Rescale first to avoid overflow or underflow when squaring.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def link_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = 0.93,
    group_col: str | None = None,
    recall: float = 0.99,
    block_rows: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near duplicates and return ``vec_id, n_links, component_id, kept`` per vector.

    Vectors with the same length, and the same ``group_col`` if given, are linked when their cosine
    similarity is at least ``min_cosine``. A pair exactly at the threshold is found with probability
    ``recall`` regardless of input size, and closer pairs with higher probability. ``component_id``
    is the minimum ID in the connected component, and that vector is marked ``kept``.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null group. Rows with a null ID are dropped. Rows are deduplicated by ID; if they
    conflict, the one with the smallest hash is used. Other columns are ignored.
    """
    prepare_executors(embeddings_df.sparkSession)
    group = F.col(group_col) if group_col else F.lit(0)
    # Upcast float32 only inside the tasks, which halves the shuffle size.
    is_float32 = embeddings_df.select(vector_col).dtypes[0][1] == "array<float>"
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    space = F.concat_ws(":", F.size(vector), group.cast("string"))
    is_valid = (
        group.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    prepared_df = embeddings_df.select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(space, vector).alias("version"),
        F.struct(space.alias("space"), vector.alias("vector")).alias("payload"),
        is_valid.alias("usable"),
    ).filter("id IS NOT NULL")

    max_group_size = (
        embeddings_df.select(group.alias("of"))
        .groupBy("of")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    tables = HashTables.for_recall(min_cosine, recall, max_group_size or 0)
    payloads_df = prepared_df.filter("usable").drop("usable")
    signatures_df = payloads_df.mapInArrow(
        lambda batches: (
            signatures
            for batch in batches
            for signatures in _compute_signatures(batch, tables)
        ),
        f"id long, version long, {SIGNATURE_SCHEMA}",
    ).unionByName(
        prepared_df.filter("NOT usable").select("id", "version"),
        allowMissingColumns=True,
    )
    bucket_fn = partial(
        shared_buckets, tables=tables, region_rows=_BLOCKS_PER_REGION * block_rows
    )
    matcher = CosineMatcher(min_cosine)
    return cluster_near_duplicates(
        signatures_df, payloads_df, matcher, block_rows, buckets=bucket_fn
    ).selectExpr(
        "id AS vec_id", "n_links", "component AS component_id", "id = component AS kept"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity threshold of 0.93."""
    return link_embeddings(read_embeddings(spark, data_dir), 0.93, group_col="label")
