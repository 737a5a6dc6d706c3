"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned by id into shards of bounded size. Each shard quantizes every
dimension into equal-frequency cells. A query scans the cells to get lower and upper bounds on its
distance to each vector, then computes exact distances in ascending lower-bound order until no
remaining candidate can enter the top k. Results from all shards are merged per query.

Queries are grouped into blocks and equi-joined to the shards. Nothing is broadcast or collected,
and duplicate vectors are distributed like any other rows, so they cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tracklytics.llm.batches import flatten_with_offsets, prepare_executors
from tracklytics.llm.tables import is_finite_vector, read_embeddings

METRICS = ("inner_product", "euclidean")
# Limits on the squared norm that keep scores from overflowing their type.
_MAX_SQUARED_NORM = {"long": 2.0**61, "double": 1e300}
_DTYPES = {"long": np.int64, "double": np.float64}
_BOUNDS_BATCH_SIZE = 1 << 20
# Relative tolerance for widening distance bounds, well above floating-point rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index. ``shards`` has a row per shard and dimensionality; it can be saved and loaded."""

    shards: DataFrame
    shard_count: int
    number_type: str


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bits: int = 6,
    shard_components: int = 1 << 19,
) -> VectorIndex:
    """Build an index with ``bits`` per component and about ``shard_components`` per shard.

    Integer vectors are scored with exact integer arithmetic, others in double precision. A row is
    dropped if its id is null, or its vector is null, empty, contains a null or non-finite
    component, or has a norm large enough to overflow a score. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8.")
    is_integral = isinstance(
        vectors.schema[vector_col].dataType.elementType, IntegralType
    )
    number_type = "long" if is_integral else "double"
    shards, shard_count = _pack_blocks(
        _filter_valid_vectors(vectors, id_col, vector_col, number_type),
        shard_components,
        ["ids", "vectors", "cells", "lows", "highs", "norms"],
        lambda ids, matrix: (
            ids,
            matrix,
            *_quantize_vectors(matrix.astype(np.float64), bits),
        ),
    )
    return VectorIndex(
        shards.withColumnRenamed("block", "shard"), shard_count, number_type
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = False,
    block_components: int = 1 << 17,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as ``query_id, rank, vec_id, score``.

    The score is the inner product or the negative squared Euclidean distance. Ties are broken by
    ascending id. A query is compared only to vectors of the same dimensionality. Queries are
    filtered and deduplicated as in `build_index`. The result is empty if there are no valid
    queries or the index is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive, and the metric one of {METRICS}.")
    is_integral = isinstance(
        queries.schema[vector_col].dataType.elementType, IntegralType
    )
    if index.number_type == "long" and not is_integral:
        raise TypeError("An index of integer vectors takes integer queries.")
    query_blocks, _ = _pack_blocks(
        _filter_valid_vectors(queries, id_col, vector_col, index.number_type),
        block_components,
        ["query_ids", "queries"],
        lambda ids, matrix: (ids, matrix),
    )
    shard_ids = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(index.shard_count - 1))
    )
    tiles = index.shards.join(
        query_blocks.withColumn("shard", shard_ids), ["dims", "shard"]
    )
    dtype = _DTYPES[index.number_type]

    def search_partition(batches):
        for batch in batches:
            for row_idx in range(len(batch)):
                (tile,) = batch[row_idx : row_idx + 1].to_pylist()
                yield from _search_tile(
                    tile, dtype, k, metric == "euclidean", exclude_own_id
                )

    matches = tiles.mapInArrow(
        search_partition, f"query_id long, vec_id long, score {index.number_type}"
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(
    rows: DataFrame, id_col: str, vector_col: str, number_type: str
) -> DataFrame:
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{number_type}>").alias("vector"),
    )
    # A null or non-finite component makes the squared norm null, NaN or infinite.
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.filter("id IS NOT NULL AND size(vector) > 0").filter(
        squared_norm < _MAX_SQUARED_NORM[number_type]
    )


def _pack_blocks(
    rows: DataFrame,
    block_components: int,
    names: list[str],
    build_arrays: Callable[..., tuple],
) -> tuple[DataFrame, int]:
    """Hash-partition vectors into blocks and return the packed blocks and the block count.

    Each row has ``dims``, ``block`` and one binary column per array in ``build_arrays(ids, matrix)``.
    """
    prepare_executors(rows.sparkSession)
    rows = rows.withColumn("dims", F.size("vector"))
    block_count = max(
        1, math.ceil((rows.agg(F.sum("dims")).first()[0] or 0) / block_components)
    )

    def pack_block(key, group):
        dims, block = key
        ids = group["id"].to_numpy()
        matrix = (
            flatten_with_offsets(group["vector"])[0].to_numpy().reshape(len(ids), -1)
        )
        order = np.lexsort((*matrix.T[::-1], ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
        packed = [
            [array.tobytes()] for array in build_arrays(ids[order], matrix[order])
        ]
        return pa.table(
            [pa.array([dims]), pa.array([block]), *packed], ["dims", "block", *names]
        )

    bucketed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(block_count)))
    schema = ", ".join(["dims int, block long", *(f"{name} binary" for name in names)])
    return (
        bucketed.groupBy("dims", "block").applyInArrow(pack_block, schema),
        block_count,
    )


def _quantize_vectors(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """Return each component's cell index, each cell's min and max, and the squared norms."""
    vector_count = len(vectors)
    cell_by_rank = (
        np.arange(vector_count) * min(vector_count, 1 << bits) // vector_count
    )
    first_idx = np.unique(cell_by_rank, return_index=True)[1]
    order = np.argsort(vectors, axis=0, kind="stable")
    cells = np.empty(vectors.shape, np.uint8)
    np.put_along_axis(cells, order, cell_by_rank[:, None], axis=0)
    sorted_values = np.take_along_axis(vectors, order, axis=0)
    last_idx = np.append(first_idx[1:], vector_count) - 1
    return (
        cells,
        sorted_values[first_idx],
        sorted_values[last_idx],
        np.square(vectors).sum(axis=1),
    )


def _search_tile(
    tile: dict, dtype: type, k: int, euclidean: bool, exclude_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's top k for each query in one block. Distance is the negated score."""

    def read_matrix(name: str, element_type: type) -> np.ndarray:
        return np.frombuffer(tile[name], element_type).reshape(-1, tile["dims"])

    ids, query_ids = (
        np.frombuffer(tile[name], np.int64) for name in ("ids", "query_ids")
    )
    vectors = read_matrix("vectors", dtype)
    queries = read_matrix("queries", dtype)
    cells = read_matrix("cells", np.uint8)
    squared_norms = np.frombuffer(tile["norms"])
    lows, highs = (
        np.take_along_axis(read_matrix(name, float), cells, 0)
        for name in ("lows", "highs")
    )
    centers = (lows + highs) / 2
    radii = (highs - lows) / 2 + _TOLERANCE * (np.abs(lows) + np.abs(highs))

    batch_size = max(1, _BOUNDS_BATCH_SIZE // len(ids))
    for start in range(0, len(queries), batch_size):
        batch, batch_ids = (
            queries[start : start + batch_size],
            query_ids[start : start + batch_size],
        )
        float_batch = batch.astype(np.float64)
        estimate = -(float_batch @ centers.T)
        error = np.abs(float_batch) @ radii.T
        if euclidean:
            norm_terms = np.square(float_batch).sum(axis=1)[:, None] + squared_norms
            estimate = norm_terms + 2 * estimate
            error = _TOLERANCE * norm_terms + 2 * error
        if exclude_own_id:
            estimate[batch_ids[:, None] == ids] = np.inf
        lower, kth = estimate - error, min(k, len(ids)) - 1
        kth_upper_bound = np.partition(estimate + error, kth, axis=1)[:, kth, None]
        is_candidate = (lower <= kth_upper_bound) & (lower < np.inf)
        indices, distances = zip(
            *(
                _refine(query, vectors, np.flatnonzero(mask), bounds, k, euclidean)
                for query, mask, bounds in zip(batch, is_candidate, lower)
            )
        )
        yield pa.record_batch(
            {
                "query_id": np.repeat(batch_ids, list(map(len, indices))),
                "vec_id": ids[np.concatenate(indices)],
                "score": 0 - np.concatenate(distances),
            }
        )


def _refine(
    query: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    lower: np.ndarray,
    k: int,
    euclidean: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Score candidates by ascending lower bound, in doubling batches, until the top k is final."""
    remaining = candidates[np.argsort(lower[candidates])]
    indices = remaining[:0]
    distances = query[:0]
    batch_size = k
    while len(remaining) and (len(indices) < k or lower[remaining[0]] <= distances[-1]):
        batch = remaining[:batch_size]
        remaining = remaining[batch_size:]
        batch_size = 2 * batch_size
        terms = (
            np.square(vectors[batch] - query) if euclidean else vectors[batch] * -query
        )
        indices = np.append(indices, batch)
        distances = np.append(distances, terms.sum(axis=1))
        # Shard rows are sorted by id, so breaking ties by index also breaks them by id.
        top_k = np.lexsort((indices, distances))[:k]
        indices = indices[top_k]
        distances = distances[top_k]
    return indices, distances


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for every twentieth embedding.

    Components are first quantized to integers in units of 1/64.
    """
    vectors = (
        read_embeddings(spark, data_dir)
        .filter(is_finite_vector(F.col("embedding")))
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS embedding"
        )
    )
    return search(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20, exclude_own_id=True
    )
