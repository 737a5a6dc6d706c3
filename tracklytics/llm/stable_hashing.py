"""Shuffle-efficient Euclidean p-stable locality-sensitive hashing (LSH; Datar et al., 2004).

A vector's *code* is a pool of Gaussian projections, each randomly shifted and quantised. Each hash
table buckets vectors by a random subset of these projections, so nearby vectors collide in at least
one table with a known probability.

This requires hundreds of tables, whose buckets are nearly all singletons. To reduce shuffle volume,
tables are grouped into *bundles* that share their first few projections. A code is shuffled once
per bundle, keyed by the hash of those projections (its *region*), and the bundle's buckets are
computed locally within each region.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklytics.llm.batches import flatten_with_offsets, map_groups
from tracklytics.llm.hashing import HASH_MULTIPLIER
from tracklytics.operators.joins import lookup_join
from tracklytics.session import materialize

# The bucket width is four times the maximum match distance, as the paper recommends.
_BUCKET_WIDTH_TO_RADIUS_RATIO = 4
# Target number of false-positive collisions per vector, in one region and in one bucket.
_STRANGERS_PER_REGION = 1024
_STRANGERS_PER_BUCKET = 0.0005
_TABLES_PER_GROUP = 128
# Pool size as a multiple of the projections per table, large enough that tables overlap little.
_POOL_TO_TABLE_RATIO = 10
_PROJECTION_BATCH_SIZE = 1 << 20


def collision_probability(distance: float, bucket_width: float) -> float:
    """Return the probability that points ``distance`` apart collide in one quantised projection."""
    ratio = bucket_width / distance
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each use ``projections`` projections with a bucket width of ``cell``.

    Tables in the same bundle share ``common`` of those projections.
    """

    bundles: int
    projections: int
    common: int
    cell: float

    @classmethod
    def for_recall(
        cls, min_cosine: float, recall: float, vector_count: int
    ) -> HashTables:
        """Choose enough projections to separate orthogonal vectors and tables to reach ``recall``."""
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("The cosine and the recall must be between 0 and 1.")
        radius = math.sqrt(2 - 2 * min_cosine)
        bucket_width = _BUCKET_WIDTH_TO_RADIUS_RATIO * radius
        p_orthogonal = collision_probability(math.sqrt(2), bucket_width)
        n_projections, n_shared = (
            max(
                1,
                math.ceil(
                    math.log(false_positives / max(vector_count, 1), p_orthogonal)
                ),
            )
            for false_positives in (_STRANGERS_PER_BUCKET, _STRANGERS_PER_REGION)
        )
        make_tables = partial(replace, cls(0, n_projections, n_shared, bucket_width))
        min_bundles = bisect_left(
            range(1 << 62), recall, key=lambda n: make_tables(bundles=n).recall(radius)
        )
        return make_tables(bundles=min_bundles)

    def recall(self, distance: float) -> float:
        """Return the probability that two vectors ``distance`` apart share at least one bucket."""
        p_collision = collision_probability(distance, self.cell)
        pool_size = self._pool
        n_unshared = self.projections - self.common
        p_total = 0.0
        for n_matches in range(self.projections, pool_size + 1):
            p_region = math.comb(n_matches, self.common) / math.comb(
                pool_size, self.common
            )
            p_bucket = math.comb(n_matches - self.common, n_unshared) / math.comb(
                pool_size - self.common, n_unshared
            )
            p_bundle = p_region * (1 - (1 - p_bucket) ** _TABLES_PER_GROUP)
            p_matches = (
                math.comb(pool_size, n_matches)
                * p_collision**n_matches
                * (1 - p_collision) ** (pool_size - n_matches)
            )
            p_total += p_matches * (1 - (1 - p_bundle) ** self.bundles)
        return p_total

    @property
    def _bits(self) -> int:
        """Bits per quantised projection, enough to cover five standard deviations."""
        return next(bits for bits in (2, 4, 8, 16, 32) if self.cell * 2**bits >= 5)

    @property
    def _pool(self) -> int:
        values_per_word = 64 // self._bits
        return (
            math.ceil(_POOL_TO_TABLE_RATIO * self.projections / values_per_word)
            * values_per_word
        )

    def _packed(self, values: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of ``values`` into 64-bit words."""
        bit_offsets = np.arange(0, 64, self._bits, dtype=np.uint64)
        low_bits = (
            (values % (1 << self._bits))
            .astype(np.uint64)
            .reshape(len(values), -1, len(bit_offsets))
        )
        return (low_bits << bit_offsets).sum(axis=2)

    @cached_property
    def _masks(self) -> np.ndarray:
        """Code bitmasks for each bundle: the region mask, followed by one mask per table."""
        rng, masks = np.random.default_rng(1), []
        for _ in range(self.bundles):
            shared, unshared = np.split(rng.permutation(self._pool), [self.common])
            selected = np.zeros((1 + _TABLES_PER_GROUP, self._pool), np.int64)
            selected[:, shared] = selected[
                1:, unshared[: self.projections - self.common]
            ] = -1
            selected[1:, unshared] = rng.permuted(selected[1:, unshared], axis=1)
            masks.append(self._packed(selected))
        return np.array(masks)

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the quantised projections of each unit vector, packed into 64-bit words."""
        rng = np.random.default_rng(0)
        pool_size = self._pool
        shifts = rng.random(pool_size)
        directions = rng.standard_normal((unit_vectors.shape[1], pool_size))
        chunks = np.array_split(
            unit_vectors,
            math.ceil(len(unit_vectors) * pool_size / _PROJECTION_BATCH_SIZE),
        )
        quantised = (
            np.floor(chunk @ directions / self.cell + shifts) for chunk in chunks
        )
        return np.concatenate(
            [self._packed(chunk.astype(np.int64)) for chunk in quantised]
        )

    def regions(
        self, codes: np.ndarray, space_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the codes' regions for each bundle. Different vector spaces never share a region."""
        for bundle, mask in enumerate(self._masks[:, 0]):
            yield _hash_rows(space_hashes + np.uint64(bundle), codes & mask)

    def buckets(
        self, codes: np.ndarray, regions: np.ndarray, bundles: np.ndarray | int
    ) -> Iterator[np.ndarray]:
        """Yield the codes' buckets within their regions, for each table in the bundle."""
        for table in range(1, 1 + _TABLES_PER_GROUP):
            masks = self._masks[:, table].take(bundles, axis=0)
            yield _hash_rows(regions + np.uint64(table), codes & masks)


def _hash_rows(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each row of ``words`` with its seed, mixing in the high bits so they fully contribute."""
    hashes = seeds * HASH_MULTIPLIER
    for column in words.T:
        hashes ^= column
        hashes ^= hashes >> 32
        hashes *= HASH_MULTIPLIER
    return hashes


def shared_buckets(coded: DataFrame, tables: HashTables, region_rows: int) -> DataFrame:
    """Return ``id, key`` rows such that any two vectors that share a bucket share a key.

    ``coded`` has columns ``id`` and ``keys`` (a hash of the vector's space, followed by its code).
    Skewed regions with more than ``region_rows`` vectors are salted across several tasks. Those
    tasks cannot identify singleton buckets, so they emit every bucket.
    """
    assignments = coded.select("id", "keys").mapInArrow(
        partial(_assign_regions, tables=tables),
        "id long, bundle int, region long, code array<long>",
    )
    salt_counts = assignments.groupBy("region").agg(
        F.ceil(F.count("*") / region_rows).alias("parts")
    )
    salted = lookup_join(
        assignments, materialize(salt_counts.where("parts > 1")), ["region"], "left"
    ).selectExpr(
        *assignments.columns, "coalesce(1 + pmod(xxhash64(id), parts), 0) AS part"
    )
    keys = map_groups(
        salted,
        ["region", "part"],
        partial(_compute_bucket_keys, tables=tables),
        "id long, key long",
    )
    return materialize(keys.distinct())


def _to_uint64_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        flatten_with_offsets(list_array)[0]
        .to_numpy()
        .view(np.uint64)
        .reshape(len(list_array), -1)
    )


def _assign_regions(
    batches: Iterable[pa.RecordBatch], tables: HashTables
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        words = _to_uint64_matrix(batch["keys"])
        space_hashes, codes = words[:, 0], words[:, 1:]
        code_array = pa.FixedSizeListArray.from_arrays(
            codes.ravel().view(np.int64), codes.shape[1]
        )
        for bundle, regions in enumerate(tables.regions(codes, space_hashes)):
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "bundle": np.full(len(batch), bundle, np.int32),
                    "region": regions.view(np.int64),
                    "code": code_array.cast(pa.list_(pa.int64())),
                }
            )


def _compute_bucket_keys(
    batch: pa.RecordBatch, _: np.ndarray, tables: HashTables
) -> pa.RecordBatch:
    """Key each bucket by its minimum id, or by its hash if the region is salted.

    Using the minimum id gives a pair few distinct keys, even if it collides in many tables.
    """
    ids, bundles, regions = (
        batch[name].to_numpy() for name in ("id", "bundle", "region")
    )
    is_salted = batch["part"].to_numpy() > 0
    member_ids, keys = [], []
    for buckets in tables.buckets(
        _to_uint64_matrix(batch["code"]), regions.view(np.uint64), bundles
    ):
        bucket_indices, unique_buckets = pd.factorize(buckets)
        min_ids = np.full(len(unique_buckets), ids.max())
        np.minimum.at(min_ids, bucket_indices, ids)
        has_smaller_id = (min_ids[bucket_indices] != ids) & ~is_salted
        representative_ids = min_ids[bucket_indices[has_smaller_id]]
        member_ids += [ids[has_smaller_id], representative_ids, ids[is_salted]]
        keys += [
            representative_ids,
            representative_ids,
            buckets[is_salted].view(np.int64),
        ]
    return pa.record_batch(
        {"id": np.concatenate(member_ids), "key": np.concatenate(keys)}
    )
