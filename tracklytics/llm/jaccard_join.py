"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

Candidate generation shuffles only band hashes and IDs. Candidate texts are then fetched and each
pair is verified against the full n-gram sets (see `links`), so there are no false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tracklytics.llm.batches import (
    apply_text_udf,
    ragged_range,
    make_struct_array,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from tracklytics.llm.hashing import combine_hashes, hash_shingles
from tracklytics.llm.links import SIGNATURE_SCHEMA, cluster_near_duplicates
from tracklytics.llm.tables import read_documents

_SHINGLE_BATCH_SIZE = 2048
_PATTERN_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LshBanding:
    """MinHash LSH banding. Documents are candidates if all ``rows`` hashes match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Choose the most rows per band that still meet ``recall``, to minimise false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes are too few for a recall of {recall}.")

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def signatures(self, shingle_sets: list[np.ndarray]) -> pa.StructArray:
        """Compute the fingerprint, band hashes and size of each shingle set."""
        num_hashes = self.bands * self.rows
        # Shingle hashes are already uniform, so multiplying by an odd number permutes them well.
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=(num_hashes, 1), dtype=np.uint32
            )
            | 1
        )
        minhashes = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(minhashes, shingle_sets):
            hashes32 = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * hashes32[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(row, permuted.min(axis=1), out=row)
        band_ids = np.tile(np.arange(self.bands, dtype=np.uint32), len(shingle_sets))
        keys = combine_hashes(
            [band_ids, *minhashes.reshape(-1, self.rows).T], len(band_ids)
        ).view(np.int64)
        digests = [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return make_struct_array(
            fingerprint=pa.array(digests, pa.binary()),
            keys=pa.FixedSizeListArray.from_arrays(keys, self.bands).cast(
                pa.list_(pa.int64())
            ),
            size=pa.array(map(len, shingle_sets), pa.int64()),
        )


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    width: int
    threshold: float

    def prepare(self, payloads: pa.Array) -> list[np.ndarray]:
        """Return the hashed shingle set of each text."""
        return [hash_shingles(text, self.width) for text in payloads.to_pylist()]

    def linked(self, rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of pairwise matches between ``rows`` and ``columns``."""
        overlaps = intersection_sizes(rows, columns)
        sizes = np.array(list(map(len, columns)))
        return np.array(
            [
                overlap / (len(row) + sizes - overlap) >= self.threshold
                for row, overlap in zip(rows, overlaps)
            ]
        )


def intersection_sizes(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets in ``rows`` and ``columns``.

    The result is the product of two incidence matrices. Values that occur in the same sets are
    merged into one weighted column, so the cost for near duplicates depends mostly on their
    differences.
    """
    sets = rows + columns
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    value_counts = np.diff(starts, append=len(values))
    counts_in_rows = np.add.reduceat(set_ids < len(rows), starts, dtype=np.int64)
    shared_value_ids = np.flatnonzero(
        (counts_in_rows > 0) & (counts_in_rows < value_counts)
    )
    set_hashes = np.random.default_rng(0).integers(
        1 << 64, size=len(sets), dtype=np.uint64
    )
    pattern_hashes = np.add.reduceat(set_hashes[set_ids], starts)[shared_value_ids]
    _, pattern_indices, pattern_counts = np.unique(
        pattern_hashes, return_index=True, return_counts=True
    )

    overlaps = np.zeros((len(rows), len(columns)))
    for start in range(0, len(pattern_indices), _PATTERN_BATCH_SIZE):
        batch_slice = slice(start, start + _PATTERN_BATCH_SIZE)
        value_ids = shared_value_ids[pattern_indices[batch_slice]]
        batch_set_ids = set_ids[
            ragged_range(starts[value_ids], value_counts[value_ids])
        ]
        incidence = np.zeros((len(sets), len(value_ids)))
        incidence[
            batch_set_ids, np.repeat(np.arange(len(value_ids)), value_counts[value_ids])
        ] = 1
        overlaps += (incidence[: len(rows)] * pattern_counts[batch_slice]) @ incidence[
            len(rows) :
        ].T
    return overlaps


def jaccard_join(
    docs_df: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    max_hashes: int = 160,
    block_rows: int = 2048,
    count_links: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents and return ``doc_id, class_id, n_links, kept, copy_of, text_hash`` for each.

    Two documents are linked if their lowercased ``width``-word shingle sets have a Jaccard
    similarity of at least ``threshold``. A pair exactly at the threshold is found with probability
    ``recall``, and closer pairs with higher probability. ``n_links`` counts a document's direct
    matches. ``class_id`` is the minimum ID in the connected component, and that document is marked
    ``kept``. ``copy_of`` is the minimum ID with an identical shingle set. If ``count_links`` is
    false, ``n_links`` is null and large near-duplicate clusters take linear, not quadratic, time.

    Text with fewer than ``width`` words forms one shingle. Null texts and texts with no words have
    no links. Rows with a null ID are dropped. Rows are deduplicated by ID; if their texts differ,
    the one with the smallest ``text_hash`` is used. Other columns are ignored.
    """
    banding = LshBanding.for_recall(threshold, recall, max_hashes)
    matcher = JaccardMatcher(width, threshold)
    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text_col).alias("version"),
        sanitize_text(text_col).alias("payload"),
    ).filter("id IS NOT NULL")
    signature = apply_text_udf(
        lambda batch: banding.signatures(matcher.prepare(batch)),
        SIGNATURE_SCHEMA,
        "payload",
    )
    clusters_df = cluster_near_duplicates(
        with_struct_fields(texts_df, signature),
        texts_df,
        matcher,
        block_rows,
        count_links,
    )
    return clusters_df.selectExpr(
        "id AS doc_id",
        "component AS class_id",
        "n_links",
        "id = component AS kept",
        "copy_of",
        "version AS text_hash",
    )


def drop_near_duplicates(
    docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Deduplicate ``docs_df``, keeping the lowest-ID document in each `jaccard_join` cluster.

    Rows with the same ID and text are collapsed into one. Rows excluded from the join are retained.
    """
    key_col = unique_column_name(docs_df)
    clusters_df = jaccard_join(
        docs_df, count_links=False, id_col=id_col, text_col=text_col, **options
    )
    duplicates_df = clusters_df.filter("NOT kept").select(
        F.concat_ws(":", "doc_id", "text_hash").alias(key_col)
    )
    keyed_df = docs_df.withColumn(
        key_col, F.concat_ws(":", F.col(id_col).cast("long"), F.xxhash64(text_col))
    )
    # Use a left join with a flag: an anti-join would be pushed below the map-side deduplication.
    flag_col = f"{key_col}_"
    flagged_df = keyed_df.dropDuplicates([key_col]).join(
        duplicates_df.withColumn(flag_col, F.lit(1)), key_col, "left"
    )
    return flagged_df.filter(F.isnull(flag_col)).drop(key_col, flag_col)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    return jaccard_join(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links", "kept"
    )
