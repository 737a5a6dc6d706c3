"""Turn locality-sensitive hashing (LSH) buckets into verified links and connected components.

Candidate pairs are never materialized as rows, so buckets can be arbitrarily skewed:

1. Items are deduplicated by fingerprint into weighted representatives.
2. Each bucket with several representatives gets a leader. Each member is assigned to the minimum
   leader of its buckets, and a leader's members are split into *blocks* of bounded size. A cluster
   of near-duplicates thus lands in one or a few blocks, however many buckets it shares.
3. A pair of blocks forms a *tile*. A payload is replicated to the tiles that pair its block with
   the blocks of every leader found in its buckets. Each pair of items belongs to only one tile, so
   no link is counted twice.
4. A task compares a tile as a matrix and returns only each item's link count and one edge of a
   spanning forest. The forests are merged into connected components.

Counting the links in a cluster requires all of its tiles. Finding only the components does not:
items already known to be connected can be skipped, so the cost per cluster stays linear.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklytics.llm.batches import map_groups
from tracklytics.operators.graph import connected_components
from tracklytics.operators.joins import lookup_join
from tracklytics.session import materialize

# Items with a null fingerprint are never linked. ``size`` is the number of values in the payload.
SIGNATURE_SCHEMA = "fingerprint binary, keys array<long>, size long"
_VALUES_PER_BLOCK = 1 << 19


class Matcher(Protocol):
    """Exact verification that decides which candidate pairs are linked."""

    def prepare(self, payloads: pa.Array) -> list:
        """Convert each payload to the format that `linked` expects."""

    def linked(self, rows: list, columns: list) -> np.ndarray:
        """Return a Boolean matrix indicating which ``rows`` match which ``columns``."""


def _explode_bucket_keys(items: DataFrame) -> DataFrame:
    return items.select("id", F.explode("keys").alias("key"))


def cluster_near_duplicates(
    signatures_df: DataFrame,
    payloads_df: DataFrame,
    matcher: Matcher,
    block_rows: int,
    count_links: bool = True,
    buckets: Callable[[DataFrame], DataFrame] = _explode_bucket_keys,
) -> DataFrame:
    """Cluster near-duplicates, returning ``id, version, copy_of, n_links, component`` per id.

    ``signatures_df`` has the `SIGNATURE_SCHEMA` columns and ``payloads_df`` has ``payload``. Both
    have a non-null ``id`` and a ``version`` (a content hash); only an id's minimum version is used.
    ``copy_of`` is the minimum id with the same fingerprint, and ``component`` is the minimum id in
    the connected component. A block holds up to about ``block_rows`` items, fewer if they are large.
    ``n_links`` is null unless ``count_links`` is set. ``buckets`` maps the items' ``id`` and
    ``keys`` to one ``id, key`` row per bucket; by default each key is a bucket.
    """
    signature = F.struct("version", "fingerprint", "keys", "size")
    items_df = signatures_df.groupBy("id").agg(
        F.min_by(signature, "version").alias("least")
    )
    items_df = materialize(items_df.select("id", "least.*"))
    deduped_df = materialize(
        items_df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min_by(F.struct("id", "version", "keys", "size"), "id").alias("first"),
            F.count("*").alias("weight"),
        )
        .select("fingerprint", "first.*", "weight")
    )

    candidates_df = _assign_leaders(
        deduped_df, buckets(deduped_df), payloads_df, block_rows
    )
    if count_links:
        links_df = _compare_blocks(
            _assign_blocks(candidates_df), matcher, _all_block_indices()
        )
    else:
        links_df = _find_spanning_links(candidates_df, matcher)

    components_df = _label_components(links_df)
    clusters_df = (
        deduped_df.join(
            links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components_df, "id", "left")
        .selectExpr("fingerprint", "id AS copy_of", "weight", "links", "component")
    )
    return lookup_join(items_df, clusters_df, ["fingerprint"], "left").selectExpr(
        "id",
        "version",
        "coalesce(copy_of, id) AS copy_of",
        f"IF({count_links}, coalesce(weight - 1, 0) + coalesce(links, 0), NULL) AS n_links",
        "coalesce(component, copy_of, id) AS component",
    )


def _assign_leaders(
    deduped_df: DataFrame,
    postings_df: DataFrame,
    payloads_df: DataFrame,
    block_rows: int,
) -> DataFrame:
    """Return items that share a bucket, with ``leader``, shared ``keys`` and block ``share``."""
    leaders_df = (
        postings_df.groupBy("key")
        .agg(F.min(F.xxhash64("id")).alias("leader"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    block_fraction = F.greatest(
        F.col("size") / _VALUES_PER_BLOCK, F.lit(1 / block_rows)
    )
    # Cast to decimal so that sums do not depend on aggregation order.
    block_fraction = block_fraction.cast("decimal(18,9)").alias("share")
    candidates_df = (
        lookup_join(postings_df, leaders_df, ["key"])
        .groupBy("id")
        .agg(F.min("leader").alias("leader"), F.collect_list("key").alias("keys"))
        .join(deduped_df.select("id", "version", "weight", block_fraction), "id")
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the payloads.
    joined_df = payloads_df.join(candidates_df.hint("shuffle_hash"), ["id", "version"])
    return materialize(joined_df.dropDuplicates(["id"]))


def _assign_blocks(candidates_df: DataFrame) -> DataFrame:
    """Add the leader's block count (``blocks``) and the item's block index (``block``)."""
    block_counts_df = candidates_df.groupBy("leader").agg(
        F.ceil(F.sum("share")).cast("long").alias("blocks")
    )
    block_index = F.pmod(F.xxhash64("id", "leader"), "blocks")
    return lookup_join(candidates_df, block_counts_df, ["leader"]).withColumn(
        "block", block_index
    )


def _all_block_indices() -> Column:
    return F.sequence(F.lit(0), F.col("other_blocks") - 1)


def _compare_blocks(
    members_df: DataFrame, matcher: Matcher, target_blocks: Column
) -> DataFrame:
    """Compare each item with the ``target_blocks`` of every leader found in its buckets.

    Returns ``id, links, root`` for each linked item in each tile.
    """
    postings_df = members_df.select(
        "id", "leader", "blocks", F.explode("keys").alias("key")
    )
    neighbor = F.struct(
        F.col("leader").alias("other_leader"), F.col("blocks").alias("other_blocks")
    )
    neighbors_df = (
        lookup_join(
            postings_df,
            postings_df.groupBy("key").agg(F.collect_set(neighbor).alias("met")),
            ["key"],
        )
        .groupBy("id")
        .agg(F.array_distinct(F.flatten(F.collect_set("met"))).alias("met"))
    )
    block_key = F.xxhash64("leader", "block")
    other_block_key = F.xxhash64("other_leader", "other_block")
    tiles_df = (
        members_df.join(neighbors_df, "id")
        .select("*", F.inline("met"))
        .withColumn("other_block", F.explode(target_blocks))
        .select(
            F.least(block_key, other_block_key),
            F.greatest(block_key, other_block_key),
            block_key,
            "id",
            "weight",
            "payload",
        )
        .toDF("low", "high", "block", "id", "weight", "payload")
    )
    verify = partial(_verify_candidates, matcher=matcher)
    return materialize(
        map_groups(tiles_df, ["low", "high"], verify, "id long, links long, root long")
    )


def _find_spanning_links(candidates_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    The first pass compares items with each leader's first block, which connects a cluster of
    near-duplicates. The second compares the remaining items with each other, skipping pairs within
    a component that fills a block.
    """
    members_df = _assign_blocks(candidates_df)
    first_block = F.array(F.lit(0))
    target_blocks = F.when(F.col("block") == 0, _all_block_indices()).otherwise(
        first_block
    )
    links_df = _compare_blocks(members_df, matcher, target_blocks)
    remaining_df = members_df.filter("block > 0")
    if remaining_df.isEmpty():
        return links_df
    remaining_df = remaining_df.drop("block", "blocks").join(
        _label_components(links_df), "id", "left"
    )
    component_flags_df = remaining_df.groupBy("component").agg(
        (F.sum("share") >= 1).alias("settled")
    )
    leader = F.when(F.col("settled"), F.xxhash64("component", "settled")).otherwise(
        F.col("leader")
    )
    regrouped_df = materialize(
        lookup_join(remaining_df, component_flags_df, ["component"], "left").withColumn(
            "leader", leader
        )
    )
    is_connected = F.expr("settled AND leader = other_leader")
    target_blocks = F.when(is_connected, F.array()).otherwise(_all_block_indices())
    return links_df.union(
        _compare_blocks(_assign_blocks(regrouped_df), matcher, target_blocks)
    )


def _label_components(links_df: DataFrame) -> DataFrame:
    """Return ``id, component`` for every linked item except each component's minimum id."""
    return connected_components(links_df.selectExpr("id AS a", "root AS b")).toDF(
        "id", "component"
    )


def _verify_candidates(
    batch: pa.RecordBatch, offsets: np.ndarray, matcher: Matcher
) -> pa.RecordBatch:
    ids, weights, block_keys, low_keys, high_keys = (
        batch[name].to_numpy() for name in ("id", "weight", "block", "low", "high")
    )
    link_counts = np.zeros(len(batch), np.int64)
    roots = ids.copy()
    for start, end in pairwise(offsets.tolist()):
        tile = slice(start, end)
        rows, columns = (
            np.flatnonzero(block_keys[tile] == keys[start])
            for keys in (low_keys, high_keys)
        )
        if end - start < 2 or not len(rows) or not len(columns):
            continue
        prepared = matcher.prepare(batch["payload"][tile])
        matches = matcher.linked(
            [prepared[i] for i in rows], [prepared[i] for i in columns]
        )
        adjacency = np.zeros((end - start,) * 2, bool)
        adjacency[np.ix_(rows, columns)] = matches
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        link_counts[tile] = np.einsum("ij,j->i", adjacency, weights[tile])
        roots[tile] = _min_reachable_ids(adjacency, ids[tile])
    return pa.record_batch({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component, using breadth-first search."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        visited = frontier = np.arange(len(ids)) == unvisited.argmax()
        while (frontier := adjacency[frontier].any(axis=0) & ~visited).any():
            visited = visited | frontier
        roots[visited] = ids[visited].min()
        unvisited &= ~visited
    return roots
