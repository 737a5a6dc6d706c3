"""Exact audience overlap and Jaccard similarity between items, from ``(item, member)`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklytics.functions.numbers import sum_columns
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.keyed import keep_last, top_n
from tracklytics.session import materialize, materialize_with_metrics

HEAVY_MEMBER_THRESHOLD = 128

_MIN_SHARED_MEMBERS = 2
_PAIRING_SALTS = 32
_ITEMS_PER_SALT = 1024
_SEED_PREFIX_LENGTHS = (2, 4, 8, 64)


def _with_degree(memberships: DataFrame, heavy_items: int) -> tuple[DataFrame, bool]:
    """Deduplicate memberships and add each member's ``degree`` and ``is_heavy`` flag.

    Also returns whether any member is heavy.
    """
    deduplicated = memberships.select("item", "member").distinct()
    degrees = deduplicated.groupBy("member").agg(F.count("*").alias("degree"))
    is_heavy = F.col("degree") > heavy_items
    flagged = lookup_join(
        deduplicated, degrees.withColumn("is_heavy", is_heavy), ["member"]
    )
    edges, metrics = materialize_with_metrics(flagged, heavy=F.count_if("is_heavy"))
    return edges, metrics["heavy"] > 0


def _count_light_overlaps(edges: DataFrame) -> DataFrame:
    """Count the light (low-degree) members per item pair, as ``(a, b, shared)`` with ``a < b``.

    Members with identical item lists are grouped so that each list is exploded only once.
    """
    return (
        edges.filter("degree > 1 AND NOT is_heavy")
        .groupBy("member")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("members"))
        .selectExpr("members", "items", "posexplode(items) AS (place, b)")
        .selectExpr("members", "b", "explode(slice(items, 1, place)) AS a")
        .groupBy("a", "b")
        .agg(F.sum("members").alias("shared"))
    )


def _generate_cooccurrence_pairs(edges: DataFrame) -> DataFrame:
    """Generate each member's item pairs ``(a, b)``, using a salted self-join to avoid skew."""
    salt = F.pmod(F.xxhash64("item"), _PAIRING_SALTS).alias("salt")
    all_salts = F.expr(f"explode(sequence(0L, {_PAIRING_SALTS - 1}L)) AS salt")
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = edges.select("member", salt, F.col("item").alias("a"))
    right = edges.select("member", all_salts, F.col("item").alias("b"))
    repartitioned = left.repartition(num_partitions, "member", "salt")
    return repartitioned.join(right, ["member", "salt"]).select("a", "b")


def _join_item_attributes(
    pairs: DataFrame, items: DataFrame, *columns: str
) -> DataFrame:
    """Add ``<column>_a`` and ``<column>_b`` by joining ``items`` to both sides of each pair."""
    for side in ("a", "b"):
        attributes = items.select("item", *columns).toDF(
            side, *(f"{name}_{side}" for name in columns)
        )
        pairs = lookup_join(pairs, attributes, [side])
    return pairs


def _score_pairs(pairs: DataFrame, shared_count: Column) -> DataFrame:
    jaccard = shared_count / (F.col("size_a") + F.col("size_b") - shared_count)
    return pairs.withColumns({"shared": shared_count, "jaccard": jaccard})


def _with_jaccard(pairs: DataFrame, items: DataFrame) -> DataFrame:
    return _score_pairs(_join_item_attributes(pairs, items, "size"), F.col("shared"))


def compute_pairwise_overlaps(
    memberships: DataFrame, heavy_items: int = HEAVY_MEMBER_THRESHOLD
) -> DataFrame:
    """Compute ``size_a``, ``size_b``, ``shared`` and ``jaccard`` for overlapping items ``a < b``.

    Intended for a small number of items, since every pair with a shared member produces a row.
    """
    edges, has_heavy_members = _with_degree(memberships, heavy_items)
    pairs = _count_light_overlaps(edges)
    if has_heavy_members:
        heavy_pairs = (
            _generate_cooccurrence_pairs(edges.filter("is_heavy"))
            .filter("a < b")
            .withColumn("shared", F.lit(1))
        )
        pairs = (
            pairs.union(heavy_pairs)
            .groupBy("a", "b")
            .agg(F.sum("shared").alias("shared"))
        )
    return _with_jaccard(pairs, edges.groupBy("item").agg(F.count("*").alias("size")))


def find_most_similar(
    memberships: DataFrame, n: int, heavy_items: int = HEAVY_MEMBER_THRESHOLD
) -> DataFrame:
    """Return the top ``n`` items ``b`` for each item ``a``, ranked by ``jaccard``.

    Pairs must share at least two members. Ties are broken by higher ``shared``, then lower ``b``.
    The result is exact, although the pairs of a *heavy* member (one with more than ``heavy_items``
    items) are never shuffled. Instead, each item stores an array of its heavy members, and these
    arrays are intersected per candidate pair.
    """
    edges, has_heavy_members = _with_degree(memberships, heavy_items)
    member = F.struct("degree", F.xxhash64("member").alias("member"))
    members_by_degree = F.sort_array(F.collect_list(F.when(F.col("is_heavy"), member)))
    items = edges.groupBy("item").agg(
        F.count("*").alias("size"), members_by_degree.alias("members")
    )
    pairs = _count_light_overlaps(edges).selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", "shared"
    )
    if not has_heavy_members:
        return _select_top_pairs(_with_jaccard(pairs, items), n)

    items = materialize(items.withColumn("heavy", F.col("members.member")))
    # Among items with the same heavy members, a smaller audience gives a higher Jaccard index, so
    # only the n smallest can rank without a shared light member. Keep n + 1 in case one is ``a``.
    query_items = items.filter(F.size("heavy") >= _MIN_SHARED_MEMBERS)
    candidates = materialize(top_n(query_items, ["heavy"], ["size", "item"], n + 1))
    pairs = (
        pairs.union(_generate_seed_pairs(query_items, candidates, n))
        .groupBy("a", "b")
        .agg(*sum_columns("shared"))
    )
    enriched_pairs = _join_item_attributes(pairs, items, "size", "heavy")
    top_pairs = materialize(
        _select_top_pairs(
            _score_pairs(
                enriched_pairs, F.col("shared") + F.size(_shared_heavy_members())
            ),
            n,
        )
    )
    combined_pairs = top_pairs.union(
        _select_top_pairs(
            _find_heavy_candidates(query_items, candidates, top_pairs, n), n
        )
    )
    return _select_top_pairs(keep_last(combined_pairs, ["a", "b"], ["shared"]), n)


def _select_top_pairs(pairs: DataFrame, n: int) -> DataFrame:
    candidates = pairs.filter(F.col("shared") >= _MIN_SHARED_MEMBERS).select(
        "a", "b", "shared", "jaccard"
    )
    return top_n(candidates, ["a"], [F.desc("jaccard"), F.desc("shared"), "b"], n)


def _shared_heavy_members() -> Column:
    """Return the heavy members common to both items of a pair, in ascending order of degree."""
    return F.array_intersect("heavy_a", "heavy_b")


def _generate_seed_pairs(items: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Pair each item with the smallest candidates that share a prefix of its heavy members.

    Prefixes contain the lowest-degree members. These pairs seed the top-N search.
    """
    prefixes = F.array_distinct(
        F.array(*(F.slice("heavy", 1, length) for length in _SEED_PREFIX_LENGTHS))
    )
    prefix = F.explode(prefixes).alias("prefix")
    smallest_by_prefix = top_n(
        candidates.select("item", "size", prefix), ["prefix"], ["size", "item"], n + 1
    )
    pairs = lookup_join(
        items.select(F.col("item").alias("a"), prefix), smallest_by_prefix, ["prefix"]
    )
    return pairs.filter("a != item").selectExpr("a", "item AS b", "0 AS shared")


def _find_heavy_candidates(
    items: DataFrame, candidates: DataFrame, top_pairs: DataFrame, n: int
) -> DataFrame:
    """Find pairs whose heavy members alone meet an item's current ``n``th-best Jaccard score.

    That lower bound enables prefix and length filtering: it implies a minimum overlap, so a
    candidate must contain one of the item's lowest-degree heavy members, and it limits the
    candidate's size. Each pair is emitted only for its lowest-degree shared heavy member.
    """
    bounds = top_pairs.filter(F.col("rank_no") == n).selectExpr(
        "a AS item", "jaccard AS bound"
    )
    min_overlap = f"greatest({_MIN_SHARED_MEMBERS}, int(ceil(bound * size - 1e-6)))"
    num_salts = f"ceil(degree / {_ITEMS_PER_SALT})"
    probes = (
        items.join(bounds, "item", "left")
        .fillna(0.0, ["bound"])
        .selectExpr(
            "*",
            f"inline(slice(members, 1, greatest(0, size(heavy) - {min_overlap} + 1)))",
        )
        .selectExpr(
            "member",
            f"pmod(xxhash64(item), {num_salts})",
            "item",
            "size",
            "heavy",
            "bound",
        )
        .toDF("member", "salt", "a", "size_a", "heavy_a", "bound")
    )
    replicated_candidates = (
        candidates.selectExpr("*", "inline(members)")
        .selectExpr(
            "member", f"explode(sequence(0L, {num_salts} - 1))", "item", "size", "heavy"
        )
        .toDF("member", "salt", "b", "size_b", "heavy_b")
    )
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        probes.repartition(num_partitions, "member", "salt")
        .join(replicated_candidates, ["member", "salt"])
        .filter("a != b AND least(size_a, size_b) / greatest(size_a, size_b) >= bound")
        .filter(F.get(_shared_heavy_members(), 0) == F.col("member"))
    )
    return _score_pairs(pairs, F.size(_shared_heavy_members()).cast("long")).filter(
        "jaccard >= bound"
    )
