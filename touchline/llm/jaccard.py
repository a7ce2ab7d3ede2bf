"""Near-duplicate detection using an exact Jaccard similarity join on parity sketches.

No match is missed and no similarity is estimated, yet a group's pairs are never enumerated:

1. Deduplicate identical shingle sets, keeping the document with the smallest ID.
2. Join sketch segments within size bands (see :mod:`~touchline.llm.parity`). A set with more unique
   segments than its tolerance has no match. Every other set shares the bucket of one of its rarest
   segments with each of its matches (prefix filtering).
3. Pick the set with the fewest unique segments as each bucket's leader. Verifying each set against
   its best leader connects a group of near duplicates with one comparison per member.
4. Where many unconnected sets share buckets, as templated pages do, reapply the pigeonhole filter
   to individual shingles: those unique to either set add to a pair's symmetric difference.
5. Compare the remaining candidates in bounded blocks, first by Hamming distance and then exactly.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from touchline.llm import ragged
from touchline.llm.components import with_component_id, connected_components
from touchline.llm.frames import (
    Workspace,
    broadcast_if_small,
    hash_salt,
    deduplicate_by_key,
    select_texts,
)
from touchline.llm.parity import ShingleSets, find_spanning_edges
from touchline.llm.tasks import map_groups, map_texts
from touchline.operators.shaping import look_up

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# A block holds 8 MB of sets. An overhead of 256 shingles per set also bounds the number of sets.
BLOCK_SHINGLES = 2**20
SET_OVERHEAD = 256

# A candidate pool is considered large if it has more unconnected sets than this.
LARGE_POOL_THRESHOLD = 128

# A large pool is split into up to this many blocks before the blocks grow to their full size.
_EARLY_BLOCKS = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest ID).

    Two documents are linked if the Jaccard similarity of their word shingle sets, with ASCII
    letters lowercased, is at least ``threshold``. Shingles are compared by 64-bit hash. A text
    shorter than ``shingle`` words forms one shingle; a null text or one without words has none and
    is never linked. Rows with a null ID are dropped, and for duplicate IDs the greatest text is
    used. Texts are never truncated. Other columns are ignored. Empty input returns no rows.
    """
    ratio = as_ratio(threshold)
    texts = deduplicate_by_key(select_texts(docs))
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.save(_build_sketches(texts, shingle, ratio))
        canonical_ids = workspace.save(_map_exact_duplicates(sketches))
        candidates = _find_candidates(sketches, canonical_ids, workspace)
        workspace.release(sketches)
        leader_pairs = workspace.save(_assign_bucket_leaders(candidates))
        sets = workspace.save(_build_shingle_sets(texts, candidates, shingle))

        best_leader = min_by("leader", struct("leader_singles", "leader")).alias("best")
        best_leaders = workspace.save(leader_pairs.groupBy("doc_id").agg(best_leader))
        seed_components = connected_components(
            _verify_leader_links(best_leaders, sets, ratio), workspace
        )
        pools = workspace.save(
            _build_candidate_pools(leader_pairs, best_leaders, seed_components)
        )
        pools = _flag_isolated_candidates(pools, sets, ratio, workspace)
        remaining_links = _find_remaining_links(pools, sets, ratio, block_shingles)
        components = connected_components(
            seed_components.union(remaining_links), workspace
        )

        grouped = with_component_id(
            canonical_ids, components, "original", "component_id"
        )
        return workspace.save(
            grouped.select("doc_id", "n_shingles", "component_id"), lasting=True
        )


def deduplicate_by_jaccard(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the smallest ID, with all its columns."""
    docs = deduplicate_by_key(docs)
    groups = find_near_duplicate_groups(docs, shingle, threshold)
    duplicate_ids = broadcast_if_small(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def as_ratio(threshold: float) -> Fraction:
    """Convert the threshold to an integer ratio so that pairs exactly at the threshold match."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _build_sketches(texts: DataFrame, shingle: int, threshold: Fraction) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], shingle)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "digest": sets.digests(),
            "bands": sets.banded_segments(threshold),
        }

    bands_type = "array<struct<band:long,tolerance:long,keys:array<long>>>"
    return map_texts(
        texts,
        sketch_batch,
        f"doc_id long, n_shingles long, digest binary, bands {bands_type}",
    )


def _map_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Set ``original`` to the smallest ID with the same shingle set. Empty sets never match."""
    min_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    return look_up(sketches, min_ids, ["digest"], "left").select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("original")
    )


def _find_candidates(
    sketches: DataFrame, canonical_ids: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return canonical documents' bands with at most ``tolerance`` unique segments (``singles``)."""
    duplicate_ids = broadcast_if_small(
        canonical_ids.filter("doc_id != original").select("doc_id")
    )
    distinct_sketches = sketches.join(duplicate_ids, "doc_id", "anti")
    bands = distinct_sketches.select("doc_id", "n_shingles", inline("bands"))
    owner_aggs = [F.min(name).alias(name) for name in ("doc_id", "band")]
    singleton_counts = workspace.save(
        bands.select("doc_id", "band", explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("holders"), *owner_aggs)
        .filter("holders = 1")
        .groupBy("doc_id", "band")
        .agg(F.count("*").alias("singles"))
    )
    bands_with_counts = bands.join(
        broadcast_if_small(singleton_counts), ["doc_id", "band"], "left"
    )
    return workspace.save(
        bands_with_counts.fillna({"singles": 0}).filter("singles <= tolerance")
    )


def _assign_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each candidate with the leaders of the shared buckets among its rarest segments.

    The rarest segment shared by two matching sets is preceded by at most ``tolerance`` others in
    either sketch, so both sets land in its bucket.
    """
    segments = candidates.withColumn("key", explode("keys")).drop("keys")
    leader_sort_key = struct(
        col("singles").alias("leader_singles"),
        col("doc_id").alias("leader"),
        col("n_shingles").alias("leader_shingles"),
    )
    buckets = segments.groupBy("key").agg(
        F.count("*").alias("holders"), F.min(leader_sort_key).alias("first")
    )
    rarity_window = Window.partitionBy("doc_id", "band").orderBy("holders", "key")
    return (
        look_up(segments, buckets, ["key"], "inner")
        .withColumn("rarer", row_number().over(rarity_window) - 1)
        .filter("rarer <= tolerance AND holders > 1")
        .select("doc_id", "n_shingles", "first.*")
        .filter("doc_id != leader")
        .distinct()
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle: int
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = ShingleSets.of(batch["text"], shingle)
        return {
            "doc_id": batch["doc_id"],
            "set": ragged.to_lists(hashes.view(np.int64), offsets),
        }

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi"
    )
    return map_texts(candidate_texts, shingle_batch, "doc_id long, set array<long>")


def _verify_leader_links(
    best_leaders: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (document, best leader) pairs that meet the Jaccard threshold."""
    intersection_size = size(array_intersect("set", "other")).cast("long")
    total_size = size("set").cast("long") + size("other")
    num, denom = threshold.as_integer_ratio()
    return (
        best_leaders.join(sets, "doc_id")
        .join(sets.toDF("best", "other"), "best")
        .filter(intersection_size * (denom + num) >= total_size * num)
        .select("doc_id", "best")
    )


def _build_candidate_pools(
    leader_pairs: DataFrame, best_leaders: DataFrame, components: DataFrame
) -> DataFrame:
    """Merge buckets into one candidate pool (``circle``) per group and add each ``component``.

    A group of near duplicates spans many buckets. Pooling buckets by the component of their
    leader's own best leader avoids shuffling a set, and comparing a pair, once per bucket.
    """
    member_rows = leader_pairs.select("leader", "doc_id", "n_shingles")
    leader_rows = leader_pairs.select(
        "leader", col("leader").alias("doc_id"), "leader_shingles"
    )
    members = (
        member_rows.union(leader_rows.distinct())
        .join(best_leaders.toDF("leader", "best"), "leader", "left")
        .withColumn("best", coalesce("best", "leader"))
    )
    pools = with_component_id(members, components, "best", "circle").select(
        "circle", "doc_id", "n_shingles"
    )
    return with_component_id(pools.distinct(), components, "doc_id", "component")


def _flag_isolated_candidates(
    circles: DataFrame, sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Flag external members of large pools that cannot match each other as isolated (``lone``).

    A member is external if it is outside the pool's own component. Two such sets differ in at least
    the shingles unique to each among the external members. A set is isolated if its unique shingles
    exceed its share of the symmetric difference that the threshold allows.
    """
    num, denom = threshold.as_integer_ratio()
    external = circles.filter("component != circle")
    member_keys = ["circle", "doc_id"]
    large_pools = workspace.save(
        external.groupBy("circle").count().filter(col("count") > LARGE_POOL_THRESHOLD)
    )
    if large_pools.isEmpty():
        return circles.withColumn("lone", lit(False))
    singleton_counts = (
        external.join(large_pools, "circle", "semi")
        .join(sets, "doc_id")
        .select(*member_keys, explode("set").alias("shingle"))
        .groupBy("circle", "shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy(*member_keys)
        .count()
    )
    is_isolated = zeroifnull("count") * (denom + num) > col("n_shingles") * (
        denom - num
    )
    return workspace.save(
        circles.join(singleton_counts, member_keys, "left").withColumn(
            "lone", is_isolated
        )
    )


def _find_remaining_links(
    circles: DataFrame, sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Find links by comparing the block pairs in each pool that could still merge components."""

    def compare_tile(tile: pa.Table) -> dict:
        tile = tile.sort_by("block")
        hashes, offsets = ragged.from_lists(tile["set"])
        doc_ids = tile["doc_id"].to_numpy()
        block_ids = tile["block"].to_numpy()
        rows, columns = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        tile_sets = ShingleSets(hashes.view(np.uint64), offsets)
        links = find_spanning_edges(
            tile_sets, tile["component"].to_numpy(), rows, columns, threshold
        )
        left, right = doc_ids[np.array(links, np.int64).reshape(-1, 2).T]
        return {"node": left, "root": right}

    tiles = _in_tiles(circles, sets, block_shingles)
    return map_groups(
        tiles, ["circle", "low", "high"], compare_tile, "node long, root long"
    )


def _in_tiles(circles: DataFrame, sets: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each member and its set to every block pair (``low``, ``high``) it belongs to.

    A pool's blocks are ordered by category: external members, isolated members, then members of its
    own component. External blocks are paired with all blocks; the other two categories are paired
    with all blocks outside their own category.
    """
    is_internal = col("component") == col("circle")
    is_isolated = col("lone")
    categories = {
        "outer": ~is_internal & ~is_isolated,
        "lonely": is_isolated,
        "inner": is_internal,
    }
    n_external, n_isolated, n_internal = map(col, categories)

    def count_blocks(condition: Column) -> Column:
        total_size = F.sum((col("n_shingles") + SET_OVERHEAD) * condition.cast("long"))
        min_blocks = least(
            ceil(count_if(condition) / LARGE_POOL_THRESHOLD), lit(_EARLY_BLOCKS)
        )
        return greatest(ceil(total_size / block_shingles), min_blocks)

    def block_range(start: Column, count: Column) -> Column:
        return when(count > 0, sequence(start, start + count - 1)).otherwise(array())

    block_counts = circles.groupBy("circle").agg(
        *(count_blocks(categories[name]).alias(name) for name in categories)
    )
    block_id = (
        when(is_internal, n_external + n_isolated + hash_salt(n_internal, "doc_id"))
        .when(is_isolated, n_external + hash_salt(n_isolated, "doc_id"))
        .otherwise(hash_salt(n_external, "doc_id"))
    )
    paired_blocks = concat(
        block_range(lit(0), n_external),
        block_range(n_external, when(~is_isolated, n_isolated)),
        block_range(n_external + n_isolated, when(~is_internal, n_internal)),
    )
    return (
        look_up(
            circles,
            block_counts.filter(n_external + n_isolated > 0),
            ["circle"],
            "inner",
        )
        .join(sets, "doc_id")
        .withColumn("block", block_id)
        .withColumn("partner", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("circle", "low", "high", "block", "doc_id", "component", "set")
    )
