"""Count each document's links in the Jaccard similarity join without materialising the pairs.

Links exist only within a near-duplicate group, and identical shingle sets have the same neighbours,
so only a group's distinct sets are compared, weighted by their duplicate counts. Each task compares
two blocks of bounded size and emits one count per set. Unlike finding the groups, this is quadratic
in the number of distinct sets per group.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least

from touchline.llm import jaccard, ragged
from touchline.llm.frames import (
    Workspace,
    explode_salts,
    hash_salt,
    deduplicate_by_key,
    select_texts,
)
from touchline.llm.parity import ShingleSets, sum_neighbour_weights
from touchline.llm.tasks import map_groups, map_texts
from touchline.operators.shaping import look_up


def count_links(
    docs: DataFrame,
    shingle_size: int = jaccard.SHINGLE_WORDS,
    threshold: float = jaccard.THRESHOLD,
    block_shingles: int = jaccard.BLOCK_SHINGLES,
) -> DataFrame:
    """Run :func:`~touchline.llm.jaccard.find_near_duplicate_groups` and add an ``n_links`` column.

    ``n_links`` is the exact number of other documents that meet the similarity threshold, including
    exact duplicates. It is 0 for texts that are null or have no words. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the maximum text.
    """
    texts = deduplicate_by_key(select_texts(docs))
    groups = jaccard.find_near_duplicate_groups(
        texts, shingle_size, threshold, block_shingles
    )
    with Workspace(docs.sparkSession) as workspace:
        members = workspace.save(_get_group_members(texts, groups, shingle_size))
        duplicate_counts = workspace.save(
            members.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )
        distinct_sets = workspace.save(
            members.join(duplicate_counts.drop("digest"), "doc_id")
        )
        cross_set_links = _count_cross_set_links(
            distinct_sets, jaccard.as_ratio(threshold), block_shingles
        )
        same_set_links = duplicate_counts.select(
            "digest", (col("copies") - 1).alias("n_links")
        )
        set_totals = (
            same_set_links.union(cross_set_links)
            .groupBy("digest")
            .agg(F.sum("n_links").alias("n_links"))
        )
        link_counts = look_up(members, set_totals, ["digest"], "inner").select(
            "doc_id", "n_links"
        )
        result = groups.join(link_counts, "doc_id", "left").fillna({"n_links": 0})
        return workspace.save(result, lasting=True)


def _get_group_members(
    texts: DataFrame, groups: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the documents in non-singleton groups, with their shingle ``set`` and ``digest``."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], shingle_size)
        return {
            "doc_id": batch["doc_id"],
            "component_id": batch["component_id"],
            "n_shingles": sets.sizes,
            "digest": sets.digests(),
            "set": ragged.to_binary(*sets),
        }

    multi_doc_groups = groups.groupBy("component_id").count().filter("count > 1")
    member_texts = texts.join(
        look_up(groups, multi_doc_groups, ["component_id"], "semi"), "doc_id"
    )
    schema = (
        "doc_id long, component_id long, n_shingles long, digest binary, set binary"
    )
    return map_texts(member_texts, shingle_batch, schema)


def _count_cross_set_links(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Count each set's links to documents with a different set, per block of its group."""
    num_blocks = ceil(F.sum(col("n_shingles") + jaccard.SET_OVERHEAD) / block_shingles)
    group_sizes = sets.groupBy("component_id").agg(
        num_blocks.alias("blocks"), count("*").alias("sets")
    )
    tiled_sets = (
        look_up(sets, group_sizes.filter("sets > 1"), ["component_id"], "inner")
        .withColumn("block", hash_salt(col("blocks"), "doc_id"))
        .withColumn("partner", explode_salts(col("blocks")))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("component_id", "low", "high", "block", "digest", "copies", "set")
    )

    def count_tile_links(tile: pa.Table) -> dict:
        tile = tile.sort_by("block")
        shingle_sets = ShingleSets(*ragged.from_binary(tile["set"], np.uint64))
        block_ids = tile["block"]
        side_indices = (
            np.flatnonzero(block_ids.to_numpy() == tile[side][0].as_py())
            for side in ("low", "high")
        )
        link_counts = sum_neighbour_weights(
            shingle_sets, tile["copies"].to_numpy(), *side_indices, threshold
        )
        return {"digest": tile["digest"], "n_links": link_counts}

    return map_groups(
        tiled_sets,
        ["component_id", "low", "high"],
        count_tile_links,
        "digest binary, n_links long",
    )
