"""Distributed approximate nearest neighbour search by inner product, using multiprobe LSH.

Buckets are hash-partitioned into cells. Each corpus vector is replicated to the cells of its
buckets, and each query to the cells of the buckets it probes. Within a cell, candidates from all
tables are merged and scored exactly.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    forall,
    lit,
    log2,
    rint,
    size,
    sqrt,
    when,
    xxhash64,
)

from touchline.llm import ragged
from touchline.llm.frames import (
    Workspace,
    broadcast_if_small,
    explode_salts,
    hash_salt,
    deduplicate_by_key,
)
from touchline.llm.multiprobe import LshTables
from touchline.llm.tasks import Batches, map_groups, map_partitions
from touchline.llm.words import mix64

logger = logging.getLogger(__name__)

# Number of queries whose exact neighbours are used to tune slot width, hashes per table and probes.
SAMPLE_QUERIES = 256

# Number of corpus vectors sampled to estimate the cost of a configuration.
_SAMPLE_ROWS = 2048

# Candidate fractions of highest-norm vectors to treat as outliers, which every query scores.
_OUTLIER_FRACTIONS = (0.0001, 0.001, 0.01, 0.05)

# Approximate per-task limit on a cell's corpus vectors and, separately, on its queries.
TILE_ROWS = 65_536

_SMALL_ROW_COUNT = 512
_MIN_CELLS = 16
_HASH_BATCH_SIZE = 512
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    tables: int = 8,
    sample_queries: int = SAMPLE_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the double-precision inner product.
    Ranks start at 1, ties are broken by ascending id, and a query never matches its own id. The LSH
    tables are tuned to the target ``recall``, and the resulting fraction of vectors scored per
    query is logged. The search is exact when ``recall`` is 1, and falls back to exact search for
    queries with fewer than ``k`` candidates.

    A query is compared only with vectors of the same dimension. Null vectors, zero vectors, vectors
    with a null or non-finite component, and rows with a null id are dropped. Duplicate ids are
    resolved by keeping the maximum vector. Other columns are ignored. The result is empty if either
    input is empty.
    """
    dim_col = size("vector")
    with Workspace(vectors.sparkSession) as workspace:
        corpus = workspace.save(
            _limit_duplicate_vectors(_select_valid_vectors(vectors), k)
        )
        valid_queries = workspace.save(_select_valid_vectors(queries))
        search = _NeighbourSearch(k, tile_rows, workspace)
        # Fit separate tables for each common dimension, and brute-force the rare ones in one pass.
        common_dims = (
            corpus.groupBy(dim_col).count().filter(col("count") > _SMALL_ROW_COUNT)
        )
        lsh_dim_counts = dict(common_dims.collect()) if recall < 1 else {}
        results = [
            search.exact(
                *(
                    df.filter(~dim_col.isin(*lsh_dim_counts))
                    for df in (corpus, valid_queries)
                )
            )
        ]
        for dim, corpus_size in sorted(lsh_dim_counts.items()):
            dim_corpus, dim_queries = (
                df.filter(dim_col == dim) for df in (corpus, valid_queries)
            )
            lsh = search.fitted(dim_corpus, dim_queries, tables, recall, sample_queries)
            if lsh is not None:
                results += search.hashed(dim_corpus, dim_queries, lsh, corpus_size)
        return workspace.save(reduce(DataFrame.unionByName, results), lasting=True)


@dataclass(frozen=True)
class _NeighbourSearch:
    """The stages of a single search. The returned DataFrames depend on the workspace's tables."""

    k: int
    tile_rows: int
    workspace: Workspace

    def exact(self, corpus: DataFrame, queries: DataFrame) -> DataFrame:
        """Run a brute-force search of each query against all vectors of the same dimension."""
        single_bucket_cols = {
            "cell": size("vector").cast("long"),
            "keys": array(lit(0).cast("long")),
        }
        return self._in_cells(
            corpus.withColumns(single_bucket_cols),
            queries.withColumns(single_bucket_cols),
        )

    def hashed(
        self, corpus: DataFrame, queries: DataFrame, lsh: LshTables, corpus_size: int
    ) -> list[DataFrame]:
        """Search with LSH, falling back to exact search for queries with under ``k`` results."""
        num_cells = max(
            _MIN_CELLS, math.ceil(2 * corpus_size * lsh.tables / self.tile_rows)
        )
        replicated = _replicate_to_cells(
            corpus, lsh.row_keys, num_cells
        ), _replicate_to_cells(queries, lsh.probe_keys, num_cells)
        results = self.workspace.save(self._in_cells(*replicated))
        complete_ids = results.filter(col("rank") == self.k).select("query_id")
        fallback_queries = self.workspace.save(
            queries.join(complete_ids.toDF("id"), "id", "anti")
        )
        if fallback_queries.isEmpty():
            return [results]
        return [
            results.join(complete_ids, "query_id", "semi"),
            self.exact(corpus, fallback_queries),
        ]

    def fitted(
        self,
        corpus: DataFrame,
        queries: DataFrame,
        tables: int,
        recall: float,
        sample_queries: int,
    ) -> LshTables | None:
        """Fit the tables that reach ``recall`` with the fewest candidates, or None if no queries."""
        query_sample = self.workspace.save(_sample_rows(queries, sample_queries))
        ground_truth = self.workspace.save(
            self.exact(corpus, query_sample).select("query_id", "vec_id")
        )
        ground_truth = broadcast_if_small(
            ground_truth.toDF("query_id", "id"), sample_queries * self.k
        )
        pairs = (
            corpus.join(ground_truth, "id")
            .join(query_sample.toDF("query_id", "query"), "query_id")
            .toArrow()
        )
        if not pairs.num_rows:
            return None
        query_matrix = _to_matrix(pairs["query"])
        neighbours = _to_matrix(pairs["vector"])
        trials = [
            LshTables.fit(query_matrix, neighbours, r, tables, recall)
            for r in _get_candidate_radii(corpus)
        ]
        corpus_sample = _to_matrix(
            _sample_rows(corpus, _SAMPLE_ROWS).toArrow()["vector"]
        )
        scored_fractions = [
            trial.scored_share(np.unique(query_matrix, axis=0), corpus_sample)
            for trial in trials
        ]
        best = trials[np.argmin(scored_fractions)]
        logger.info(
            "%d tables of %d hashes, %d probes, radius %.3g: a query scores %.1f%% of the rows",
            *best.shifts.shape,
            best.probes,
            best.radius,
            100 * min(scored_fractions),
        )
        return best

    def _in_cells(self, corpus: DataFrame, queries: DataFrame) -> DataFrame:
        tiles = _in_tiles(corpus, queries, self.tile_rows, self.workspace)
        group_cols = ["cell", "row_part", "query_part"]
        rerank = partial(_rerank_candidates, k=self.k)
        return _merge_top_k(
            map_groups(tiles, group_cols, rerank, _NEIGHBOURS_SCHEMA), self.k
        )


def _sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    return df.orderBy(xxhash64("id"), "id").limit(sample_size)


def _get_candidate_radii(corpus: DataFrame) -> list[float]:
    """Return radii to try: the maximum norm, plus substantially smaller ones that exclude outliers.

    The radii come from a log-scale histogram with eight bins per doubling of the norm.
    """
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    binned = corpus.select(norm.alias("norm")).groupBy(rint(8 * log2("norm")))
    bins = binned.agg(F.max("norm"), count("*")).collect()
    max_norms, counts = np.array(sorted((row[1:] for row in bins), reverse=True)).T
    tail_fractions = (np.cumsum(counts) - counts) / counts.sum()
    radii = [max_norms[0] or 1.0]
    for max_fraction in _OUTLIER_FRACTIONS:
        if (
            0
            < (radius := max_norms[tail_fractions <= max_fraction][-1])
            < 0.8 * radii[-1]
        ):
            radii.append(radius)
    return radii


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` of valid rows, deduplicated by id and keeping single precision."""
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    ).filter(is_finite & exists("vector", lambda x: x != 0))
    return deduplicate_by_key(valid_vectors, "id", "vector")


def _limit_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k + 1`` smallest ids for each distinct vector.

    Identical vectors tie for every query, and a query excludes at most one id (its own), so further
    duplicates can never appear in a result. Spark applies the limit per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        corpus.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _replicate_to_cells(
    df: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray], num_cells: int
) -> DataFrame:
    """Emit each row once per ``cell`` that its buckets map to, with those buckets' ``keys``."""

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, batch.num_rows, _HASH_BATCH_SIZE):
                chunk = batch.slice(offset, _HASH_BATCH_SIZE)
                keys = key_fn(_to_matrix(chunk["vector"]))
                row_indices = np.repeat(np.arange(len(keys)), keys.shape[1])
                keys = keys.ravel()
                cell_ids = (mix64(keys.view(np.uint64)) % num_cells).astype(np.int64)
                order = np.lexsort((cell_ids, row_indices))
                run_starts = ragged.find_run_starts(row_indices, cell_ids[order])
                key_lists = ragged.to_lists(
                    keys[order], np.append(run_starts, len(keys))
                )
                replicated = chunk.take(row_indices[run_starts]).append_column(
                    "cell", pa.array(cell_ids[order][run_starts])
                )
                yield replicated.append_column("keys", key_lists)

    vector_type = df.schema["vector"].dataType.simpleString()
    return map_partitions(
        df, assign_cells, f"id long, vector {vector_type}, cell long, keys array<long>"
    )


def _in_tiles(
    corpus: DataFrame, queries: DataFrame, max_rows: int, workspace: Workspace
) -> DataFrame:
    """Salt oversized cells into tiles, pairing each corpus block with each query block once."""
    is_query = col("asks")
    combined = corpus.withColumn("asks", lit(False)).union(
        queries.withColumn("asks", lit(True))
    )
    salt_counts = combined.groupBy("cell").agg(
        ceil(count_if(~is_query) / max_rows).alias("row_parts"),
        ceil(count_if(is_query) / max_rows).alias("query_parts"),
    )
    salt_counts = workspace.save(
        salt_counts.filter("row_parts > 0 AND query_parts > 0")
    )

    def select_by_side(corpus_col: str, query_col: str):
        return when(is_query, col(query_col)).otherwise(col(corpus_col))

    return (
        combined.join(broadcast_if_small(salt_counts), "cell")
        .withColumn("own", hash_salt(select_by_side("row_parts", "query_parts"), "id"))
        .withColumn("other", explode_salts(select_by_side("query_parts", "row_parts")))
        .withColumns(
            {
                "row_part": select_by_side("own", "other"),
                "query_part": select_by_side("other", "own"),
            }
        )
        .select(*combined.columns, "row_part", "query_part")
    )


def _rerank_candidates(tile: pa.Table, k: int) -> dict:
    """For each query in a tile, score the vectors in its probed buckets and keep the top ``k``."""
    ids = tile["id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    matrix = _to_matrix(tile["vector"])
    keys, offsets = ragged.from_lists(tile["keys"])
    parent_indices = ragged.get_parent_indices(np.diff(offsets))
    corpus_key_indices = np.flatnonzero(~is_query[parent_indices])
    corpus_key_indices = corpus_key_indices[np.argsort(keys[corpus_key_indices])]
    bucket_keys = keys[corpus_key_indices]
    bucket_rows = parent_indices[corpus_key_indices]
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_index in np.flatnonzero(is_query):
        probed_keys = keys[offsets[query_index] : offsets[query_index + 1]]
        starts = np.searchsorted(bucket_keys, probed_keys)
        sizes = np.searchsorted(bucket_keys, probed_keys, "right") - starts
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[bucket_rows[ragged.concat_ranges(starts, sizes)]] = True
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[ids[candidates] != ids[query_index]]
        # Unlike matmul, einsum gives a pair's score the same floating-point rounding in every tile.
        scores = np.einsum(
            "ij,j->i", matrix.take(candidates, axis=0), matrix[query_index]
        )
        if len(candidates) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        results.append(
            (
                np.full(len(top_k), ids[query_index]),
                ids[candidates[top_k]],
                scores[top_k],
            )
        )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _merge_top_k(tile_results: DataFrame, k: int) -> DataFrame:
    """Merge tile results into each query's top ``k``, deduplicating matches across tables."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = dense_rank().over(rank_window).alias("rank")
    ranked = tile_results.select("query_id", rank, "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return ragged.from_lists(column)[0].astype(np.float64).reshape(len(column), -1)
