"""Remove passages that already occur in an earlier document, using one FM-index per shard.

Searching every shard for every document would take quadratic time, so passages are sharded by
content. Identical windows have identical anchors (see :mod:`~touchline.llm.anchors`), and the
passages around an anchor shared by two documents are routed to that anchor's shard. Each shard is
indexed and searched for exact word matches with earlier documents. Hashes are only used for
partitioning, so a collision cannot cause a word to be removed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_list, count, lit, struct
from pyspark.sql.types import StructType

from touchline.llm import ragged
from touchline.llm.anchors import SPAN_DTYPE, find_shared_spans
from touchline.llm.fm_index import FMIndex
from touchline.llm.frames import (
    Workspace,
    broadcast_if_small,
    explode_salts,
    hash_salt,
    deduplicate_by_key,
    select_texts,
)
from touchline.llm.tasks import map_groups, map_texts, compute_task_count
from touchline.llm.words import TokenizedTexts, hash_strings

WINDOW_WORDS = 13

# About half a million words, which take roughly 50 MB to index.
PASSAGES_PER_SHARD = 32_768

# Each task reads about 50 MB of passages and searches its shards sequentially.
_SHARDS_PER_TASK = 16

_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    passages_per_shard: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` (before removal), ``n_removed``, the
    removed ``spans`` of word positions (end exclusive) and ``row``, a struct of the other input
    columns. Windows are matched exactly against the original input; duplicates within a single
    document are kept. Each word is removed with its trailing whitespace, and the rest of the text is
    unchanged. Null texts are treated as empty. Rows with a null id are dropped, and duplicate ids
    keep the greatest text. Texts are never truncated. Empty input returns no rows.
    """
    docs = deduplicate_by_key(docs)
    texts = select_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        passages = _find_shared_passages(texts, window, passages_per_shard, workspace)
        matches = map_groups(
            _salt_skewed_shards(passages, passages_per_shard, workspace),
            ["task", "shard", "lane"],
            lambda group: _find_duplicate_spans(group, window),
            "doc_id long, start long, end long",
        )
        span_aggs = [
            collect_list(bound).alias(f"{bound}s") for bound in ("start", "end")
        ]
        duplicate_spans = workspace.save(
            matches.groupBy("doc_id").agg(*span_aggs), lasting=True
        )
    packed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text")).alias(
            "row"
        ),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    schema = StructType(
        [*packed_docs.drop("text").schema, *StructType.fromDDL(_REMOVAL_SCHEMA)]
    )
    return map_texts(
        packed_docs.join(duplicate_spans, "doc_id", "left"), _remove_spans, schema
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Apply :func:`remove_duplicate_spans`, keeping the input columns and dropping emptied documents."""
    deduplicated = remove_duplicate_spans(docs, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated.select("row.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


def _find_shared_passages(
    texts: DataFrame, window: int, passages_per_shard: int, workspace: Workspace
) -> DataFrame:
    """Return ``shard``, ``doc_id``, ``position`` and ``passage`` for anchors shared across documents."""
    shared_spans = find_shared_spans(texts, window, passages_per_shard // 2, workspace)
    n_shards = math.ceil(
        (shared_spans.agg(F.sum("count")).first()[0] or 1) / passages_per_shard
    )
    schema = "shard long, doc_id long, position long, passage binary"
    joined = texts.join(shared_spans.drop("count"), "doc_id")
    passages = map_texts(
        joined, lambda batch: _extract_passages(batch, window, n_shards), schema
    )
    passages = workspace.save(passages)
    workspace.release(shared_spans)
    return passages


def _extract_passages(batch: pa.RecordBatch, window: int, n_shards: int) -> dict:
    """Extract the passage text of each span and assign it to a shard.

    A hot anchor's passages could overflow one index, so its windows are sharded by their own hash.
    """
    words = TokenizedTexts(batch["text"])
    spans, offsets = ragged.from_binary(batch["stretches"], SPAN_DTYPE)
    n_windows = spans["windows"].astype(np.int64)
    is_hot = spans["crowded"]
    n_passages = np.where(is_hot, n_windows, 1)
    span_idx = ragged.get_parent_indices(n_passages)
    positions = ragged.concat_ranges(spans["position"], n_passages)
    doc_idx = ragged.get_parent_indices(np.diff(offsets))[span_idx]
    lengths = (n_windows - n_passages + window)[span_idx]
    passages = words.phrases(words.offsets[doc_idx] + positions, lengths)
    shard_keys = spans["anchor"][span_idx]
    hot_idx = np.flatnonzero(is_hot[span_idx])
    shard_keys[hot_idx] = hash_strings(passages.take(hot_idx))
    return {
        "shard": (shard_keys % n_shards).astype(np.int64),
        "doc_id": batch["doc_id"].take(doc_idx),
        "position": positions,
        "passage": passages,
    }


def _salt_skewed_shards(
    passages: DataFrame, passages_per_shard: int, workspace: Workspace
) -> DataFrame:
    """Salt shards skewed by duplicates, replicating the shard's full index to each salt (``lane``).

    Shards and their salts are assigned to tasks round-robin.
    """
    n_salts = ceil(count("*") / (2 * passages_per_shard)).alias("lanes")
    skewed_shards = workspace.save(
        passages.groupBy("shard").agg(n_salts).filter("lanes > 1")
    )
    skewed_shards = broadcast_if_small(skewed_shards)
    salt = hash_salt(coalesce("lanes", lit(1)), "doc_id", "position").alias("lane")
    query_rows = passages.join(skewed_shards, "shard", "left").select(
        *passages.columns, salt
    )
    # Rows with a null position are indexed but not used as queries.
    index_rows = (
        passages.join(skewed_shards, "shard")
        .groupBy("shard", "lanes", "passage")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("shard", "doc_id", "passage", explode_salts(col("lanes")).alias("lane"))
    )
    n_shards = math.ceil(passages.count() / passages_per_shard)
    n_tasks = compute_task_count(passages.sparkSession, n_shards, _SHARDS_PER_TASK)
    return (
        query_rows.unionByName(index_rows, allowMissingColumns=True)
        .withColumn("task", ((col("shard") + col("lane")) % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
    )


def _find_duplicate_spans(group: pa.Table, window: int) -> dict:
    """Index a shard's distinct passages and return the word spans that match earlier documents."""
    encoded = ragged.combine_chunks(group["passage"]).dictionary_encode()
    words = TokenizedTexts(encoded.dictionary)
    passage_ids = encoded.indices.to_numpy().astype(np.int64)
    doc_ids = group["doc_id"].to_numpy()
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    min_ranks = np.full(len(encoded.dictionary), len(doc_ranks))
    np.minimum.at(min_ranks, passage_ids, doc_ranks)
    index = FMIndex(words.codes, words.offsets, min_ranks)

    # All documents containing a passage, except the first, get the same result and share one query.
    query_rows = np.flatnonzero(group["position"].is_valid().to_numpy())
    query_keys = 2 * passage_ids + (doc_ranks > min_ranks[passage_ids])
    queries, row_to_query = np.unique(query_keys[query_rows], return_inverse=True)
    query_passages, is_duplicate = np.divmod(queries, 2)
    spans = (words.offsets[query_passages], words.offsets[query_passages + 1])
    query_ranks = min_ranks[query_passages] + is_duplicate
    query_idx, starts, ends = index.earlier_matches(
        words.codes, *spans, query_ranks, window
    )
    bounds = np.searchsorted(query_idx, np.arange(len(queries) + 1))
    counts = np.diff(bounds)[row_to_query]
    row_idx = np.repeat(query_rows, counts)
    match_idx = ragged.concat_ranges(bounds[row_to_query], counts)
    shift = (
        group["position"].fill_null(0).to_numpy()[row_idx]
        - words.offsets[passage_ids[row_idx]]
    )
    return {
        "doc_id": doc_ids[row_idx],
        "start": starts[match_idx] + shift,
        "end": ends[match_idx] + shift,
    }


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Merge each document's matches into spans and remove them from its text."""
    words = TokenizedTexts(batch["text"])
    (starts, offsets), (ends, _) = map(
        ragged.from_lists, (batch["starts"], batch["ends"])
    )
    base = np.repeat(words.offsets[:-1], np.diff(offsets))
    size = len(words.starts) + 1
    coverage_deltas = np.bincount(base + starts, minlength=size) - np.bincount(
        base + ends, minlength=size
    )
    removed_words = np.flatnonzero(np.cumsum(coverage_deltas))
    word_doc_idx = ragged.get_parent_indices(words.counts)[removed_words]
    run_starts = ragged.find_run_starts(
        word_doc_idx, removed_words - np.arange(len(removed_words))
    )
    span_doc_idx = word_doc_idx[run_starts]
    span_starts = removed_words[run_starts]
    span_ends = span_starts + np.diff(run_starts, append=len(removed_words))
    span_offsets = np.searchsorted(span_doc_idx, np.arange(batch.num_rows + 1))

    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_lengths = (
        np.minimum(next_word_starts, words.text_bounds[span_doc_idx + 1])
        - words.starts[span_starts]
    )
    remaining_bytes = np.delete(
        words.data, ragged.concat_ranges(words.starts[span_starts], byte_lengths)
    )
    bounds = words.text_bounds - ragged.lengths_to_offsets(byte_lengths)[span_offsets]
    span_bounds = [
        span_starts - words.offsets[span_doc_idx],
        span_ends - words.offsets[span_doc_idx],
    ]
    return {
        "doc_id": batch["doc_id"],
        "row": batch["row"],
        "text": ragged.to_binary(remaining_bytes, bounds).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(word_doc_idx, minlength=batch.num_rows),
        "spans": ragged.to_lists(
            pa.StructArray.from_arrays(span_bounds, ["start", "end"]), span_offsets
        ),
    }
