"""Find candidate spans of text shared between documents using anchors (minimizers).

A window's anchor is the minimum hash of the shorter word n-grams inside it, so equal windows have
equal anchors. A span is a short run of consecutive windows with the same anchor.

There is roughly one span per four words, too many to shuffle as rows. Each batch of documents
(``lot``) therefore pre-aggregates its anchors and sends them, packed, to range-partitioned buckets.
Each bucket returns the anchors found in at least two documents. Even an anchor present in every
document reaches its bucket only about once per batch. If there are too many batches for one task,
they are salted into groups (``lane``) and aggregated in two stages.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from touchline.llm import ragged
from touchline.llm.frames import Workspace, hash_salt
from touchline.llm.tasks import (
    Batches,
    map_cogroups,
    map_groups,
    map_partitions,
    map_texts,
)
from touchline.llm.words import TokenizedTexts, mix64

# ``position`` is the first word of the first window. ``crowded`` flags a hot (very frequent) anchor.
SPAN_DTYPE = np.dtype(
    [("anchor", "<u8"), ("position", "<i4"), ("windows", "u1"), ("crowded", "?")]
)

_WINDOWS_PER_SPAN = 32

# Sorting a bucket takes about 50 MB, and there are enough buckets to balance load across tasks.
_ANCHORS_PER_BUCKET = 2**20
_MIN_BUCKETS = 1024

# Approximate limit on the batches a task holds in memory, at one row per batch.
LOTS_PER_LANE = 2**20

_DOC_ANCHORS_SCHEMA = (
    "lot long, doc_id long, count long, anchors binary, windows binary"
)
_ANCHOR_COUNTS_SCHEMA = (
    "bucket long, lot long, anchors binary, uses binary, shared binary"
)
_SHARED_ANCHORS_SCHEMA = "lot long, anchors binary, crowded binary"
_SHARED_SPANS_SCHEMA = "doc_id long, count long, stretches binary"


def find_shared_spans(
    texts_df: DataFrame, window: int, hot_threshold: int, workspace: Workspace
) -> DataFrame:
    """Return each document's spans whose anchor occurs in another document, and their ``count``.

    Spans are packed into ``stretches`` as :data:`SPAN_DTYPE` and flagged ``crowded`` if their
    anchor has more than ``hot_threshold`` spans in total. Document IDs must be unique. Documents
    with no shared anchor are omitted.
    """
    anchors_df = workspace.save(
        map_texts(
            texts_df, lambda lot: _extract_anchors(lot, window), _DOC_ANCHORS_SCHEMA
        )
    )
    num_anchors, num_batches = anchors_df.agg(
        zeroifnull(F.sum("count")), count_distinct("lot")
    ).first()
    buckets = max(_MIN_BUCKETS, math.ceil(num_anchors / _ANCHORS_PER_BUCKET))
    counts_df = map_partitions(
        anchors_df,
        lambda batches: _count_anchors(batches, buckets),
        _ANCHOR_COUNTS_SCHEMA,
    )
    shared_df = workspace.save(
        _find_shared_anchors(
            counts_df, hot_threshold, math.ceil(num_batches / LOTS_PER_LANE)
        )
    )
    spans_df = workspace.save(
        map_cogroups(
            anchors_df, shared_df, "lot", _select_shared_spans, _SHARED_SPANS_SCHEMA
        )
    )
    workspace.release(anchors_df, shared_df)
    return spans_df


def _find_shared_anchors(
    tallies: DataFrame, hot_threshold: int, lanes: int
) -> DataFrame:
    """Return the anchors found in multiple documents, with hot flags, per batch and bucket."""
    if lanes <= 1:
        return map_groups(
            tallies,
            ["bucket"],
            lambda bucket: _find_shared_in_bucket(bucket, hot_threshold),
            _SHARED_ANCHORS_SCHEMA,
        )
    salted_df = tallies.withColumn(
        "lane", col("bucket") * lanes + hash_salt(lanes, "lot")
    )
    shared_df = _find_shared_anchors(
        map_groups(salted_df, ["lane"], _merge_anchor_counts, _ANCHOR_COUNTS_SCHEMA),
        hot_threshold,
        lanes=1,
    )
    return map_cogroups(
        salted_df,
        shared_df.withColumnRenamed("lot", "lane"),
        "lane",
        _distribute_shared_anchors,
        _SHARED_ANCHORS_SCHEMA,
    )


def _extract_anchors(lot: pa.RecordBatch, window: int) -> dict:
    """Compute each span's anchor and window count. The first ``doc_id`` serves as the batch ID."""
    words = TokenizedTexts(lot["text"])
    ngram_size = max(1, window // 2)
    hashes = words.run_hashes(ngram_size, words.fingerprints()).view(np.int64)
    min_hashes = hashes.copy()
    for step in range(1, window - ngram_size + 1):
        np.minimum(min_hashes[:-step], hashes[step:], out=min_hashes[:-step])
    window_counts = np.maximum(words.counts - window + 1, 0)
    anchors = min_hashes[ragged.concat_ranges(words.offsets[:-1], window_counts)]
    run_starts = ragged.find_run_starts(
        ragged.get_parent_indices(window_counts), anchors
    )
    spans_per_run = -(-np.diff(run_starts, append=len(anchors)) // _WINDOWS_PER_SPAN)
    offsets_in_run = (
        ragged.concat_ranges(np.zeros_like(spans_per_run), spans_per_run)
        * _WINDOWS_PER_SPAN
    )
    span_starts = np.repeat(run_starts, spans_per_run) + offsets_in_run
    offsets = np.searchsorted(span_starts, ragged.lengths_to_offsets(window_counts))
    return {
        "lot": pa.repeat(lot["doc_id"][0], lot.num_rows),
        "doc_id": lot["doc_id"],
        "count": np.diff(offsets),
        # Minimum hashes skew low, so rehash them to spread evenly across the bucket ranges.
        "anchors": ragged.to_binary(
            mix64(anchors[span_starts].view(np.uint64)), offsets
        ),
        "windows": ragged.to_binary(
            np.diff(span_starts, append=len(anchors)).astype(np.uint8), offsets
        ),
    }


def _count_anchors(batches: Batches, buckets: int) -> Batches:
    """Count each anchor per batch and bucket, flagging those shared by documents in the batch."""
    for batch in batches:
        batch_ids = batch["lot"].to_numpy()
        for start, end in pairwise(
            [*ragged.find_run_starts(batch_ids), len(batch_ids)]
        ):
            anchors, offsets = ragged.from_binary(
                batch["anchors"][start:end], np.uint64
            )
            order = np.argsort(anchors)
            anchors = anchors[order]
            doc_indices = ragged.get_parent_indices(np.diff(offsets))[order]
            run_starts = ragged.find_run_starts(anchors)
            is_shared = np.minimum.reduceat(
                doc_indices, run_starts
            ) < np.maximum.reduceat(doc_indices, run_starts)
            counts = np.diff(run_starts, append=len(anchors)).astype(np.int32)
            bucket_ids = (
                (anchors[run_starts] >> 32) * np.uint64(buckets) >> 32
            ).astype(np.int64)
            bounds = np.append(ragged.find_run_starts(bucket_ids), len(bucket_ids))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[bounds[:-1]],
                    "lot": np.full(len(bounds) - 1, batch_ids[start]),
                    "anchors": ragged.to_binary(anchors[run_starts], bounds),
                    "uses": ragged.to_binary(counts, bounds),
                    "shared": ragged.to_binary(is_shared, bounds),
                }
            )


def _find_shared_in_bucket(tallies: pa.Table, hot_threshold: int) -> dict:
    """Return the anchors found in multiple documents, with hot flags, per batch in one bucket."""
    anchors, offsets = ragged.from_binary(tallies["anchors"], np.uint64)
    anchor_codes = np.unique(anchors, return_inverse=True)[1]
    counts = np.bincount(anchor_codes, ragged.from_binary(tallies["uses"], np.int32)[0])
    shared_in_batch, _ = ragged.from_binary(tallies["shared"], bool)
    shared_indices = np.flatnonzero(
        shared_in_batch | (np.bincount(anchor_codes)[anchor_codes] > 1)
    )
    row_indices, bounds = _find_nonempty_lists(np.searchsorted(shared_indices, offsets))
    return {
        "lot": tallies["lot"].to_numpy()[row_indices],
        "anchors": ragged.to_binary(anchors[shared_indices], bounds),
        "crowded": ragged.to_binary(
            counts[anchor_codes[shared_indices]] > hot_threshold, bounds
        ),
    }


def _merge_anchor_counts(tallies: pa.Table) -> dict:
    """Merge a salted group's anchor counts into one row, using ``lane`` as its batch ID."""
    all_anchors, _ = ragged.from_binary(tallies["anchors"], np.uint64)
    anchors, anchor_codes, batch_counts = np.unique(
        all_anchors, return_inverse=True, return_counts=True
    )
    counts = np.bincount(anchor_codes, ragged.from_binary(tallies["uses"], np.int32)[0])
    is_shared = (batch_counts > 1) | (
        np.bincount(anchor_codes, ragged.from_binary(tallies["shared"], bool)[0]) > 0
    )
    bounds = np.array([0, len(anchors)])
    return {
        "bucket": tallies["bucket"][:1],
        "lot": tallies["lane"][:1],
        "anchors": ragged.to_binary(anchors, bounds),
        "uses": ragged.to_binary(
            np.minimum(counts, 2**31 - 1).astype(np.int32), bounds
        ),
        "shared": ragged.to_binary(is_shared, bounds),
    }


def _distribute_shared_anchors(tallies: pa.Table, answers: pa.Table) -> dict:
    """Map a salted group's shared anchors back to the batches that contain them."""
    anchors, offsets = ragged.from_binary(tallies["anchors"], np.uint64)
    shared_indices, is_hot = _lookup_anchors(anchors, answers)
    row_indices, bounds = _find_nonempty_lists(np.searchsorted(shared_indices, offsets))
    return {
        "lot": tallies["lot"].to_numpy()[row_indices],
        "anchors": ragged.to_binary(anchors[shared_indices], bounds),
        "crowded": ragged.to_binary(is_hot, bounds),
    }


def _lookup_anchors(
    anchors: np.ndarray, answers: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the anchors present in ``answers`` and whether each is hot."""
    matches = pc.index_in(
        anchors, pa.array(ragged.from_binary(answers["anchors"], np.uint64)[0])
    )
    is_hot, _ = ragged.from_binary(answers["crowded"], bool)
    indices = np.flatnonzero(matches.is_valid().to_numpy(zero_copy_only=False))
    return indices, is_hot[matches.drop_null().to_numpy()]


def _select_shared_spans(lot: pa.Table, answers: pa.Table) -> dict:
    """Select the spans whose anchor is in ``answers`` for each document in a batch."""
    anchors, offsets = ragged.from_binary(lot["anchors"], np.uint64)
    window_counts, _ = ragged.from_binary(lot["windows"])
    shared_indices, is_hot = _lookup_anchors(anchors, answers)
    row_indices, bounds = _find_nonempty_lists(np.searchsorted(shared_indices, offsets))
    window_offsets = ragged.lengths_to_offsets(window_counts)
    span_counts = np.diff(bounds)
    spans = np.empty(len(shared_indices), SPAN_DTYPE)
    spans["anchor"] = anchors[shared_indices]
    spans["position"] = window_offsets[shared_indices] - np.repeat(
        window_offsets[offsets[row_indices]], span_counts
    )
    spans["windows"] = window_counts[shared_indices]
    spans["crowded"] = is_hot
    return {
        "doc_id": lot["doc_id"].to_numpy()[row_indices],
        "count": span_counts,
        "stretches": ragged.to_binary(spans, bounds),
    }


def _find_nonempty_lists(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and offsets of the non-empty lists."""
    return np.flatnonzero(np.diff(offsets)), offsets[ragged.find_run_starts(offsets)]
