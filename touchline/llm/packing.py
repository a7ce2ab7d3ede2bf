"""Best-fit decreasing packing of documents into training sequences, splitting only oversized ones."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from touchline.llm import ragged
from touchline.llm.frames import hash_salt, deduplicate_by_key, select_texts
from touchline.llm.tasks import Batches, map_partitions, map_texts, compute_task_count
from touchline.llm.tokens import encoder_for

# Each shard wastes about half a sequence, which is negligible next to the thousands it fills.
DOCUMENTS_PER_SHARD = 16_384


class OpenBins:
    """Fixed-capacity bins, indexed by free space.

    A segment tree has one leaf per amount of free space, and each node stores the maximum free
    space of any bin in its subtree. Finding the best-fit bin takes one root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin, or a new one, and return the bin id and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not go into {self.capacity}"
            )
        if self._most[1] < length:
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        else:
            free_space = self._tightest(length)
            bin_id = self._with_room[free_space].pop()
            if not self._with_room[free_space]:
                self._set(free_space, 0)
        if remaining := free_space - length:
            self._with_room[remaining].append(bin_id)
            self._set(remaining, remaining)
        return bin_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return node - self._leaves

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def split_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. A null or empty text encodes to just ``end_id``. Rows with a null ``doc_id`` are
    dropped, and the rest are deduplicated by ``doc_id``, keeping the text that sorts last.
    """

    def split_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = encoder_for(tokenizer_path).encode(batch["text"], end_id)
        counts = -(-np.diff(offsets) // capacity)
        doc_idx = ragged.get_parent_indices(counts)
        piece_idx = ragged.concat_ranges(np.zeros_like(counts), counts)
        piece_offsets = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(piece_offsets),
            "ids": ragged.to_binary(ids, piece_offsets),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(deduplicate_by_key(select_texts(docs)), split_batch, schema)


def compute_shard_count(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of shards :func:`pack_pieces` should use for these documents."""
    return max(1, math.ceil(docs.count() / documents_per_shard))


def pack_pieces(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row of :func:`split_documents`.

    Pieces are hash-partitioned into shards, so each shard follows the corpus's length distribution
    and runs in its own task. Spark sorts pieces by descending length and they are streamed through
    the shard's open bins, so a task never buffers them. Ties are broken by document and piece.
    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Empty
    input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Until a piece is placed, sequence_id holds its shard's base id.
    sharded = pieces.withColumn(
        "sequence_id", shiftleft(hash_salt(shards, "doc_id", "piece"), 32)
    )
    num_tasks = compute_task_count(pieces.sparkSession, shards, shards_per_task=1)
    shard_id = shiftright("sequence_id", 32).cast("int")
    sorted_pieces = sharded.repartitionById(num_tasks, shard_id).sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "piece"
    )

    def pack_partition(batches: Batches) -> Batches:
        current_base_id, bins = None, None
        for batch in batches:
            base_ids = batch["sequence_id"].to_numpy()
            placements = np.empty((2, batch.num_rows), np.int64)
            for row, (base_id, length) in enumerate(
                zip(base_ids.tolist(), batch["length"].to_pylist())
            ):
                if base_id != current_base_id:
                    current_base_id = base_id
                    bins = OpenBins(capacity)
                placements[:, row] = bins.place(length)
            packed = batch.drop_columns("sequence_id")
            packed = packed.append_column(
                "sequence_id", pa.array(base_ids + placements[0])
            )
            yield packed.append_column("offset", pa.array(placements[1]))

    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return map_partitions(sorted_pieces, pack_partition, schema)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, concatenating their ``ids``.

    Part ``n`` is piece ``pieces[n]`` of document ``doc_ids[n]`` and starts at token ``offsets[n]``
    of the sequence.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.piece").alias("pieces"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
