"""Word vectors by random indexing (Kanerva et al., 2000), pooled per document.

Every word has a sparse ternary index vector, derived from hashes of its text and its word shape.
Its context vector is the sum of its neighbours' index vectors over the whole corpus. Contexts are
stored in a fixed number of hash buckets, so the table takes 16 MB regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm import ragged
from touchline.llm.tasks import Batches, map_partitions, slice_batches
from touchline.llm.words import TokenizedTexts, mix64

DIMENSIONS = 64
NUM_BUCKETS = 2**16

# The mean word vector, its L2 norm, adjacent-word cosine similarity, and the log word count.
NUM_FEATURES = DIMENSIONS + 3

# Partial sums are shuffled in this many blocks so that they can be merged in parallel.
_NUM_BLOCKS = 1024
_WORD_BATCH_SIZE = 2**15

# Class of a word's first or last byte: uppercase, other letter, digit, or else the byte itself.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = ord("a")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


def compute_context_vectors(texts: DataFrame) -> np.ndarray:
    """Compute each bucket's unit-length context vector; zeros if its words have no neighbours."""

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros(NUM_BUCKETS * DIMENSIONS, np.int32)
        for batch in slice_batches(batches):
            _accumulate_context_sums(sums, TokenizedTexts(batch["text"]))
        yield _serialize_nonzero_blocks(sums)

    def merge_partial_sums(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for block_id, values in _deserialize_blocks(batches, np.int32):
            sums[block_id] = values.astype(np.int64) + sums.get(block_id, 0)
        for block_id, values in sums.items():
            vectors = _l2_normalize(values.reshape(-1, DIMENSIONS).astype(np.float32))
            yield pa.record_batch({"part": [block_id], "sums": [vectors.tobytes()]})

    schema = "part long, sums binary"
    partial_sums = map_partitions(
        texts.select("text"), compute_partial_sums, schema
    ).repartition("part")
    table = np.zeros((_NUM_BLOCKS, NUM_BUCKETS * DIMENSIONS // _NUM_BLOCKS), np.float32)
    merged = (
        map_partitions(partial_sums, merge_partial_sums, schema).toArrow().to_batches()
    )
    for block_id, values in _deserialize_blocks(merged, np.float32):
        table[block_id] = values
    return table.reshape(NUM_BUCKETS, DIMENSIONS)


def pool_word_vectors(words: TokenizedTexts, contexts: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into :data:`NUM_FEATURES` features; zeros if it has no words.

    A word's vector is its context vector plus its index vector, so unseen words also get one.
    """
    buckets, dims, signs = _build_index_vectors(words)
    vectors = contexts[buckets]
    for dim, sign in zip(dims, signs):
        vectors[np.arange(len(vectors)), dim] += sign / np.float32(np.sqrt(len(dims)))
    vectors = _l2_normalize(vectors)
    codes = words.codes
    features = np.zeros((len(words.counts), NUM_FEATURES))
    for text_idx in np.flatnonzero(words.counts):
        text_codes = codes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
        vector_sum = np.zeros(DIMENSIONS)
        similarity_sum = 0.0
        for start in range(0, len(text_codes), _WORD_BATCH_SIZE):
            batch_vectors = vectors.take(
                text_codes[start : start + _WORD_BATCH_SIZE + 1], axis=0
            )
            vector_sum += batch_vectors[:_WORD_BATCH_SIZE].sum(axis=0)
            similarity_sum += float(
                np.einsum("ij,ij->", batch_vectors[1:], batch_vectors[:-1])
            )
        mean = vector_sum / len(text_codes)
        features[text_idx, :DIMENSIONS] = mean
        features[text_idx, DIMENSIONS:] = (
            np.sqrt(mean @ mean),
            similarity_sum / len(text_codes),
            np.log1p(len(text_codes)),
        )
    return features


def _build_index_vectors(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct word's bucket and the dimensions and signs of its four non-zero entries."""
    data, offsets = ragged.from_binary(words.vocabulary)
    is_upper = pc.ascii_is_upper(words.vocabulary.view(pa.string())).to_numpy(
        zero_copy_only=False
    )
    first_class = _BYTE_CLASS[data[offsets[:-1]]]
    last_class = _BYTE_CLASS[data[offsets[1:] - 1]]
    word_hash = words.vocabulary_hashes
    shape_hash = mix64(first_class << 9 | last_class << 1 | is_upper)
    hash_bits = np.stack(
        [word_hash >> 32, word_hash >> 48, shape_hash >> 32, shape_hash >> 48]
    ).astype(np.int64)
    signs = 1 - 2 * (hash_bits // DIMENSIONS % 2)
    return (
        (word_hash % NUM_BUCKETS).astype(np.int64),
        hash_bits % DIMENSIONS,
        signs.astype(np.int32),
    )


def _accumulate_context_sums(sums: np.ndarray, words: TokenizedTexts) -> None:
    buckets, dims, signs = _build_index_vectors(words)
    bigram_starts = ragged.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - 1, 0)
    )
    left, right = (
        words.codes[positions].astype(np.int64)
        for positions in (bigram_starts, bigram_starts + 1)
    )
    for word, neighbour in ((left, right), (right, left)):
        row_offset = buckets[word] * DIMENSIONS
        for dim, sign in zip(dims, signs):
            np.add.at(sums, row_offset + dim[neighbour], sign[neighbour])


def _serialize_nonzero_blocks(sums: np.ndarray) -> pa.RecordBatch:
    blocks = sums.reshape(_NUM_BLOCKS, -1)
    serialized = ragged.to_binary(sums, np.arange(_NUM_BLOCKS + 1) * blocks.shape[1])
    return pa.record_batch({"part": np.arange(_NUM_BLOCKS), "sums": serialized}).filter(
        blocks.any(axis=1)
    )


def _deserialize_blocks(batches, dtype) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_id, sums in zip(batch["part"].to_pylist(), batch["sums"]):
            yield block_id, np.frombuffer(sums.as_buffer(), dtype)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[
        :, None
    ]
    return vectors
