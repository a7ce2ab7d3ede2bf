"""Tokenize documents, caching token ids so that each distinct word is encoded once.

Subword tokenizers never merge a word with the whitespace or punctuation after it. Texts can
therefore be split into chunks at those boundaries and the chunks' ids concatenated. Chunks repeat
so often that cache lookups are several times faster than encoding them again.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchline.llm import ragged

# Chunk cache budget per Python worker, enough for about two million chunks.
MEMORY_BYTES = 80 * 2**20

_CHUNKS_PER_CALL = 1024
_CACHE_SCHEMA = pa.schema({"chunk": "string", "result": "binary"})

_ASCII_LETTER_MASK = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"

# Chunked encoding is enabled only if it yields the same ids for this text as encoding it whole.
_PROBE_TEXT = "It's a  Test,\n\nof 12 345  cafés. \t(ΣΟΣ) ́x;\r\n e.g. the end \n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts, returning dictionary-encoded chunks and the index of each text's first chunk.

    A chunk starts at a space or line feed after a word, or at a period or comma after a letter.
    """
    data, text_offsets = ragged.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[_UNICODE_SPACE_BYTE_MASK[data[after_multibyte - 2]]]
    ] = False
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[
        punctuation_offsets[_ASCII_LETTER_MASK[data[punctuation_offsets - 1]]]
    ] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = ragged.to_binary(data, chunk_offsets).view(pa.string())
    return chunks.dictionary_encode(), np.searchsorted(chunk_offsets, text_offsets)


def join_chunks(
    ids: pa.Array, chunks: pa.DictionaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ids of each distinct chunk into flat ids and offsets for all chunks."""
    return ragged.from_binary(ids.take(chunks.indices), ragged.TOKEN_DTYPE)


class ChunkCache:
    """Cache of a function's binary result per chunk. When full, it keeps only the latest request."""

    def __init__(self, compute_fn: Callable[[pa.Array], pa.Array]):
        self._work_out = compute_fn
        self._known: list[pa.RecordBatch] = []

    def recall(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each chunk, computing cache misses. Chunks must be distinct."""
        # Hash the few requested chunks and probe with the many cached ones to stay in the CPU cache.
        cached = pa.Table.from_batches(self._known, _CACHE_SCHEMA)
        hit_indices = pc.index_in(cached["chunk"], chunks)
        results = cached["result"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_entries = pa.record_batch(
            {"chunk": new_chunks, "result": self._work_out(new_chunks)}
        )
        results = merge_by_position(
            [*results.chunks, new_entries["result"]], [hit_indices, miss_indices]
        )
        if cached.get_total_buffer_size() > MEMORY_BYTES:
            self._known = [pa.record_batch({"chunk": chunks, "result": results})]
        elif self._known and len(self._known[-1]) < len(chunks):
            self._known[-1] = pa.concat_batches([self._known[-1], new_entries])
        else:
            self._known.append(new_entries)
        return results


class Encoder:
    """Tokenizes Arrow columns with a ``tokenizers`` vocabulary file, adding no special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marks_word[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
            for token in vocabulary
        ]
        self._ids = ChunkCache(self._each)
        self._chunkwise = self._by_chunks(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with ``end_id`` appended to each text."""
        if self._chunkwise:
            ids, offsets = self._by_chunks(texts)
        else:
            id_lists = [self._whole(text) for text in texts.to_pylist()]
            ids, offsets = ragged.from_lists(
                pa.array(id_lists, pa.large_list(pa.uint32()))
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, first_chunk_indices = split_chunks(texts)
        ids, chunk_offsets = join_chunks(self._ids.recall(chunks.dictionary), chunks)
        return ids, chunk_offsets[first_chunk_indices]

    def _each(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk, with a fast path for the common case of a space followed by letters."""
        is_alpha = pc.utf8_is_alpha(pc.utf8_slice_codeunits(chunks, 1))
        is_word = pc.and_(pc.starts_with(chunks, " "), is_alpha).to_numpy(
            zero_copy_only=False
        )
        parts, positions = [], []
        for mask, encode in ((is_word, self._as_one_text), (~is_word, self._apart)):
            positions.append(np.flatnonzero(mask))
            for start in range(0, len(positions[-1]), _CHUNKS_PER_CALL):
                parts.append(
                    encode(chunks.take(positions[-1][start : start + _CHUNKS_PER_CALL]))
                )
        return merge_by_position(parts, positions)

    def _as_one_text(self, words: pa.Array) -> pa.Array:
        """Encode words as one string, or separately if word boundary markers can't split the ids."""
        ids = np.array(
            self._whole(str(ragged.from_binary(words)[0], "utf-8")), ragged.TOKEN_DTYPE
        )
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self._apart(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._suffix
            else np.append(boundaries, len(ids))
        )
        return ragged.to_binary(ids, offsets)

    def _apart(self, chunks: pa.Array) -> pa.Array:
        chunk_list = chunks.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            chunk_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
        return ragged.to_binary(np.array(encoding.ids, ragged.TOKEN_DTYPE), offsets)


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return this worker's cached encoder. ``path`` must exist on every executor."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def merge_by_position(parts: list[pa.Array], positions: list[np.ndarray]) -> pa.Array:
    """Merge ``parts`` into one binary array, placing each value at its given position."""
    positions = np.concatenate(positions)
    source_indices = np.empty(len(positions), np.int64)
    source_indices[positions] = np.arange(len(positions))
    return pa.chunked_array(parts, pa.binary()).combine_chunks().take(source_indices)
