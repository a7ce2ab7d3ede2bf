"""N-best SentencePiece encoding and decoding of whole documents.

A segmentation's score is the sum of its piece scores. A unigram model provides these as log
probabilities. A BPE model only ranks its pieces and has a single canonical encoding per text, so
the pieces of that encoding score 0, which always makes it the best path. Every other piece scores
the Zipf log probability of its rank, so the next best paths differ by only a few common pieces.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from sentencepiece import SentencePieceProcessor

from touchline.llm import ragged
from touchline.llm.frames import select_texts
from touchline.llm.lattice import (
    NO_PATH,
    Lattice,
    find_n_best_paths,
    run_batched_forward_pass,
)
from touchline.llm.tasks import map_texts, configure_workers
from touchline.llm.tokens import (
    ChunkCache,
    split_chunks,
    merge_by_position,
    join_chunks,
)
from touchline.llm.trie import Trie

# Scores are stored in millionths of a nat.
_SCORE_UNIT = 1e-6

# A fallback byte scores this many nats below the rarest piece.
_FALLBACK_PENALTY = 10

# Header of a cached chunk summary: best score and margin over the second best. The best ids follow.
_SUMMARY_DTYPE = np.dtype([("score", "<i8"), ("loss", "<i8")])

# Chunks up to this many characters use the batched forward pass, in batches that fit the CPU cache.
_SHORT_CHUNK_LENGTH = 64
_CHUNK_BATCH_SIZE = 8192

# Sentinel piece id for a character encoded with byte fallback.
_BYTE_FALLBACK = -1


class _BpeSegmenter:
    """Finds the piece boundaries of a BPE model's canonical encoding."""

    def __init__(self, model: SentencePieceProcessor, surfaces: list[bytes]):
        self._model = model
        self._characters = np.array(
            [sum(b & 0xC0 != 0x80 for b in surface) for surface in surfaces]
        )
        mergeable_bytes = {
            byte for surface in surfaces if len(surface) > 1 for byte in surface
        }
        self._separator = chr(min(set(range(0x80)) - mergeable_bytes))

    def spans(self, texts: list[str]) -> np.ndarray:
        """Return the length of the piece starting at each character, or 0 if none starts there."""
        joined = self._separator + self._separator.join(texts)
        lengths = self._characters[self._model.encode(joined)]
        lengths = lengths[lengths > 0]
        spans = np.zeros(len(joined) + 1, np.int64)
        if lengths.sum() != len(spans):
            raise ValueError(
                "a BPE model must add a leading space and change nothing else"
            )
        spans[ragged.lengths_to_offsets(lengths)[:-1]] = lengths
        return np.delete(
            spans[1:], ragged.lengths_to_offsets([len(text) + 1 for text in texts])[:-1]
        )


class SentencePieceModel:
    """Encoder and decoder for a SentencePiece model that has byte fallback and splits on whitespace.

    Texts get the usual leading space and are not normalised. A literal ``▁`` is encoded as bytes,
    so every text round-trips losslessly.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        surfaces, scores, byte_ids = [b""] * len(model), {}, {}
        special_token_checks = (model.is_control, model.is_unknown, model.is_unused)
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                byte_ids[surfaces[piece_id][0]] = piece_id
            elif not any(is_special(piece_id) for is_special in special_token_checks):
                surfaces[piece_id] = piece.replace("▁", " ").encode()
                scores[piece_id] = model.get_score(piece_id)
        if (
            len(byte_ids) < 256
            or np.diff(split_chunks(pa.array(surfaces))[1]).max() > 1
        ):
            raise ValueError(
                f"{path} must have byte fallback and no piece that spans two words"
            )
        self._merges = None
        if all(score.is_integer() for score in scores.values()):
            self._merges = _BpeSegmenter(model, surfaces)
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece_id: -math.log(rank * harmonic_sum)
                for rank, piece_id in enumerate(scores, 1)
            }
        self._byte_ids = np.array(
            [byte_ids[byte] for byte in range(256)], ragged.TOKEN_DTYPE
        )
        self._byte_score = round(
            (min(scores.values()) - _FALLBACK_PENALTY) / _SCORE_UNIT
        )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        pieces = {
            surfaces[i].decode(): (round(s / _SCORE_UNIT), _token_to_bytes(i))
            for i, s in scores.items()
        }
        # Store piece prefixes without a score so that lookups can stop at the first missing prefix.
        self._pieces = {
            piece[:end]: () for piece in pieces for end in range(1, len(piece))
        }
        self._pieces |= pieces
        self._trie = Trie(
            {surfaces[piece_id].decode(): piece_id for piece_id in scores}
        )
        self._scores = np.array(
            [round(scores.get(i, 0) / _SCORE_UNIT) for i in range(len(model))]
        )
        self._summaries = ChunkCache(self._summarise)

    def lattice(self, text: str) -> Lattice:
        """Build a lattice with a node per character boundary and an edge per matching piece."""
        in_edges: Lattice = [[] for _ in range(len(text) + 1)]
        get_piece = self._pieces.get
        bpe_spans = self._own_spans([text]).tolist()
        for start, character in enumerate(text):
            if not get_piece(character):
                fallback_ids = self._byte_ids[list(character.encode())]
                score = (
                    0 if bpe_spans[start] == 1 else self._byte_score * len(fallback_ids)
                )
                in_edges[start + 1].append((start, score, fallback_ids.tobytes()))
            for end in range(start + 1, len(in_edges)):
                piece = get_piece(text[start:end])
                if piece:
                    score = 0 if bpe_spans[start] == end - start else piece[0]
                    in_edges[end].append((start, score, piece[1]))
                elif piece is None:
                    break
        return in_edges

    def encode(self, texts: pa.Array, n: int) -> list[list[tuple[int, bytes]]]:
        """Return the scores and token ids of each text's ``n`` best segmentations, best first.

        No piece crosses a word boundary, so a text's lattice is a chain of its chunks' lattices.
        The top paths can differ from the best path only in the ``n - 1`` chunks with the smallest
        margin between their best and second-best scores.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        chunks, text_offsets = split_chunks(prefixed)
        summaries = self._summaries.recall(chunks.dictionary)
        codes = chunks.indices.to_numpy()
        headers = ragged.from_binary(
            pc.binary_slice(summaries, 0, _SUMMARY_DTYPE.itemsize), _SUMMARY_DTYPE
        )[0]
        scores = headers["score"][codes]
        margins = headers["loss"][codes]
        packed_ids = pc.binary_replace_slice(summaries, 0, _SUMMARY_DTYPE.itemsize, b"")
        ids, offsets = join_chunks(packed_ids, chunks)

        @lru_cache(maxsize=None)
        def get_candidates(code: int) -> list[tuple[int, bytes]]:
            paths = find_n_best_paths(self.lattice(chunks.dictionary[code].as_py()), n)
            return [(score - paths[0][0], b"".join(labels)) for score, labels in paths]

        results = []
        for start, end in pairwise(text_offsets.tolist()):
            ambiguous_chunks = start + np.sort(
                np.argsort(margins[start:end], kind="stable")[: n - 1]
            )
            chain, cursor = [[]], offsets[start]
            for chunk in ambiguous_chunks.tolist():
                chain.append(
                    [(len(chain) - 1, 0, ids[cursor : offsets[chunk]].tobytes())]
                )
                chain.append(
                    [
                        (len(chain) - 1, *candidate)
                        for candidate in get_candidates(int(codes[chunk]))
                    ]
                )
                cursor = offsets[chunk + 1]
            best_score = int(scores[start:end].sum())
            chain.append(
                [(len(chain) - 1, best_score, ids[cursor : offsets[end]].tobytes())]
            )
            results.append(
                [
                    (score, b"".join(labels))
                    for score, labels in find_n_best_paths(chain, n)
                ]
            )
        return results

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping control tokens and invalid UTF-8 bytes."""
        ids, offsets = ragged.from_binary(encoded, ragged.TOKEN_DTYPE)
        texts = []
        for start, end in pairwise(offsets.tolist()):
            text_bytes, _ = ragged.from_binary(self._surfaces.take(ids[start:end]))
            texts.append(str(text_bytes, "utf-8", "ignore").removeprefix(" "))
        return pa.array(texts, pa.string())

    def _own_spans(self, texts: list[str]) -> np.ndarray:
        if self._merges is None:
            return np.zeros(sum(map(len, texts)), np.int64)
        return self._merges.spans(texts)

    def _summarise(self, chunks: pa.Array) -> pa.Array:
        """Compute each chunk's summary. Long chunks are too rare to benefit from batching."""
        is_short = pc.utf8_length(chunks).to_numpy() <= _SHORT_CHUNK_LENGTH
        short_idx = np.flatnonzero(is_short)
        long_idx = np.flatnonzero(~is_short)
        batches = [
            short_idx[i : i + _CHUNK_BATCH_SIZE]
            for i in range(0, len(short_idx), _CHUNK_BATCH_SIZE)
        ]
        short_summaries = [
            self._short_summaries(chunks.take(batch)) for batch in batches
        ]
        long_summaries = pa.array(
            map(self._summary, chunks.take(long_idx).to_pylist()), pa.binary()
        )
        return merge_by_position(
            [*short_summaries, long_summaries], [short_idx, long_idx]
        )

    def _short_summaries(self, chunks: pa.Array) -> pa.Array:
        data, bounds = ragged.from_binary(chunks)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(char_offsets, append=len(data))
        lengths = np.diff(np.searchsorted(char_offsets, bounds))
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        starts, spans, _ = matches = self._trie.matches(code_points, lengths)
        unknown_chars = np.delete(np.arange(len(code_points)), starts[spans == 1])
        fallbacks = np.broadcast_arrays(unknown_chars, 1, _BYTE_FALLBACK)
        starts, spans, piece_ids = np.concatenate([matches, fallbacks], axis=1)
        scores = np.append(
            self._scores[matches[2]], self._byte_score * widths[unknown_chars]
        )
        scores[self._own_spans(chunks.to_pylist())[starts] == spans] = 0
        best, second_best, on_path = run_batched_forward_pass(
            lengths, starts, spans, scores
        )

        # Initialise every byte to its fallback id, then overwrite each piece's first byte with its id.
        starts = starts[on_path]
        piece_ids = piece_ids[on_path]
        is_piece = piece_ids != _BYTE_FALLBACK
        ids = self._byte_ids[data]
        piece_starts = char_offsets[starts[is_piece]]
        fallback_idx = starts[~is_piece]
        ids[piece_starts] = piece_ids[is_piece]
        token_idx = np.sort(
            np.append(
                piece_starts,
                ragged.concat_ranges(char_offsets[fallback_idx], widths[fallback_idx]),
            )
        )
        headers = np.rec.fromarrays([best, best - second_best], _SUMMARY_DTYPE)
        return pc.binary_join_element_wise(
            ragged.to_binary(headers, np.arange(len(chunks) + 1)),
            ragged.to_binary(ids[token_idx], np.searchsorted(token_idx, bounds)),
            b"",
        )

    def _summary(self, chunk: str) -> bytes:
        (score, labels), *second_best = find_n_best_paths(self.lattice(chunk), 2)
        header = score, score - (second_best[0][0] if second_best else NO_PATH)
        return b"".join(
            [*(value.to_bytes(8, "little", signed=True) for value in header), *labels]
        )


@lru_cache(maxsize=1)
def model_for(path: str) -> SentencePieceModel:
    """Load the model and cache it per worker. The file must exist at ``path`` on every executor."""
    return SentencePieceModel(path)


def encode_n_best(docs: DataFrame, model_path: str, n: int) -> DataFrame:
    """Return each text's ``n`` best segmentations, or all of them if it has fewer.

    The columns are ``doc_id``, ``rank`` (1-based), ``score`` (in nats), ``ids`` and ``lossless``
    (whether the ids decode to the original text). Ties are broken deterministically. A null or
    empty text has one segmentation with no ids. Texts are never truncated; searching a run without
    whitespace uses about 400 bytes per character. Rows are encoded independently, including
    duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")

    def encode_batch(batch: pa.RecordBatch) -> dict:
        model = model_for(model_path)
        segmentations = model.encode(batch["text"], n)
        counts = np.array([len(paths) for paths in segmentations])
        scores, ids = zip(*(path for paths in segmentations for path in paths))
        source_rows = batch.take(ragged.get_parent_indices(counts))
        ids = pa.array(ids, pa.binary())
        return {
            "doc_id": source_rows["doc_id"],
            "rank": ragged.concat_ranges(np.ones_like(counts), counts).astype(np.int32),
            "score": np.array(scores) * _SCORE_UNIT,
            "ids": ids,
            "lossless": pc.equal(model.decode(ids), source_rows["text"]),
        }

    schema = "doc_id long, rank int, score double, ids binary, lossless boolean"
    return map_texts(select_texts(docs), encode_batch, schema)


def decode(ids: Column, model_path: str) -> Column:
    """Decode a column of token ids to text. Null decodes to an empty string."""

    @arrow_udf("string")
    def decode_ids(encoded: pa.Array) -> pa.Array:
        return model_for(model_path).decode(encoded)

    configure_workers(SparkSession.active())
    return decode_ids(coalesce(ids, lit(b"")))


def _token_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ragged.TOKEN_DTYPE.itemsize, "little")
