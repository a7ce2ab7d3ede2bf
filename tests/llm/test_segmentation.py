"""Tests for n-best segmentation against exhaustive path enumeration and SentencePiece."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    unpack_token_ids,
    generate_words,
)
from touchline.llm.lattice import find_n_best_paths
from touchline.llm.segmentation import decode, encode_n_best, model_for
from touchline.llm.tokens import get_tokenizer_path


@pytest.fixture
def path():
    return get_tokenizer_path("piece_bpe_32k.model")


def enumerate_paths(lattice):
    paths_by_node = [[(0, b"")]]
    for edges in lattice[1:]:
        paths_by_node.append(
            [
                (score + edge_score, ids + edge_ids)
                for start, edge_score, edge_ids in edges
                for score, ids in paths_by_node[start]
            ]
        )
    return paths_by_node[-1]


@pytest.mark.parametrize("n", [1, 2, 9])
def test_n_best_paths_match_exhaustive_search(path, n):
    model = model_for(path)
    texts = ["a", "the other one", "to to to to to", "  x\n\ty 𝄞 é "]
    texts += ["unbelievable", "a b c d e f", "▁ ▁"]
    for text, best_paths in zip(texts, model.encode(pa.array(texts), n)):
        all_paths = enumerate_paths(model.lattice(f" {text}"))
        assert [score for score, _ in best_paths] == sorted(
            (s for s, _ in all_paths), reverse=True
        )[:n]
        assert len(set(best_paths)) == len(best_paths) and set(best_paths) <= set(
            all_paths
        )


def test_batched_forward_pass_matches_per_word_search(path):
    # Synthetic words of varying length, covering ties, multibyte characters and byte fallback.
    rng = random.Random(0)
    parts = ["a", "aa", "the", "ing", "-", "=", "é", "日", "𝄞", "▁", "7"]
    words = ["".join(rng.choices(parts, k=rng.randrange(1, 45))) for _ in range(600)]
    words += [char * length for char in "a-=" for length in range(1, 70)]
    model = model_for(path)
    top1_results, top3_results = (model.encode(pa.array(words), n) for n in (1, 3))
    for word, top1, top3 in zip(words, top1_results, top3_results):
        expected = [
            (score, b"".join(ids))
            for score, ids in find_n_best_paths(model.lattice(f" {word}"), 3)
        ]
        assert top1 == expected[:1] and sorted(top3) == sorted(expected)


def serialize_unigram_model(scores):
    """Serialize a unigram model with byte fallback as a SentencePiece protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        numeric_fields = struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type)
        return encode_field(1, encode_field(1, text.encode()) + numeric_fields)

    special_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    # Set the model type and byte fallback, then disable normalization and preserve whitespace.
    settings = encode_field(2, b"\x18\x01\x98\x02\x01") + encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    return b"".join(
        [
            *special_pieces,
            *(encode_piece(*entry, 1) for entry in scores.items()),
            settings,
        ]
    )


def test_unigram_n_best_matches_sentencepiece(tmp_path):
    # Synthetic pieces and scores.
    rng = random.Random(0)
    subwords = [
        "".join(letters)
        for size in range(4)
        for letters in product("abcde", repeat=size)
    ]
    pieces = [
        prefix + text for text in subwords for prefix in ("", "▁") if prefix + text
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_unigram_model({text: -rng.uniform(2, 12) for text in pieces})
    )
    processor = SentencePieceProcessor(model_file=str(path))
    texts = ["abcde", "ed cab  dace", "aabbccddee ace", "bad é cede"]
    for text, best_paths in zip(texts, model_for(str(path)).encode(pa.array(texts), 8)):
        assert [
            unpack_token_ids(ids) for _, ids in best_paths
        ] == processor.nbest_encode_as_ids(text, 8)


def test_bpe_best_path_matches_sentencepiece(path):
    texts = [text for text in EDGE_CASE_TEXTS[1:] if "▁" not in text] + [
        " ".join(generate_words(0, 500))
    ]
    actual = model_for(path).encode(pa.array(texts), 2)
    expected_ids = SentencePieceProcessor(model_file=path).encode(texts)
    assert [(paths[0][0], unpack_token_ids(paths[0][1])) for paths in actual] == [
        (0, ids) for ids in expected_ids
    ]
    assert all(score < 0 for paths in actual for score, _ in paths[1:])


def test_every_segmentation_decodes_to_original_text(spark, path):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(0, 50_000))])) | {
        None: "no id"
    }
    docs_df = make_documents_df(
        spark, [*texts.items(), (3, texts[3])], clashing=["rank", "ids", "score"]
    )
    encoded_df = encode_n_best(docs_df, path, 3)
    rows = encoded_df.withColumn("again", decode(col("ids"), path)).collect()
    processor = SentencePieceProcessor(model_file=path)
    for row in rows:
        assert row.lossless and row.again == (texts[row.doc_id] or "")
        assert processor.decode(unpack_token_ids(row.ids)) == row.again
    ranks = {
        doc_id: sorted(row.rank for row in rows if row.doc_id == doc_id)
        for doc_id in texts
    }
    short_text_ranks = {0: [1], 1: [1], 2: [1, 2]}
    assert ranks == dict.fromkeys(texts, [1, 2, 3]) | short_text_ranks | {
        3: [1, 1, 2, 2, 3, 3]
    }


def test_handles_empty_input_and_null_token_ids(spark, path):
    assert encode_n_best(make_documents_df(spark, []), path, 2).collect() == []
    assert (
        spark.range(1).select(decode(lit(None).cast("binary"), path)).first()[0] == ""
    )
