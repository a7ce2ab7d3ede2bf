"""Tests for sequence packing and token files against per-document tokenization."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import shiftright, spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    encode_texts,
    unpack_token_ids,
    generate_words,
)
from touchline.llm import packing
from touchline.llm.token_files import read_token_files, tokens_at, write_token_files
from touchline.llm.tokens import get_tokenizer_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(generate_words(n, n * 7 % 90)) for n in range(300)),
        ],
        -20,
    )
)
ROWS = [*reversed(TEXTS.items()), (5, TEXTS[5]), (6, ""), (None, "no id")]


@pytest.mark.parametrize("shards", [1, 3])
def test_sequences_are_densely_packed_and_contain_every_document(spark, shards):
    docs_df = make_documents_df(spark, ROWS, clashing=["piece", "ids"])
    expected = encode_texts("word_bpe_49k.json", 1, TEXTS)
    pieces_df = packing.split_documents(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), 256, end_id=1
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS offset"), 256, shards
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in packing.build_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == 256 * row.piece == len(reconstructed[row.doc_id])
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == expected
    total_tokens = sum(map(len, expected.values()))
    assert (
        max(map(len, sequences.values())) == 256
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) <= 1.02 * total_tokens / 256 + shards


def test_packing_uses_one_partition_per_shard(spark):
    pieces_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 50 + 1 AS length"
    )
    packed_df = packing.pack_pieces(pieces_df, 64, shards=12)
    shard_partitions_df = packed_df.select(
        shiftright("sequence_id", 32), spark_partition_id()
    )
    assert set(shard_partitions_df.collect()) == {(shard, shard) for shard in range(12)}


def test_packing_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    pieces_df = packing.split_documents(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), 8, end_id=1
    )
    assert (
        packing.pack_pieces(
            pieces_df, 8, packing.compute_shard_count(docs_df)
        ).collect()
        == []
    )


def test_token_files_round_trip_and_support_random_access(spark, tmp_path):
    extra_texts = {1000: "words of a long text " * 110_000, 1001: "after it"}
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    docs_df = make_documents_df(
        spark, [*ROWS, *extra_texts.items()], clashing=["start", "ids", "part"]
    )
    write_token_files(docs_df, output_dir, tokenizer_path, end_id=0, shard_tokens=1000)
    # Simulate an orphaned file from a lost task attempt.
    (tmp_path / "tokens/shards/000000-0000-lost.dac").write_bytes(b"TLDAC")

    expected, corpus = encode_texts(BYTE_LEVEL_TOKENIZER, 0, TEXTS | extra_texts), []
    rows = sorted(read_token_files(spark, output_dir).collect())
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == sorted(
        expected.items()
    )
    for row in rows:
        assert row.start == len(corpus)
        corpus += [(row.doc_id, token) for token in expected[row.doc_id]]

    valid_positions = [*range(0, len(corpus), 97), len(corpus) - 1]
    invalid_positions = [-1, len(corpus), None]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in valid_positions + invalid_positions], "position long"
    )
    assert sorted(tokens_at(positions_df, output_dir).collect()) == [
        (pos, *corpus[pos]) for pos in valid_positions
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_path, end_id=0)


def test_token_files_support_unescaped_spark_uris(spark, tmp_path):
    output_uri = f"file:{tmp_path}/my tokens/100%"
    texts = {1: "some words"}
    write_token_files(
        make_documents_df(spark, texts.items()),
        output_uri,
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        0,
    )
    actual = {
        row.doc_id: unpack_token_ids(row.ids)
        for row in read_token_files(spark, output_uri).collect()
    }
    assert actual == encode_texts(BYTE_LEVEL_TOKENIZER, 0, texts)


def test_token_files_handle_empty_input(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        0,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
