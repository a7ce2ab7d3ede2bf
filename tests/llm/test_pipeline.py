"""Tests for the pipeline's output and for each stage on synthetic edge-case rows."""

from collections import defaultdict
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    encode_texts,
    good_text,
    unpack_token_ids,
    split_words,
)
from touchline.sources.folders import get_shared_folder

STAGES_BY_NAME = dict(corpus_pipeline.STAGES)
LONG_TEXT = " ".join(f"the w{i}" for i in range(60_000))
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    (21, LONG_TEXT),
    (21, LONG_TEXT),
    (None, good_text(0)),
]


def unpacked(sequences_df):
    """Reassemble each document's token ids from the packed sequences."""
    pieces, tokens_by_doc = {}, defaultdict(list)
    for row in sequences_df.collect():
        ids = unpack_token_ids(row.ids)
        ends = [*row.offsets[1:], None]
        assert len(ids) <= 4096
        for *piece_key, start, end in zip(row.doc_ids, row.pieces, row.offsets, ends):
            pieces[tuple(piece_key)] = ids[start:end]
    for (doc_id, _), ids in sorted(pieces.items()):
        tokens_by_doc[doc_id] += ids
    return tokens_by_doc


@pytest.fixture
def after(spark, tmp_path):
    """Return a function that runs a single stage on the given rows, with an empty labels table."""
    data_dir = str(tmp_path)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )

    def run_stage(stage_name, rows=EDGE_CASE_ROWS):
        docs = make_documents_df(
            spark, rows, clashing=("score", "kept", "ids", "offset", "component_id")
        )
        return STAGES_BY_NAME[stage_name](
            spark, docs.selectExpr("*", "CAST(NULL AS long) n_chars"), data_dir
        )

    return run_stage


def collect_doc_ids(docs):
    return sorted((row.doc_id for row in docs.select("doc_id").collect()), key=str)


def test_sequences_match_tokenized_cleaned_texts(spark, data_root, tmp_path):
    scratch_dir = Path(get_shared_folder(spark), "corpus")
    paths_before = set(scratch_dir.glob("*"))
    sequences_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"), str(tmp_path))
    cleaned = pd.read_parquet(tmp_path / "documents.parquet")
    assert 100 < len(cleaned) < 200
    expected = encode_texts(
        "word_bpe_49k.json", 1, dict(zip(cleaned.doc_id, cleaned.text))
    )
    assert unpacked(sequences_df) == expected
    assert unpacked(spark.read.parquet(f"{tmp_path}/sequences.parquet")) == expected
    assert set(scratch_dir.glob("*")) == paths_before


def test_classifier_keeps_scores_at_threshold_and_drops_texts_without_words(after):
    ids_with_words = [doc_id for doc_id, text in EDGE_CASE_ROWS if split_words(text)]
    assert collect_doc_ids(after("quality_classifier")) == sorted(
        ids_with_words, key=str
    )


def test_quality_rule_bounds_are_inclusive(after):
    fifty_word_text = good_text(1, 25)
    rows = [
        *EDGE_CASE_ROWS,
        (30, fifty_word_text),
        (31, fifty_word_text.partition(" ")[2]),
    ]
    assert collect_doc_ids(after("quality_rules", rows)) == [20, 21, 21, 30, None]


def test_jaccard_join_keeps_first_duplicate_and_all_blank_texts(after):
    assert collect_doc_ids(after("jaccard_join")) == sorted(
        [*range(len(EDGE_CASE_TEXTS)), 20], key=str
    )


def test_substring_dedup_drops_exact_duplicates_and_treats_null_as_empty(after):
    actual = {
        row.doc_id: (row.text, row.n_chars)
        for row in after("substring_dedup").collect()
    }
    texts = dict(EDGE_CASE_ROWS[:-3])
    assert actual == {
        doc_id: (text or "", len(text or "")) for doc_id, text in texts.items()
    }


def test_packing_preserves_all_tokens_of_edge_case_texts(after):
    assert unpacked(after("best_fit_packing")) == encode_texts(
        "word_bpe_49k.json", 1, dict(EDGE_CASE_ROWS[:-1])
    )
