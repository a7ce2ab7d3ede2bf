"""Integration tests for the jobs and the pipeline on the sample tables."""

import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    encode_texts,
    find_duplicate_groups,
    get_deduplicated_words,
    split_words,
)
from touchline.llm import queries
from touchline.llm.__main__ import main
from touchline.llm.frames import Workspace
from touchline.llm.sql import get_statement
from touchline.llm.tokens import get_tokenizer_path


def run_reference_sql(name, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(get_statement(name)))


@pytest.mark.parametrize("name", ["repeated_passages", "near_duplicates"])
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert_tables_equal(
        getattr(queries, name)(spark, sample_dir), run_reference_sql(name, sample_dir)
    )


def test_rule_counts_match_reference_sql(spark, sample_dir):
    counts_df = queries.rule_verdicts(spark, sample_dir).drop("kept", "failed_rules")
    assert_tables_equal(counts_df, run_reference_sql("rule_counts", sample_dir))


def test_neighbour_recall_on_sample_embeddings(spark, data_root):
    embeddings = pd.read_parquet(data_root / "sf0.1/embeddings.parquet").sort_values(
        "vec_id"
    )
    matrix = np.stack(embeddings.embedding).astype(np.float64)
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    exact_neighbours = dict(
        zip(
            embeddings.vec_id,
            embeddings.vec_id.to_numpy()[np.argsort(-scores, axis=1)[:, :20]],
        )
    )
    actual = queries.similar_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert len(actual) == 20 * sum(embeddings.vec_id % 20 == 0)
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in actual]) >= 0.9
    )


def test_quality_scores_are_accurate_and_calibrated_on_held_out_labels(
    spark, sample_dir
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = (
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_held_out_labels_do_not_affect_quality_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    labels = pd.read_parquet(data_dir / "labels.parquet")
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.doc_id]
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    baseline, flipped = (
        sorted(queries.quality_scores(spark, str(path)).collect())
        for path in (data_dir, tmp_path)
    )
    assert baseline == flipped and any(held_out)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in baseline
    )


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    return dict(zip(docs.doc_id, docs.text))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_piece_checksums_match_reference_tokenizer(
    spark, sample_dir, sample_texts
):
    expected = [
        (doc_id, start // 4096, start, len(piece), checksum(piece))
        for doc_id, ids in encode_texts("word_bpe_49k.json", 1, sample_texts).items()
        for start in range(0, len(ids), 4096)
        if (piece := ids[start : start + 4096])
    ]
    assert (
        sorted(row[:5] for row in queries.packed_pieces(spark, sample_dir).collect())
        == expected
    )


def test_stored_token_checksums_match_reference_tokenizer(
    spark, sample_dir, sample_texts
):
    tokens = encode_texts("byte_bpe_50k.json", 0, sample_texts)
    lengths = list(map(len, tokens.values()))
    expected = zip(
        tokens, accumulate(lengths, initial=0), lengths, map(checksum, tokens.values())
    )
    assert sorted(queries.stored_tokens(spark, sample_dir).collect()) == list(expected)


def test_top_segmentation_matches_sentencepiece_encoding(
    spark, sample_dir, sample_texts
):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    top_ranked = (
        queries.piece_segmentations(spark, sample_dir).where("rank = 1").collect()
    )
    expected = {
        doc_id: checksum(tokenizer.encode(text))
        for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: row.ids_crc32 for row in top_ranked} == expected


def test_page_verdicts_use_longest_matching_rule(spark, sample_dir):
    urls = pd.read_parquet(f"{sample_dir}/pages.parquet").set_index("page_id").url
    verdicts = queries.page_verdicts(spark, sample_dir).collect()
    assert len(verdicts) == len(urls) and any(row.rule for row in verdicts)
    for row in verdicts:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        assert row[1:5] == (
            host.lower(),
            path,
            rule,
            matching_rules.get(rule, row.verdict),
        )


def test_cli_saves_job_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("touchline.llm.__main__.build_session", lambda master: spark)
    main(["license_scan", sample_dir, "--save", str(tmp_path / "found")])
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    mit_matches = pd.read_parquet(tmp_path / "found").query("license == 'MIT'")
    assert set(mit_matches.doc_id) == set(
        docs.doc_id[docs.text.str.contains("under the MIT License")]
    )


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    sample_df = queries.read(spark, data_dir, "documents")
    edge_case_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "no id " * 100)]
    )
    docs = sample_df.union(sample_df.limit(20)).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    docs, stage_outputs = (
        docs.selectExpr("*", "0 AS score", "0 AS kept", "0 AS row", "0 AS starts"),
        [],
    )
    with Workspace(spark) as workspace:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            input_dtypes, docs = docs.dtypes, workspace.save(
                stage(spark, docs, data_dir)
            )
            assert docs.dtypes == input_dtypes
            stage_outputs.append({row.doc_id: row.text for row in docs.collect()})
        assert docs.where("n_chars != length(text)").isEmpty()
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    classified, rule_filtered, deduped, substring_deduped = stage_outputs
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    assert (labels.doc_id.isin(classified) == labels.quality).mean() >= 0.95
    assert rule_filtered.items() < classified.items()
    assert deduped.keys() == {
        first_id for _, first_id in find_duplicate_groups(rule_filtered, 5, 80).values()
    }
    assert len(deduped) < len(rule_filtered)
    expected = {
        doc_id: words
        for doc_id, words in get_deduplicated_words(deduped, 13).items()
        if words
    }
    assert {
        doc_id: split_words(text) for doc_id, text in substring_deduped.items()
    } == expected
    assert {
        doc_id for row in packed for doc_id in row.doc_ids
    } == substring_deduped.keys()


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        queries.read(spark, sample_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
