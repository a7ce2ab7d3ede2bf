"""Tests for importance resampling against a reference that does not split texts into lines."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from touchline.llm import queries, resampling
from touchline.llm.hashed_ngrams import HashedNgrams


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngram_features(text, ngrams):
    words = split_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + length])) % ngrams.buckets
        for length in range(1, ngrams.longest + 1)
        for start in range(len(words) - length + 1)
    ]


def resample_reference(texts, target, ngrams, percent, min_words, seed):
    """Return the expected (doc_id, n-gram count, weight, score, rank) rows."""
    features_by_doc = {
        doc_id: hash_ngram_features(text, ngrams) for doc_id, text in texts.items()
    }
    source_counts = Counter(
        bucket for buckets in features_by_doc.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_ngram_features(text, ngrams)
    )
    source_total = source_counts.total() + ngrams.buckets
    target_total = target_counts.total() + ngrams.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * source_total / ((count + 1) * target_total)
            )
        )
        for b, count in source_counts.items()
    }
    rows = []
    for doc_id, buckets in sorted(features_by_doc.items()):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        digest = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((digest + 0.5) / 2**32)))
        rows.append((doc_id, len(buckets), weight, weight + noise))
    ranked = sorted(
        (-row[3], row[0])
        for row in rows
        if len(split_words(texts[row[0]])) >= min_words
    )
    ranks = {
        doc_id: n
        for n, (_, doc_id) in enumerate(ranked[: len(ranked) * percent // 100], 1)
    }
    return [(*row, ranks.get(row[0])) for row in rows]


def sample(docs, target_df, ngrams, percent=30, min_words=3, seed=5):
    weights_df = resampling.compute_importance_weights(docs, target_df, ngrams)
    sampled_df = resampling.sample_by_importance(weights_df, percent, min_words, seed)
    return sorted(map(tuple, sampled_df.drop("n_words").collect()))


def generate_texts_with_shared_lines():
    """Generate texts that share most of their lines, including blank and very short ones."""
    rng = random.Random(0)
    lines = [" ".join(generate_words(n, n % 7, 60)) for n in range(60)] + [
        "Shared, FOOTER_line\r"
    ] * 30
    return ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(200)]


@pytest.mark.parametrize(
    ("ngrams", "common_lines"),
    [
        (HashedNgrams(1), 100_000),
        (HashedNgrams(2, 97), 20),
        (HashedNgrams(4, 70_000), 1),
    ],
)
def test_per_line_and_cross_line_ngrams_match_full_text_reference(
    spark, monkeypatch, ngrams, common_lines
):
    monkeypatch.setattr(resampling, "COMMON_LINES", common_lines)
    texts = dict(enumerate([*generate_texts_with_shared_lines(), *EDGE_CASE_TEXTS]))
    target = [*generate_texts_with_shared_lines()[:5] * 2, None, "", "w1 w2\nw3"]
    docs = make_documents_df(
        spark, list(texts.items()), clashing=("line", "score", "weight", "features")
    )
    actual = sample(docs, make_documents_df(spark, target, clashing=("line",)), ngrams)
    assert actual == resample_reference(texts, target, ngrams, 30, 3, 5)


def test_each_distinct_line_is_hashed_once(spark):
    line_counts = Counter(
        line for text in generate_texts_with_shared_lines() for line in text.split("\n")
    )
    features_df = resampling._featurize_distinct_lines(
        make_documents_df(spark, generate_texts_with_shared_lines()), HashedNgrams()
    )
    assert sorted(row.occurrences for row in features_df.collect()) == sorted(
        line_counts.values()
    )


def test_score_ties_resolve_to_smallest_doc_id(spark):
    weights_df = spark.range(100).selectExpr(
        "id AS doc_id", "id % 2 AS n_words", "1L AS n_features"
    )
    tied_df = weights_df.withColumn("weight", -resampling._gumbel_noise(0))
    sampled_rows = (
        resampling.sample_by_importance(tied_df, percent=9, min_words=1)
        .dropna()
        .collect()
    )
    assert sorted((row.rank, row.doc_id) for row in sampled_rows) == [
        (1, 1),
        (2, 3),
        (3, 5),
        (4, 7),
    ]


def test_duplicate_ids_null_ids_and_very_long_text(spark):
    long_text = "\n".join(" ".join(generate_words(n, 100)) for n in range(3000))
    docs = make_documents_df(
        spark, [(1, "a b c"), (1, "b c\nd"), (1, "b c\nd"), (None, "a"), (2, long_text)]
    )
    actual = sample(
        docs, make_documents_df(spark, ["c d"]), HashedNgrams(), percent=100
    )
    assert actual == resample_reference(
        {1: "b c\nd", 2: long_text}, ["c d"], HashedNgrams(), 100, 3, 5
    )


@pytest.mark.parametrize(
    ("texts", "target"), [([], ["a"]), (["a b c"], []), ([None, "\n"], [""])]
)
def test_empty_tables_and_texts(spark, texts, target):
    actual = sample(
        make_documents_df(spark, texts),
        make_documents_df(spark, target),
        HashedNgrams(),
    )
    assert actual == resample_reference(
        dict(enumerate(texts)), target, HashedNgrams(), 30, 3, 5
    )


def test_sampled_documents_keep_original_columns(spark):
    texts = dict(
        enumerate([*generate_texts_with_shared_lines()[:40], *EDGE_CASE_TEXTS])
    )
    target = generate_texts_with_shared_lines()[:3]
    rows = [*texts.items(), *texts.items(), (None, target[0])]
    docs = make_documents_df(spark, rows, clashing=("rank", "a.b"))
    weights_df = resampling.compute_importance_weights(
        docs, make_documents_df(spark, target), HashedNgrams(1)
    )
    sampled_df = resampling.filter_sampled_documents(
        docs, resampling.sample_by_importance(weights_df, percent=50)
    )
    ranked = resample_reference(texts, target, HashedNgrams(1), 50, 0, 0)
    assert sampled_df.columns == docs.columns
    assert sorted(sampled_df.collect()) == [
        (r[0], texts[r[0]], "extra", "extra") for r in ranked if r[4]
    ]
    assert resampling.filter_sampled_documents(
        docs, resampling.sample_by_importance(weights_df, percent=0)
    ).isEmpty()


def test_job_matches_reference(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    target = pd.read_parquet(f"{sample_dir}/benchmark.parquet")
    texts = dict(zip(docs.doc_id, docs.text))
    actual = sorted(
        map(tuple, queries.benchmark_like_sample(spark, sample_dir).collect())
    )
    assert actual == resample_reference(
        texts, target.text, HashedNgrams(1), 10, 20, 2024
    )
