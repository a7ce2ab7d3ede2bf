"""Tests for the quality rules against reference counts, and the classifier on unseen documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    good_text,
    get_executed_plan,
    generate_words,
    get_ngrams,
    split_words,
)
from touchline.llm import random_indexing
from touchline.llm.quality_model import fit_quality_model
from touchline.llm.quality_rules import (
    QualityRule,
    evaluate_quality_rules,
    filter_by_quality,
)
from touchline.llm.random_indexing import (
    NUM_BUCKETS,
    DIMENSIONS,
    compute_context_vectors,
    pool_word_vectors,
)
from touchline.llm.words import TokenizedTexts


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(get_ngrams(words, 3))
    starts = [
        start
        for start, trigram in enumerate(get_ngrams(words, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(3)})
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a\n\n \na\na \n#*$%&|<>\na\n \n"]
    texts.append(" ".join(generate_words(0, 200_000, vocabulary=90)))
    texts += [
        " ".join(generate_words(n, 40 + n, vocabulary=2 + n % 9)) for n in range(40)
    ]
    result_df = evaluate_quality_rules(
        make_documents_df(spark, texts, clashing=["verdict", "n_words", "kept"])
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    rows = sorted(result_df.collect())
    assert [tuple(row[column] for column in columns) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert not re.search("Python|Arrow|Exchange|Generate", get_executed_plan(result_df))


def test_each_rule_rejects_text_that_violates_it(spark):
    lines = [good_text(n, 8) for n in range(10)]
    cases = {
        good_text(0): [],
        good_text(0, 24): ["word_count"],
        f"{good_text(0)} {good_text(0)}": ["repeat_word_ratio"],
        good_text(0).replace("ing", "ing" * 9): ["mean_word_length"],
        good_text(0).replace("ing", "#"): ["symbol_ratio"],
        " ".join(generate_words(0, 80)): ["stop_word_ratio"],
        good_text(0) + "\nmenu" * 5: ["dup_line_ratio"],
        "\n".join(f" - {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}... " for line in lines): ["ellipsis_line_ratio"],
    }
    docs = make_documents_df(spark, cases, clashing=["kept"])
    assert [
        row.failed_rules for row in sorted(evaluate_quality_rules(docs).collect())
    ] == list(cases.values())
    assert filter_by_quality(docs).collect() == [(0, good_text(0), "extra")]


def test_rules_handle_duplicate_rows_and_empty_input(spark):
    docs = make_documents_df(
        spark, [(1, good_text(1)), (1, good_text(1)), (None, good_text(2))]
    )
    assert filter_by_quality(docs, rules=[]).count() == 3
    assert evaluate_quality_rules(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no such measure"):
        evaluate_quality_rules(docs, [QualityRule("beauty", least=1)])


def test_classifier_detects_unseen_low_quality_texts(spark):
    # Synthetic corruptions: uppercase with exclamation marks, symbols, and repeated words.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(word for word in text.split()[:8] for _ in range(20)),
    ]
    texts = [
        good_text(n) if n % 2 else corruptions[n % 3](good_text(n)) for n in range(400)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 400),
        (1, texts[1]),
        (None, texts[3]),
        (500, good_text(0, 50_000)),
    ]
    docs = make_documents_df(
        spark, [*enumerate(texts), *edge_cases], clashing=["label", "quality", "score"]
    )
    labels = [(n, n % 2) for n in range(200)] + [
        (1, 1),
        (None, 0),
        (201, None),
        (400, 1),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = fit_quality_model(docs, labels, max_training_rows=150)
    scores = dict(docs.select("doc_id", model.score(col("text"))).collect())
    assert np.mean([(scores[n] >= 0.5) == n % 2 for n in range(200, 400)]) >= 0.97
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[400] == scores[401] == scores[402] == 0
    assert scores[None] == pytest.approx(scores[3])
    filtered_df = model.keep_good(docs)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.filter("doc_id = 1").count() == 2
    )


def test_context_vectors_are_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [good_text(n) for n in range(30)])
    assert np.array_equal(
        compute_context_vectors(docs.coalesce(1)),
        compute_context_vectors(docs.repartition(3)),
    )


def test_score_is_one_half_without_training_data(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality_model(make_documents_df(spark, []), labels)
    assert (
        make_documents_df(spark, ["some words"])
        .select(model.score(col("text")))
        .first()[0]
        == 0.5
    )


def test_context_vectors_and_pooling_match_reference(spark):
    def build_index_entry(word):
        buckets, positions, signs = random_indexing._build_index_vectors(
            TokenizedTexts(pa.array([word]))
        )
        return buckets[0], np.bincount(positions[:, 0], signs[:, 0], DIMENSIONS)

    def normalize(vector):
        return vector / max(np.linalg.norm(vector), 1e-9)

    texts = [
        *map(good_text, range(5)),
        *EDGE_CASE_TEXTS[1:],
        " ".join(generate_words(0, 40_000, vocabulary=50)),
    ]
    word_index = {
        word: build_index_entry(word) for word in set(split_words(" ".join(texts)))
    }
    context_sums = np.zeros((NUM_BUCKETS, DIMENSIONS))
    for text in texts:
        for left, right in get_ngrams(split_words(text), 2):
            context_sums[word_index[left][0]] += word_index[right][1]
            context_sums[word_index[right][0]] += word_index[left][1]
    contexts = compute_context_vectors(make_documents_df(spark, texts))
    assert np.allclose(contexts, list(map(normalize, context_sums)), atol=1e-6)

    word_vectors = {
        word: normalize(contexts[bucket] + index_vector / 2)
        for word, (bucket, index_vector) in word_index.items()
    }
    for text, features in zip(
        texts, pool_word_vectors(TokenizedTexts(pa.array(texts)), contexts)
    ):
        vectors = np.reshape(
            [word_vectors[word] for word in split_words(text)], (-1, DIMENSIONS)
        )
        count = max(len(vectors), 1)
        mean = vectors.sum(axis=0) / count
        adjacent_similarity = (vectors[1:] * vectors[:-1]).sum() / count
        expected = [
            *mean,
            np.linalg.norm(mean),
            adjacent_similarity,
            np.log1p(len(vectors)),
        ]
        assert np.allclose(features, expected, atol=1e-4)
