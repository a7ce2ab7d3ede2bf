"""Tests for substring deduplication against a brute-force set of all earlier windows."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    get_deduplicated_words,
    generate_words,
    split_words,
)
from touchline.llm import anchors, frames, substrings
from touchline.llm.substrings import remove_duplicate_spans, deduplicate_substrings


def generate_corpus():
    passage = generate_words("passage", 60)
    long_doc = generate_words("long", 40_000)
    word_lists = [
        generate_words(n, 20) + passage[n % 7 : 60 - n % 5] + generate_words(-n, n % 30)
        for n in range(1, 120)
    ]
    word_lists += [
        long_doc,
        replace_random_words(long_doc, 500, 1),
        passage[:12],
        passage[:13],
        generate_words("own", 30) * 3,
    ]
    word_lists += [generate_words(n, 300, vocabulary=2) for n in range(20)]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return {(index * 37) % 211 - 50: text for index, text in enumerate(texts)}


@pytest.mark.parametrize("per_shard", [32_768, 40], ids=["one shard", "crowded shards"])
def test_removes_exactly_the_duplicate_windows(spark, per_shard):
    texts = generate_corpus()
    docs_df = make_documents_df(
        spark, texts.items(), clashing=["starts", "row", "n_words", "a.b"]
    )
    rows = remove_duplicate_spans(docs_df, 13, per_shard).collect()
    expected = get_deduplicated_words(texts, 13)
    assert {row.doc_id: split_words(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed == sum(span.end - span.start for span in row.spans)
        assert row.n_removed or row.text == (texts[row.doc_id] or "")


def test_result_is_unchanged_with_multiple_lanes_and_broadcast_disabled(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(anchors, "LOTS_PER_LANE", 4)
    monkeypatch.setattr(anchors, "_MIN_BUCKETS", 16)
    texts = generate_corpus()
    rows = remove_duplicate_spans(
        make_documents_df(spark, texts.items()).repartition(16), 13, 100
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == get_deduplicated_words(texts, 13)


@pytest.mark.parametrize("shards", [200, 800])
def test_salting_bounds_partition_size_for_skewed_passages(spark, shards):
    per_shard, is_unique = 10, f"id < {10 * shards}"
    passages_df = spark.range(15 * shards).selectExpr(
        f"if({is_unique}, id % {shards}, 0) AS shard",
        "id AS doc_id",
        "0L AS position",
        f"binary(if({is_unique}, string(id), 'footer')) AS passage",
    )
    with frames.Workspace(spark) as workspace:
        salted_df = substrings._salt_skewed_shards(passages_df, per_shard, workspace)
        partition_sizes = Counter(salted_df.select(spark_partition_id()).collect())
    assert (
        max(partition_sizes.values()) <= 1.5 * substrings._SHARDS_PER_TASK * per_shard
    )


def test_deduplication_preserves_columns_and_whitespace(spark):
    texts = [(1, "a b c"), (1, "a b c"), (2, "x\n\na  b\tc y\n")]
    texts += [(3, "a b c"), (None, "z"), (4, None)]
    deduplicated_df = deduplicate_substrings(
        make_documents_df(spark, texts, clashing=["n_removed"]), window=3
    )
    assert deduplicated_df.columns == ["doc_id", "text", "n_removed"]
    expected = [(1, "a b c"), (2, "x\n\ny\n"), (4, "")]
    assert sorted(deduplicated_df.collect()) == [(*row, "extra") for row in expected]


def test_fingerprint_collisions_are_not_treated_as_duplicates(spark):
    text, colliding_text = (f"beginning{middle}endingending " * 20 for middle in "xy")
    deduplicated_df = remove_duplicate_spans(
        make_documents_df(spark, [text, colliding_text, colliding_text])
    )
    assert sorted(deduplicated_df.select("doc_id", "n_removed").collect()) == [
        (0, 0),
        (1, 0),
        (2, 20),
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []
