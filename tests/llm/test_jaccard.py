"""Tests for near-duplicate grouping against a brute-force, all-pairs reference."""

from collections import Counter

import pytest
from pyspark.sql.functions import count_if

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    find_duplicate_groups,
    find_similar_pairs,
    generate_words,
    build_shingle_sets,
)
from touchline.llm import frames, jaccard
from touchline.llm.components import connected_components
from touchline.llm.frames import Workspace
from touchline.llm.jaccard import deduplicate_by_jaccard, find_near_duplicate_groups
from touchline.llm.link_counts import count_links


def generate_corpus():
    base = generate_words(1, 200)
    omitted_base = generate_words(2, 150)
    window_source = generate_words(3, 400)
    long_doc = generate_words(4, 20_000)
    word_lists = [base, *(replace_random_words(base, n % 7, n) for n in range(70))]
    word_lists += [replace_random_words(omitted_base, 1 + n % 3, n) for n in range(70)]
    word_lists += [window_source[start : start + 100] for start in range(0, 300, 7)]
    word_lists += [
        generate_words(5, 103),
        generate_words(5, 88),
        generate_words(6, 103),
        generate_words(6, 87),
    ]
    word_lists += [
        long_doc,
        replace_random_words(long_doc, 200, 0),
        ["Ab", "É"],
        ["aB", "É"],
        ["ab", "é"],
    ]
    word_lists += [generate_words(n, 12 + n, vocabulary=2) for n in range(40)]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return {(i * 101) % 307 - 100: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    ("shingle", "percent", "block"), [(4, 85, 2**20), (5, 80, 4000)]
)
def test_groups_match_brute_force(spark, shingle, percent, block):
    texts = generate_corpus()
    docs = make_documents_df(
        spark, texts.items(), clashing=["n_shingles", "component_id", "count"]
    )
    rows = find_near_duplicate_groups(docs, shingle, percent / 100, block).collect()
    assert len(rows) == len(texts)
    assert {row[0]: tuple(row[1:]) for row in rows} == find_duplicate_groups(
        texts, shingle, percent
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, settings, monkeypatch):
    def spy_in_tiles(*args, original_in_tiles=jaccard._in_tiles):
        tiled_df = original_in_tiles(*args)
        pair_count = count_if(tiled_df.block == tiled_df.low) * count_if(
            tiled_df.block == tiled_df.high
        )
        tile_counts_df = tiled_df.groupBy("circle", "low", "high").agg(pair_count)
        comparison_counts.extend(row[-1] for row in tile_counts_df.collect())
        return tiled_df

    comparison_counts = []
    template = generate_words("template", 400)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(jaccard, "_in_tiles", spy_in_tiles)
    pages = [template + generate_words(i, 52, vocabulary=10**6) for i in range(400)]
    pages += [replace_random_words(page, 1, i) for i, page in enumerate(pages[:10])]
    texts = dict(enumerate(map(" ".join, pages)))
    rows = find_near_duplicate_groups(make_documents_df(spark, texts.items())).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == find_duplicate_groups(
        texts, 5, 80
    )
    assert 0 < sum(comparison_counts) <= 20 * len(pages)


def test_groups_of_many_edited_copies_match_brute_force(spark):
    base = generate_words("base", 150)
    texts = {i: " ".join(replace_random_words(base, 2 + i % 3, i)) for i in range(700)}
    rows = find_near_duplicate_groups(make_documents_df(spark, texts.items())).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == find_duplicate_groups(
        texts, 5, 80
    )


def test_link_counts_match_brute_force(spark):
    texts = generate_corpus()
    rows = [*texts.items(), *list(texts.items())[:3], (None, "one")]
    docs = make_documents_df(spark, rows, clashing=["n_links", "digest", "copies"])
    degrees = Counter(
        node
        for edge in find_similar_pairs(build_shingle_sets(texts, 5), 80)
        for node in edge
    )
    expected = [
        (doc_id, *group, degrees[doc_id])
        for doc_id, group in find_duplicate_groups(texts, 5, 80).items()
    ]
    assert sorted(count_links(docs, block_shingles=4000).collect()) == sorted(expected)


def test_empty_input_returns_no_links(spark):
    assert count_links(make_documents_df(spark, [])).collect() == []


def test_deduplication_keeps_one_document_per_group(spark):
    texts = [(5, "a b"), (5, "a b"), (7, "A B"), (None, "a b")]
    texts += [(8, None), (9, None), (6, "c"), (6, "d")]
    deduped_df = deduplicate_by_jaccard(
        make_documents_df(spark, texts, clashing=["component_id"])
    )
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (5, "a b"),
        (6, "d"),
        (8, None),
        (9, None),
    ]
    assert deduped_df.columns == ["doc_id", "text", "component_id"]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = [(i * 17) % 41 for i in range(41)]
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 200)), (7, 7)]
    with Workspace(spark) as workspace:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), workspace
        )
        expected = [(node, 0) for node in range(1, 41)]
        expected += [(node, 100) for node in (*range(101, 200), 999)]
        assert sorted(components_df.collect()) == expected
