"""Spark-free tests of the operators' array data structures against brute-force results."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    get_ngrams,
    split_words,
)
from touchline.llm import dac, network, ragged, tokens
from touchline.llm.bits import RankBitVector
from touchline.llm.fm_index import FMIndex, RangeMinimumTree
from touchline.llm.multiprobe import LshTables, perturbations
from touchline.llm.packing import OpenBins
from touchline.llm.parity import ShingleSets
from touchline.llm.words import TokenizedTexts

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)
edge_case_texts = st.lists(
    st.text("ab's 1.\n\t\r é▁ ", max_size=25), min_size=1, max_size=5
)


@hypothesis_settings
@given(edge_case_texts)
def test_words_are_split_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts]).slice(1))
    phrases = tokenized.phrases(tokenized.offsets[:-1], tokenized.counts).to_pylist()
    assert [text.decode() for text in phrases] == [
        " ".join(split_words(text)) for text in texts
    ]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]


@hypothesis_settings
@given(edge_case_texts)
def test_word_fingerprint_is_independent_of_following_text(texts):
    words = [word for text in texts for word in split_words(text)]
    expected = [
        TokenizedTexts(pa.array([word])).fingerprints().item() for word in words
    ]
    assert TokenizedTexts(pa.array(texts)).fingerprints().tolist() == expected
    assert len(set(expected)) >= len(
        {word for word in words if len(word.encode()) <= 16}
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 100_000)
    path = tokens.get_tokenizer_path(name)
    rng = random.Random(1)
    encoder = tokens.Encoder(path)
    reference = Tokenizer.from_file(path)
    alphabet = "ab's  \n\t\r1.é́ \x85 　\x1cΣİ"
    for _ in range(5):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *("".join(rng.choices(alphabet, k=40)) for _ in range(200)),
        ]
        encoded = ragged.to_lists(*encoder.encode(pa.array(texts), 7)).to_pylist()
        assert encoded == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]


@hypothesis_settings
@given(st.lists(st.booleans(), max_size=200))
def test_rank_counts_preceding_set_bits(bits):
    ranks = RankBitVector.of(np.array(bits, bool)).rank(np.arange(len(bits) + 1))
    assert ranks.tolist() == [sum(bits[:end]) for end in range(len(bits) + 1)]


@hypothesis_settings
@given(st.lists(st.integers(0, 7) | st.integers(0, 2**32 - 1), max_size=300))
def test_dac_round_trips_via_decode_and_random_access(values):
    levels = dac.encode(np.array(values, np.uint32))
    assert dac.decode(levels).tolist() == values
    assert dac.access(levels, np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_dac_compresses_mostly_small_values():
    values = np.minimum(np.random.default_rng(0).zipf(1.4, 50_000), 60_000).astype(
        np.uint32
    )
    levels = dac.encode(values)
    size_bytes = sum(
        part.nbytes
        for level in levels
        for part in (level.chunks, *(level.continues or ()))
    )
    assert len(levels) > 1 and size_bytes < 1.1 * len(values)


@hypothesis_settings
@given(st.lists(st.integers(1, 16), max_size=80))
def test_bin_packing_uses_best_fit(lengths):
    bins, free_space = OpenBins(16), {}
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space.values() if space >= length), default=16
        )
        bin_id, offset = bins.place(length)
        assert free_space.get(bin_id, 16) == best_fit_space == 16 - offset
        free_space[bin_id] = best_fit_space - length


@hypothesis_settings
@given(st.lists(st.integers(0, 50), min_size=1, max_size=40))
def test_range_minimum_queries(values):
    lows, highs = np.triu_indices(len(values) + 1, 1)
    actual = RangeMinimumTree(np.array(values)).least(lows, highs)
    assert actual.tolist() == [min(values[low:high]) for low, high in zip(lows, highs)]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.lists(st.integers(0, 2), max_size=20)),
        min_size=1,
    ),
    st.integers(1, 5),
)
def test_backward_search_covers_ngrams_seen_in_earlier_passages(passages, min_length):
    order_keys = np.array([order_key for order_key, _ in passages])
    symbols, offsets = ragged.from_lists(
        pa.array([p for _, p in passages], pa.list_(pa.int32()))
    )
    index = FMIndex(symbols, offsets, order_keys)
    _, starts, ends = index.earlier_matches(
        symbols, offsets[:-1], offsets[1:], order_keys, min_length
    )
    expected = set()
    for (order_key, passage), offset in zip(passages, offsets):
        earlier_ngrams = {
            ngram
            for other_key, other_passage in passages
            if other_key < order_key
            for ngram in get_ngrams(other_passage, min_length)
        }
        for start, ngram in enumerate(get_ngrams(passage, min_length), offset):
            expected.update(
                range(start, start + min_length) if ngram in earlier_ngrams else ()
            )
    assert set(ragged.concat_ranges(starts, ends - starts)) == expected


@pytest.mark.parametrize("length", [4, 30, 45, 400, 3000])
def test_sketches_never_overestimate_symmetric_difference(length):
    base_words = generate_words(length, length)
    texts = [
        replace_random_words(base_words, n * length // 400, n)
        + generate_words(n, n * length // 100)
        for n in range(25)
    ]
    shingle_sets = ShingleSets.of(pa.array(map(" ".join, texts)), 4)
    sketches, (base_bands, *variant_bands) = (
        shingle_sets.folded(),
        shingle_sets.banded_segments(Fraction(17, 20)).to_pylist(),
    )
    for index, bands in enumerate(variant_bands, 1):
        a = set(shingle_sets.members(0))
        b = set(shingle_sets.members(index))
        assert np.bitwise_count(sketches[0] ^ sketches[index]).sum() <= len(a ^ b)
        band_matches = [
            len(set(left["keys"]) - set(right["keys"]))
            <= min(left["tolerance"], right["tolerance"])
            for left in base_bands
            for right in bands
            if left["band"] == right["band"]
        ]
        assert any(band_matches) or 20 * len(a & b) < 17 * len(a | b)


def test_probes_are_distinct_with_decreasing_hit_rate():
    assert len(perturbations(3)) == 3**3
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(2000, 16))
    neighbors = queries + 0.6 * rng.normal(size=queries.shape)
    neighbors /= np.linalg.norm(neighbors, axis=1, keepdims=True)
    lsh = LshTables.fit(queries, neighbors, 1.0, tables=4, recall=0.95)
    probe_keys = lsh.probe_keys(queries)
    assert all(len(set(keys)) == lsh.probes > 8 for keys in probe_keys.tolist())
    hit_rates = (
        (probe_keys[:, :, None] == lsh.row_keys(neighbors)[:, None, :])
        .any(axis=2)
        .mean(axis=0)
    )
    quarter_means = [part.mean() for part in np.array_split(hit_rates, 4)]
    assert quarter_means == sorted(quarter_means, reverse=True)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    model = network.fit(points[:1000], labels[:1000])
    assert np.mean((model.probabilities(points[1000:]) >= 0.5) == labels[1000:]) > 0.95
