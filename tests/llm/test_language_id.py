"""Tests for language identification, using synthetic languages built from a few syllables each."""

import math
import random
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from touchline.llm import language_id, queries
from touchline.llm.kneser_ney import ALPHABET_SIZE, NgramLookupKeys
from touchline.llm.language_id import (
    Calibration,
    LanguageIdentifier,
    fit_language_identifier,
)

SYLLABLES = {
    "north": "ka ki to ra mi na su ne",
    "south": "ka ki to la mé no su be",
    "east": "да ко ми ло пре ст ну",
}


def generate_text(syllables, seed, num_words):
    rng = random.Random(f"{syllables}{seed}")
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def samples(seeds):
    return [
        (generate_text(syllables, seed, 1 + seed * 7 % 60), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string").coalesce(2)


def get_char_ngrams(text, order):
    normalized = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    padded = "\x02" * (order - 1) + " ".join(normalized.split()) + " "
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def fit_reference_model(texts, order):
    """Fit an interpolated Kneser-Ney model and return its n-gram probability function."""
    counts = {
        order: Counter(
            ngram for text in texts for ngram in get_char_ngrams(text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        lower_order_prob = probability(ngram[1:])
        n1, n2 = (list(ngram_counts.values()).count(frequency) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        next_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not next_counts:
            return lower_order_prob
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(next_counts) * lower_order_prob
        ) / sum(next_counts)

    return probability


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(
        make_labelled_df(spark, samples(range(2000))), false_rejections=0.05
    )


@pytest.mark.parametrize("order", [2, 5])
def test_cross_entropies_match_reference(spark, order):
    rows = [
        *samples(range(6)),
        *samples([1]),
        (EDGE_CASE_TEXTS[5], "east"),
        (EDGE_CASE_TEXTS[6], "east"),
    ]
    models = fit_language_identifier(make_labelled_df(spark, rows), order).models
    texts = ["Kato rami, NE!", "Zzz да 𝒜 q", EDGE_CASE_TEXTS[5]]
    entropies, lengths = models.cross_entropies(texts)
    for column, language in enumerate(models.languages):
        probability = fit_reference_model(
            [text for text, lang in rows if lang == language], order
        )
        for row, text in enumerate(texts):
            surprisals = [
                -math.log2(probability(ngram)) for ngram in get_char_ngrams(text, order)
            ]
            assert lengths[row] == len(surprisals)
            assert entropies[row, column] == pytest.approx(np.mean(surprisals))


def test_pruned_model_is_size_limited_sorted_and_normalized(spark):
    models = fit_language_identifier(
        make_labelled_df(spark, samples(range(50))), 3, max_grams=180
    ).models
    ngrams = np.full((ALPHABET_SIZE - 1, 3), [ord("k"), ord("a"), 0], np.uint32)
    ngrams[:, -1] = np.arange(1, ALPHABET_SIZE)
    lookup_keys = NgramLookupKeys(ngrams)
    assert sum(np.count_nonzero(model.weights) for model in models.models) <= 180
    for model in models.models:
        assert (model.hashes[1:] > model.hashes[:-1]).all()
        assert model.probabilities(lookup_keys).sum() == pytest.approx(1, abs=1e-5)


def test_classifies_unseen_texts_with_calibrated_scores_and_rejection_rate(
    spark, identifier
):
    texts, labels = zip(*samples(range(5000, 5600)))
    predictions = (
        identifier.identify(make_documents_df(spark, texts))
        .toPandas()
        .sort_values("doc_id")
    )
    is_correct = predictions.lang_pred == list(labels)
    assert is_correct.mean() >= 0.99
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.02)
    assert predictions.score[~is_correct].mean() < 0.8
    assert 0.02 <= predictions.rejected.mean() <= 0.09


def test_calibration_uses_all_held_out_texts(spark):
    texts_df = spark.range(260_000, numPartitions=4).selectExpr(
        "translate(string(id), '0123456789', if(id % 3 = 0, 'kitoramneu', 'kitolamsbu')) AS text",
        "if(id % 3 = 0, 'north', 'south') AS lang",
    )
    labelled_df = texts_df.union(texts_df.where("text LIKE 'ik%'"))
    holdout_filter = "xxhash64(text) % 10 = 0"
    held_out = labelled_df.where(holdout_filter).distinct().toPandas()
    assert len(held_out) > 25_000
    models = fit_language_identifier(
        labelled_df.where(f"NOT {holdout_filter}"), order=2
    ).models
    entropies, lengths = models.cross_entropies(list(held_out.text))
    labels = held_out.lang.map(models.languages.index).to_numpy()
    label_indices = (np.arange(len(entropies)), labels)
    smoothing = 1 / (len(entropies) + 2)
    medians = np.array(
        [np.median(entropies[labels == language, language]) for language in (0, 1)]
    )
    excess = Calibration(medians).excess(entropies[label_indices], lengths, labels)

    def loss(temperature):
        log_probs = Calibration(medians, temperature=temperature).log_probabilities(
            entropies, lengths
        )
        return (
            -(1 - smoothing) * log_probs[label_indices].mean()
            - smoothing * log_probs.mean()
        )

    actual = fit_language_identifier(labelled_df, order=2).calibration
    assert actual.usual == pytest.approx(medians, abs=1e-9)
    assert actual.limit == pytest.approx(
        np.quantile(excess, 0.99, method="higher"), abs=1e-9
    )
    assert actual.temperature == min(np.geomspace(0.05, 50, 61), key=loss)


def test_rejects_unknown_language(spark, identifier):
    unknown_texts = [
        generate_text("ak it or al em on us", seed, 30) for seed in range(50)
    ]
    predictions = identifier.identify(make_documents_df(spark, unknown_texts)).collect()
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions)


def test_classifies_each_edge_case_row_on_its_full_text(spark, identifier):
    north, east = (SYLLABLES[name] for name in ("north", "east"))
    mostly_east = f"{generate_text(north, 0, 2000)} {generate_text(east, 0, 200_000)}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + ²?", "́"]),
        (None, "kato"),
        *[(99, mostly_east)] * 2,
    ]
    predictions = identifier.identify(
        make_documents_df(spark, rows, ("lang", "score", "rejected"))
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        assert 0 <= row.score <= 1
        assert (row[1:] == ("und", 0, None, True)) == (
            not any(map(str.isalpha, text or ""))
        )
    assert predictions[-1] == predictions[-2] and predictions[-1].lang_pred == "east"


def test_ties_resolve_to_first_language_and_training_ignores_nulls(spark):
    rows = [
        ("same text", "b"),
        ("same text", "a"),
        (None, "c"),
        ("other", None),
        ("1", "d"),
    ]
    fitted = fit_language_identifier(
        make_labelled_df(spark, rows).selectExpr("*", "0 AS gram")
    )
    assert fitted.models.languages == ("a", "b")
    assert fitted.identify(make_documents_df(spark, ["text"])).first()[1:3] == (
        "a",
        0.5,
    )


def test_keep_filters_by_language_and_min_score(spark, identifier):
    texts = [text for text, _ in samples(range(5000, 5040))]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text("ak it or al em on us", 0, 30),
        *texts[:9],
    ]
    docs = make_documents_df(spark, texts, ("score", "lang_pred"))
    accepted = [row for row in identifier.identify(docs).collect() if not row.rejected]
    min_score = sorted(row.score for row in accepted if row.lang_pred == "north")[3]
    expected_ids = [
        row.doc_id
        for row in accepted
        if row.lang_pred != "south" and row.score >= min_score
    ]
    actual = identifier.keep(docs, {"north", "east"}, min_score).collect()
    assert actual == [
        (doc_id, texts[doc_id], "extra", "extra") for doc_id in expected_ids
    ]
    with pytest.raises(ValueError, match="west"):
        identifier.keep(docs, ["north", "west"])


def test_save_and_load_preserves_predictions(spark, identifier, tmp_path):
    docs = make_documents_df(
        spark, [*(text for text, _ in samples(range(5000, 5040))), *EDGE_CASE_TEXTS]
    )
    identifier.save(spark, str(tmp_path / "model"))
    loaded = LanguageIdentifier.load(spark, str(tmp_path / "model"))
    assert loaded.identify(docs).collect() == identifier.identify(docs).collect()


def test_empty_tables(spark, identifier, tmp_path):
    assert identifier.identify(make_documents_df(spark, [])).collect() == []
    assert identifier.keep(make_documents_df(spark, []), ["east"]).collect() == []
    empty_model = fit_language_identifier(make_labelled_df(spark, []))
    empty_model.save(spark, str(tmp_path / "model"))
    for model in (empty_model, LanguageIdentifier.load(spark, str(tmp_path / "model"))):
        assert model.identify(make_documents_df(spark, ["text"])).first()[1:] == (
            "und",
            0,
            None,
            True,
        )


def test_fit_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="languages"):
        fit_language_identifier(make_labelled_df(spark, samples([1])))


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.doc_id]
    )
    docs.assign(lang=docs.lang.mask(held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    predictions, masked_predictions = (
        queries.document_languages(spark, data_dir).orderBy("doc_id").toPandas()
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert (
        predictions.equals(masked_predictions)
        and (predictions.held_out == held_out).all()
    )
    assert (predictions.lang_pred == docs.lang.to_numpy())[held_out].mean() >= 0.95
