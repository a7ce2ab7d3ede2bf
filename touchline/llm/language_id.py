"""Language identification using character n-gram models.

Each language has a Kneser-Ney model trained on all its labelled texts. The prediction is the
language with the lowest per-character cross-entropy. A text is rejected if even that value is too
high for the language, as with gibberish or a language missing from the training data.

Both the rejection threshold and the probabilities are calibrated on a 10% holdout: trial models are
trained on the remaining texts and then evaluated on every holdout text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    floor,
    get,
    lit,
    make_valid_utf8,
    pmod,
    stack,
    when,
    xxhash64,
)

from touchline.llm import kneser_ney, ragged
from touchline.llm.characters import CharacterNgrams, code_points_to_strings
from touchline.llm.frames import Workspace
from touchline.llm.kneser_ney import CharacterModel, NgramLookupKeys
from touchline.llm.tasks import (
    Batches,
    map_partitions,
    map_texts,
    configure_workers,
    slice_batches,
)
from touchline.operators.ordered import (
    FREQUENCY_COL,
    count_frequencies,
    with_running_totals,
)

UNDETERMINED = "und"

# Training fails above this many distinct labels, since they cannot plausibly be languages.
MAX_LANGUAGES = 2000

_CALIBRATION_FOLDS = 10
_TEMPERATURES = np.geomspace(0.05, 50, 61)

# Cross-entropies are ranked within bins, this many per bit, so no single task sorts them all.
_BINS_PER_BIT = 1024

# Below roughly this many characters, sampling noise affects cross-entropy more than topic does.
_STABLE_TEXT_LENGTH = 200

# A saved identifier has one row per language, with the model arrays serialized as these dtypes.
_ARRAY_DTYPES = {"hashes": "<u8", "weights": "<f8", "backoffs": "<f8"}
_MODEL_SCHEMA = """lang string, gram_length int, usual double, excess_limit double, temperature double,
    hashes binary, weights binary, backoffs binary"""


@dataclass(frozen=True)
class LanguageModels:
    """One character model per language, with ``languages`` in alphabetical order."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    order: int

    def cross_entropies(
        self, texts: Sequence[str | None]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and each text's character count."""
        ngrams = CharacterNgrams(texts, self.order)
        lookups = NgramLookupKeys(ngrams.distinct)
        bits = np.empty((len(texts), len(self.models)))
        for lang_idx, model in enumerate(self.models):
            bits[:, lang_idx] = ngrams.means(-np.log2(model.probabilities(lookups)))
        return bits, ngrams.counts


@dataclass(frozen=True)
class Calibration:
    """Per-language baseline cross-entropy (``usual``), ``limit`` on excess, and ``temperature``."""

    usual: np.ndarray
    limit: float = math.inf
    temperature: float = 1.0

    @classmethod
    def fitted(
        cls, results: DataFrame, n_languages: int, false_rejections: float
    ) -> Calibration:
        """Fit the calibration to all holdout ``results``. If there are none, nothing is rejected.

        Each row has a text's ``length``, its ``bits`` per language, and the index of its true
        language as ``truth``. Only one row per language and one per temperature are collected.
        """
        true_entropies = results.select("truth", get("bits", "truth").alias("value"))
        medians = _compute_quantile_bounds(true_entropies, ["truth"], 0.5).collect()
        if not medians:
            return cls(np.zeros(n_languages))
        baselines = np.full(n_languages, max(row.highest for row in medians))
        for row in medians:
            baselines[row.truth] = (row.below + row.above) / 2

        # As in Platt scaling, label smoothing prevents overconfidence on an error-free holdout.
        smoothing = 1 / (sum(row.texts for row in medians) + 2)

        def compute_excess(
            bits: np.ndarray, lengths: np.ndarray, labels: np.ndarray
        ) -> dict:
            return {
                "value": cls(baselines).excess(
                    bits[np.arange(len(bits)), labels], lengths, labels
                )
            }

        def compute_losses(
            bits: np.ndarray, lengths: np.ndarray, labels: np.ndarray
        ) -> dict:
            def log_loss(temperature: float) -> float:
                log_probs = cls(baselines, temperature=temperature).log_probabilities(
                    bits, lengths
                )
                true_log_probs = log_probs[np.arange(len(bits)), labels]
                return -(
                    (1 - smoothing) * true_log_probs
                    + smoothing * log_probs.mean(axis=1)
                ).sum()

            return {
                "temperature": _TEMPERATURES,
                "loss": list(map(log_loss, _TEMPERATURES)),
            }

        excess = _map_results(results, compute_excess, "value double")
        limit = _compute_quantile_bounds(excess, [], 1 - false_rejections).first().above
        batch_losses = _map_results(
            results, compute_losses, "temperature double, loss double"
        )
        totals = (
            batch_losses.groupBy("temperature")
            .agg(F.sum("loss").alias("loss"))
            .collect()
        )
        _, temperature = min((row.loss, row.temperature) for row in totals)
        return cls(baselines, limit, temperature)

    def excess(
        self, bits: np.ndarray, lengths: np.ndarray, lang_idx: np.ndarray
    ) -> np.ndarray:
        """Return the cross-entropy above the language baseline, scaled down for short texts."""
        return (bits - self.usual[lang_idx]) * np.sqrt(
            lengths / (lengths + _STABLE_TEXT_LENGTH)
        )

    def log_probabilities(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each language's log probability. Margins carry more weight for longer texts."""
        margins = (bits - bits.min(axis=1, keepdims=True)) * np.sqrt(lengths)[:, None]
        logits = -margins / self.temperature
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier made up of fitted models and their calibration."""

    models: LanguageModels
    calibration: Calibration

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` per row.

        The score is the probability of ``lang_pred`` among the trained languages; ties are broken
        alphabetically. A ``rejected`` text is probably in none of them. Texts are never truncated.
        A text that is null or has no letters is labelled 'und' and rejected with score 0, as is
        every text if no models were trained. Rows are scored independently, including duplicates
        and rows with a null ID. Other columns are ignored. Empty input returns no rows.
        """
        identifier_bc = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"]} | identifier_bc.value.verdicts(
                batch["text"].to_pylist()
            )

        texts = docs.select(
            col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
        )
        prediction_schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return map_texts(texts, predict_batch, f"doc_id long, {prediction_schema}")

    def keep(
        self, docs: DataFrame, languages: Collection[str], min_score: float = 0
    ) -> DataFrame:
        """Filter to non-rejected rows in one of ``languages``, preserving all input columns.

        Rows are scored as in :meth:`identify`, without a shuffle. ``min_score`` is inclusive.
        Raises ``ValueError`` if a requested language has no trained model.
        """
        if unknown := sorted(set(languages) - set(self.models.languages)):
            raise ValueError(f"no model was learned for {', '.join(unknown)}")
        configure_workers(docs.sparkSession)
        identifier_bc = docs.sparkSession.sparkContext.broadcast(self)
        target_langs = pa.array(list(languages), pa.string())

        @arrow_udf("boolean")
        def is_target_language(texts: pa.Array) -> pa.Array:
            masks = [pa.array([], pa.bool_())]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                preds = identifier_bc.value.verdicts(batch["text"].to_pylist())
                accepted = pc.and_not(
                    pc.greater_equal(preds["score"], min_score), preds["rejected"]
                )
                masks.append(
                    pc.and_(accepted, pc.is_in(preds["lang_pred"], target_langs))
                )
            return pa.concat_arrays(masks)

        return docs.filter(is_target_language(make_valid_utf8("text")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the identifier to a new Parquet directory, to score later crawls consistently."""
        models = self.models
        calibration = self.calibration
        rows = [
            (
                language,
                models.order,
                float(baseline),
                calibration.limit,
                calibration.temperature,
            )
            + tuple(
                getattr(model, name).astype(dtype).tobytes()
                for name, dtype in _ARRAY_DTYPES.items()
            )
            for language, model, baseline in zip(
                models.languages, models.models, calibration.usual
            )
        ]
        spark.createDataFrame(rows, _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load an identifier written by :meth:`save`. Its size is bounded by ``max_grams``."""
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        if not rows:
            return cls(LanguageModels((), (), order=2), Calibration(np.zeros(0)))
        models = tuple(
            CharacterModel(
                *(
                    np.frombuffer(row[name], dtype)
                    for name, dtype in _ARRAY_DTYPES.items()
                )
            )
            for row in rows
        )
        baselines = np.array([row.usual for row in rows])
        first_row = rows[0]
        return cls(
            LanguageModels(
                tuple(row.lang for row in rows), models, first_row.gram_length
            ),
            Calibration(baselines, first_row.excess_limit, first_row.temperature),
        )

    def verdicts(self, texts: Sequence[str | None]) -> dict[str, pa.Array]:
        """Compute the prediction columns of :meth:`identify` for a batch of texts."""
        labels = (*self.models.languages, UNDETERMINED)
        bits, lengths = self.models.cross_entropies(texts)
        scorable = (lengths > 0) & bool(self.models.languages)
        pred_idx = np.full(len(texts), len(labels) - 1)
        rejected = ~scorable
        score, min_bits = np.zeros((2, len(texts)))
        if scorable.any():
            bits = bits[scorable]
            lengths = lengths[scorable]
            calibration = self.calibration
            pred_idx[scorable], min_bits[scorable] = bits.argmin(axis=1), bits.min(
                axis=1
            )
            score[scorable] = np.exp(
                calibration.log_probabilities(bits, lengths).max(axis=1)
            )
            rejected[scorable] = (
                calibration.excess(min_bits[scorable], lengths, pred_idx[scorable])
                > calibration.limit
            )
        return {
            "lang_pred": pa.array(labels).take(pred_idx),
            "score": pa.array(score),
            "cross_entropy": pa.array(min_bits, mask=~scorable),
            "rejected": pa.array(rejected),
        }


def fit_language_identifier(
    labelled_docs: DataFrame,
    order: int = 4,
    false_rejections: float = 0.01,
    max_grams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train an identifier on all rows with non-null ``text`` and ``lang``, including duplicates.

    ``false_rejections`` is the target rejection rate for texts in a trained language. Model size is
    bounded regardless of corpus size: at most ``max_grams`` n-grams are kept in total, the most
    frequent for each language and length.
    """
    if order < 2:
        raise ValueError("a model needs at least one character of context")
    if not 0 <= false_rejections <= 1:
        raise ValueError("the share of false rejections must lie between 0 and 1")
    rows = labelled_docs.dropna(subset=["text", "lang"]).select(
        col("lang").cast("string"),
        make_valid_utf8("text").alias("text"),
        # Split by text hash so that duplicates of a holdout text cannot leak into the trial models.
        (pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0).alias("set_aside"),
    )
    final_models, trial_models = _fit_models(rows, order, max_grams)
    holdout = rows.filter(
        col("set_aside") & col("lang").isin(list(trial_models.languages))
    )
    with Workspace(rows.sparkSession) as workspace:
        results = workspace.save(_score_holdout(holdout, trial_models))
        calibration = Calibration.fitted(
            results, len(trial_models.languages), false_rejections
        )
    baseline_by_lang = dict(zip(trial_models.languages, calibration.usual, strict=True))
    baselines = [
        baseline_by_lang.get(lang, calibration.usual.max(initial=0))
        for lang in final_models.languages
    ]
    return LanguageIdentifier(
        final_models,
        Calibration(np.array(baselines), calibration.limit, calibration.temperature),
    )


def _fit_models(rows: DataFrame, order: int, max_grams: int) -> list[LanguageModels]:
    """Fit the final models (all rows) and trial models (holdout excluded) in one counting pass."""
    keys = ["trial", "lang"]
    with Workspace(rows.sparkSession) as workspace:
        raw_counts = workspace.save(_count_ngrams(rows, order))
        lang_rows = (
            raw_counts.groupBy("lang")
            .agg(F.sum("in_trial") > 0)
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        unpivoted = stack(lit(2), lit(False), "in_all", lit(True), "in_trial")
        counts = raw_counts.select(
            "lang", "gram", unpivoted.alias("trial", "count")
        ).filter("count > 0")
        ngrams = workspace.save(
            kneser_ney.with_continuation_counts(counts, keys, order)
        )
        max_per_length = max_grams // (order * max(len(lang_rows), 1))
        weights = kneser_ney.compute_smoothed_weights(
            ngrams, keys, max_per_length
        ).toArrow()

    def build_model(is_trial: bool, language: str) -> CharacterModel:
        subset = weights.filter(
            (pc.field("trial") == is_trial) & (pc.field("lang") == language)
        )
        return CharacterModel.of(
            subset["gram"].to_pylist(), subset["weight"].to_numpy(), order
        )

    def build_language_models(is_trial: bool) -> LanguageModels:
        languages = sorted(
            language for language, in_trial in lang_rows if in_trial or not is_trial
        )
        return LanguageModels(
            tuple(languages),
            tuple(build_model(is_trial, lang) for lang in languages),
            order,
        )

    # Sort so that backoffs are summed in a deterministic order.
    weights = weights.sort_by("gram")
    return [build_language_models(False), build_language_models(True)]


def _count_ngrams(rows: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language in all texts (``in_all``) and non-holdout texts (``in_trial``)."""

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            groups = pa.table(batch).group_by(["lang", "set_aside"], use_threads=False)
            for group in groups.aggregate([("text", "list")]).to_pylist():
                ngrams = CharacterNgrams(group["text_list"], order)
                counts = np.bincount(ngrams.codes)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(group["lang"], len(counts)),
                        "gram": code_points_to_strings(ngrams.distinct),
                        "in_all": counts,
                        "in_trial": counts * (not group["set_aside"]),
                    }
                )

    partial_counts = map_partitions(
        rows, count_partition, "lang string, gram string, in_all long, in_trial long"
    )
    sums = (F.sum(name).alias(name) for name in ("in_all", "in_trial"))
    return partial_counts.groupBy("lang", "gram").agg(*sums)


def _score_holdout(holdout: DataFrame, trial_models: LanguageModels) -> DataFrame:
    """Return the cross-entropies, length and true language index of each holdout text.

    Texts are deduplicated so that a heavily repeated one cannot dominate the calibration.
    """
    models_bc = holdout.sparkSession.sparkContext.broadcast(trial_models)

    def score_batch(batch: pa.RecordBatch) -> dict:
        bits, lengths = models_bc.value.cross_entropies(batch["text"].to_pylist())
        bits_lists = ragged.to_lists(
            bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
        )
        labels = pc.index_in(
            batch["lang"], pa.array(models_bc.value.languages, pa.string())
        )
        return {
            "digest": batch["digest"],
            "truth": labels,
            "length": lengths,
            "bits": bits_lists,
        }

    texts = holdout.select(xxhash64("text").alias("digest"), "lang", "text")
    results = map_texts(
        texts, score_batch, "digest long, truth int, length long, bits array<double>"
    )
    return (
        results.filter("length > 0").dropDuplicates(["digest", "truth"]).drop("digest")
    )


def _map_results(
    results: DataFrame, work: Callable[..., dict], schema: str
) -> DataFrame:
    """Apply ``work`` to each batch's bits, lengths and true labels to produce the output columns."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            bits = ragged.from_lists(batch["bits"])[0].reshape(batch.num_rows, -1)
            yield pa.record_batch(
                work(bits, batch["length"].to_numpy(), batch["truth"].to_numpy())
            )

    return map_partitions(results, process_partition, schema)


def _compute_quantile_bounds(
    rows: DataFrame, keys: Sequence[str], level: float
) -> DataFrame:
    """Return, per key, the exact ``value`` just ``below`` and ``above`` rank level * (N - 1).

    The result also includes the maximum value (``highest``) and the row count N (``texts``).
    """
    bin_id = floor(col("value") * _BINS_PER_BIT)
    counts = count_frequencies(rows, keys, "value")
    ranked = with_running_totals(
        counts, keys, bin_id, ["value"], {"seen": col(FREQUENCY_COL)}
    )
    target_rank = (col("seen_total") - 1) * level

    def value_at(rank: Column) -> Column:
        return F.min(when(col("seen") > rank, col("value")))

    return ranked.groupBy(*keys).agg(
        value_at(floor(target_rank)).alias("below"),
        value_at(ceil(target_rank)).alias("above"),
        F.max("value").alias("highest"),
        F.sum(FREQUENCY_COL).alias("texts"),
    )
