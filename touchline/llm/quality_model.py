"""A quality classifier: pooled random-indexing vectors, scored by a small calibrated network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from touchline.llm import network, ragged, random_indexing
from touchline.llm.frames import broadcast_if_small, select_texts
from touchline.llm.tasks import map_texts, slice_batches
from touchline.llm.words import TokenizedTexts

# Maximum number of labelled documents whose pooled vectors are used to train the network.
MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """The corpus's broadcast context vectors and the classifier trained on top of them."""

    contexts: Broadcast
    network: network.Network

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, based solely on all of its words.

        Null texts and texts with no words score 0.
        """

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batch_scores = [np.zeros(0)]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                words = TokenizedTexts(batch["text"])
                features = random_indexing.pool_word_vectors(words, self.contexts.value)
                batch_scores.append(
                    self.network.probabilities(features) * (words.counts > 0)
                )
            return pa.array(np.concatenate(batch_scores))

        return score_texts(coalesce(text.cast("string"), lit("")))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score rows independently and keep those at or above ``threshold``, with all columns."""
        return docs.filter(self.score(col("text")) >= threshold)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Learn word vectors from all documents and train the network on the labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other values and unknown ids are ignored.
    Labels are deduplicated by id, keeping the lowest. If more than ``max_training_rows`` remain,
    those with the smallest id hashes are used. Texts with no words are excluded from training. With
    no training examples, every text that contains words scores 0.5.
    """
    texts = select_texts(docs)
    contexts = docs.sparkSession.sparkContext.broadcast(
        random_indexing.compute_context_vectors(texts)
    )
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .join(texts.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("long").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )

    def extract_features(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"])
        nonempty_idx = np.flatnonzero(words.counts)
        features = random_indexing.pool_word_vectors(words, contexts.value)[
            nonempty_idx
        ]
        offsets = np.arange(len(nonempty_idx) + 1) * random_indexing.NUM_FEATURES
        return {
            "doc_id": batch["doc_id"].take(nonempty_idx),
            "label": batch["label"].take(nonempty_idx),
            "features": ragged.to_binary(features.ravel(), offsets),
        }

    labelled = texts.join(
        broadcast_if_small(sampled_labels, max_training_rows), "doc_id"
    )
    examples = (
        map_texts(
            labelled, extract_features, "doc_id long, label long, features binary"
        )
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features, _ = ragged.from_binary(examples["features"], np.float64)
    features = features.reshape(-1, random_indexing.NUM_FEATURES)
    return QualityModel(contexts, network.fit(features, examples["label"].to_numpy()))
