"""Interpolated Kneser-Ney character models, smoothed in Spark and stored as sorted hash arrays.

Let ``h'`` be the context ``h`` without its first character (Chen and Goodman, 1999). Then

    P(c | h) = weight(hc) + backoff(h) * P(c | h').

An n-gram's weight is its discounted count divided by its context's total count. Highest-order
n-grams use raw counts; lower orders use continuation counts (distinct preceding characters). The
backoff is a context's remaining probability mass, so a model still sums to one after rare n-grams
are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    left,
    length,
    lit,
    substring,
    when,
)

from touchline.llm.characters import strings_to_code_points, hash_ngrams

# Unigrams back off to a uniform distribution over all code points.
ALPHABET_SIZE = 0x110000

# Fallback discount for when there are too few rare n-grams to estimate one.
_DEFAULT_DISCOUNT = 0.75


def with_continuation_counts(
    counts: DataFrame, keys: Sequence[str], order: int
) -> DataFrame:
    """Append lower-order continuation counts to ``gram``/``count`` rows; ``keys`` identify a model."""
    suffixes = array(*(substring("gram", start, order) for start in range(1, order)))
    distinct_ngrams = counts.select(*keys, explode(suffixes).alias("gram")).distinct()
    lower_order = distinct_ngrams.groupBy(
        *keys, substring("gram", 2, order).alias("gram")
    ).count()
    return counts.unionByName(lower_order)


def compute_smoothed_weights(
    ngrams: DataFrame, keys: Sequence[str], max_per_length: int
) -> DataFrame:
    """Compute ``weight`` for each model's most frequent n-grams, up to ``max_per_length`` per length.

    Discounts and context totals are computed before pruning. Discounts and the pruning threshold
    both come from the counts of counts, which avoids sorting a model's n-grams in one partition.
    """
    level_keys = [*keys, "length"]
    count = col("count")
    ngrams = ngrams.withColumn("length", length("gram"))
    ngrams = ngrams.withColumn("context", left("gram", col("length") - 1))

    def count_types(frequency: int) -> Column:
        return F.sum(when(count == frequency, col("types")))

    frequency_window = Window.partitionBy(*level_keys).orderBy(count.desc())
    level_stats = (
        ngrams.groupBy(*level_keys, count)
        .agg(F.count("*").alias("types"))
        .withColumn("fits", F.sum("types").over(frequency_window) <= max_per_length)
        .groupBy(*level_keys)
        .agg(
            F.min(when(col("fits"), count)).alias("least"),
            coalesce(
                count_types(1) / (count_types(1) + 2 * count_types(2)),
                lit(_DEFAULT_DISCOUNT),
            ).alias("discount"),
        )
    )
    # Window partitions are bounded: a context has at most one row per character.
    total = F.sum(count).over(Window.partitionBy(*keys, "context"))
    top_ngrams = (
        ngrams.withColumn("total", total)
        .join(level_stats, level_keys)
        .filter(count >= col("least"))
    )
    weight = (count - col("discount")) / col("total")
    return top_ngrams.select(*keys, "gram", weight.alias("weight"))


class NgramLookupKeys:
    """Hash keys for looking up the suffixes of a batch of n-grams and their contexts.

    The hashes are deduplicated and sorted so that each model can be searched in one pass.
    """

    def __init__(self, ngrams: np.ndarray):
        starts = range(ngrams.shape[1] - 1, -1, -1)
        hash_arrays = [
            hash_ngrams(ngrams[:, start:end]) for end in (None, -1) for start in starts
        ]
        self.hashes, inverse = np.unique(
            np.concatenate(hash_arrays), return_inverse=True
        )
        self.suffixes, self.contexts = inverse.reshape(2, len(starts), len(ngrams))


@dataclass(frozen=True)
class CharacterModel:
    """A character model stored as sorted n-gram and context ``hashes`` with weights and backoffs."""

    hashes: np.ndarray
    weights: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(
        cls, ngrams: Sequence[str], weights: np.ndarray, order: int
    ) -> CharacterModel:
        """Build a model from the output of :func:`compute_smoothed_weights`."""
        # Include the empty n-gram so that the model always has at least one entry.
        code_points, weights = strings_to_code_points(["", *ngrams], order), np.append(
            0.0, weights
        )
        all_hashes = np.concatenate(
            [hash_ngrams(code_points), hash_ngrams(code_points[:, :-1])]
        )
        hashes, inverse = np.unique(all_hashes, return_inverse=True)
        ngram_weights, context_mass = (
            np.bincount(idx, weights, len(hashes)) for idx in inverse.reshape(2, -1)
        )
        return cls(
            hashes, ngram_weights, np.maximum(1 - context_mass, np.finfo(float).eps)
        )

    def probabilities(self, lookups: NgramLookupKeys) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        indices = np.searchsorted(self.hashes, lookups.hashes).clip(
            max=len(self.hashes) - 1
        )
        found = self.hashes[indices] == lookups.hashes
        weights = np.where(found, self.weights[indices], 0.0)
        backoffs = np.where(found, self.backoffs[indices], 1.0)
        likelihood = 1 / ALPHABET_SIZE
        for suffixes, contexts in zip(lookups.suffixes, lookups.contexts, strict=True):
            likelihood = weights[suffixes] + backoffs[contexts] * likelihood
        return likelihood
