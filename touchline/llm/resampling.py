"""Sample documents that resemble a target corpus using importance resampling.

Both corpora are represented as hashed n-gram counts. A document's weight measures how much more
likely its n-grams are in the target. Adding Gumbel noise and taking the top k gives a sample without
replacement (Xie et al., 2023). Weights are integers in thousandths of a nat, so sums are exact.

Texts are split into lines, and each distinct line is tokenized and hashed only once. Its counts are
multiplied by its number of occurrences; n-grams that span line breaks are counted separately.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    ln,
    pmod,
    row_number,
    sha2,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from touchline.llm import ragged
from touchline.llm.frames import (
    Workspace,
    broadcast_if_small,
    deduplicate_by_key,
    select_texts,
)
from touchline.llm.hashed_ngrams import HashedNgrams
from touchline.llm.tasks import Batches, map_partitions, map_texts, slice_batches

UNITS_PER_NAT = 1000

# A line is common if its share of all lines exceeds 1 / COMMON_LINES, so at most this many are broadcast.
COMMON_LINES = 100_000

_DEFAULT_NGRAMS = HashedNgrams()
_LINE_KEY = ["key_high", "key_low"]
_STAT_COLUMNS = ["n_words", "n_features", "gain"]


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = _DEFAULT_NGRAMS
) -> DataFrame:
    """Compute each document's importance weight relative to the ``target`` corpus.

    Returns ``doc_id``, ``n_words``, ``n_features`` and ``weight``. Each bucket is scored by the log
    ratio of its add-one smoothed frequencies in ``target`` and ``docs``. The weight is the mean log
    ratio of a document's n-grams; both values are rounded down.

    Texts are never truncated. A null or empty text has no n-grams and weight 0. Rows with a null id
    are dropped, and duplicate ids keep the greatest text. The target is not deduplicated, and an
    empty target is treated as uniform. Other columns are ignored. Empty input returns no rows.
    """
    texts = deduplicate_by_key(select_texts(docs))
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.save(_featurize_distinct_lines(texts, ngrams))
        cross_line_dfs = (
            [workspace.save(_extract_cross_line_ngrams(texts, ngrams))]
            if ngrams.longest > 1
            else []
        )
        source_counts = sum(
            _count_ngrams_by_bucket(segments, ngrams)
            for segments in (lines, *cross_line_dfs)
        )
        log_ratios = _compute_log_ratios(
            _count_target_ngrams(target, ngrams), source_counts
        )

        line_count = lines.agg(F.sum("occurrences")).first()[0] or 0
        is_common = col("occurrences") > max(line_count // COMMON_LINES, 1)
        common_stats, rare_stats = (
            _compute_segment_stats(
                lines.filter(condition), _LINE_KEY, log_ratios, ngrams
            )
            for condition in (is_common, ~is_common)
        )
        stats = _join_line_stats(texts, common_stats, rare_stats)
        for cross_line_df in cross_line_dfs:
            stats = stats.unionByName(
                _compute_segment_stats(cross_line_df, ["doc_id"], log_ratios, ngrams)
            )
        totals = stats.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in _STAT_COLUMNS)
        )
        weight = _floor_divide(col("gain"), greatest("n_features", lit(1)))
        return workspace.save(
            totals.withColumn("weight", weight).drop("gain"), lasting=True
        )


def sample_by_importance(
    weights: DataFrame, percent: int, min_words: int = 0, seed: int = 0
) -> DataFrame:
    """Add a noisy ``score`` and a sample ``rank`` to the output of :func:`compute_importance_weights`.

    Samples ``percent`` percent (rounded down) of the documents with at least ``min_words`` words,
    ordered by descending score, then ascending id. Unsampled documents have a null rank. The noise
    depends only on the seed and the id.

    Ranking avoids a global sort. Scores are integers within 100,000 of zero, so their histogram is
    small, and the noise limits any single score to at most one in 2,700 documents.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"cannot draw {percent}% of the documents")
    is_eligible = col("n_words") >= min_words
    scored = weights.select(
        "doc_id",
        "n_words",
        "n_features",
        "weight",
        (col("weight") + _gumbel_noise(seed)).alias("score"),
    )
    cumulative_window = Window.orderBy(desc("score"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_offsets = (
        scored.filter(is_eligible)
        .groupBy("score")
        .count()
        .select(
            "score",
            (F.sum("count").over(cumulative_window) - col("count")).alias("ahead"),
            _floor_divide(F.sum("count").over(total_window) * percent, lit(100)).alias(
                "quota"
            ),
        )
    )
    tiebreak_window = Window.partitionBy("score").orderBy(is_eligible.desc(), "doc_id")
    return (
        scored.join(broadcast(rank_offsets), "score", "left")
        .withColumn("rank", col("ahead") + row_number().over(tiebreak_window))
        .withColumn(
            "rank", when(is_eligible & (col("rank") <= col("quota")), col("rank"))
        )
        .select(*scored.columns, "rank")
    )


def filter_sampled_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the documents selected by :func:`sample_by_importance`, with all columns unchanged.

    Rows with a null id are dropped, and duplicate ids keep the greatest text, which is the one used
    to compute the weight. Returns no rows if there are no documents or no ranks.
    """
    sampled = ranked.dropna(subset="rank").select("doc_id")
    sampled_ids = broadcast_if_small(
        Workspace(docs.sparkSession).save(sampled, lasting=True)
    )
    sampled_docs = deduplicate_by_key(docs).join(sampled_ids, "doc_id", "semi")
    return sampled_docs.select(*(f"`{name}`" for name in docs.columns))


def _explode_lines() -> Column:
    return explode(split("text", "\n")).alias("line")


def _line_hash_columns() -> list[Column]:
    """Return a 128-bit hash key for each line; 64 bits would collide across billions of lines."""
    return [
        xxhash64(lit(seed), "line").alias(name) for seed, name in enumerate(_LINE_KEY)
    ]


def _featurize_distinct_lines(texts: DataFrame, ngrams: HashedNgrams) -> DataFrame:
    """Return the hash key, ``occurrences``, ``n_words`` and n-gram buckets of each distinct line."""
    passthrough_columns = [*_LINE_KEY, "occurrences"]

    def featurize(batch: pa.RecordBatch) -> dict:
        n_words, features = ngrams.of_lines(batch["line"])
        return {name: batch[name] for name in passthrough_columns} | {
            "n_words": n_words,
            "features": features,
        }

    line_counts = (
        texts.select(_explode_lines())
        .groupBy("line")
        .agg(count("*").alias("occurrences"))
    )
    schema = f"{_long_columns_ddl(*passthrough_columns, 'n_words')}, features binary"
    return map_texts(
        line_counts.select("*", *_line_hash_columns()), featurize, schema, "line"
    )


def _extract_cross_line_ngrams(texts: DataFrame, ngrams: HashedNgrams) -> DataFrame:
    """Return each document's cross-line n-grams as an extra segment with a word count of zero."""

    def featurize(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "features": ngrams.across_lines(batch["text"]),
        }

    multiline_texts = texts.filter(col("text").contains("\n"))
    cross_line_df = map_texts(
        multiline_texts, featurize, "doc_id long, features binary"
    )
    return cross_line_df.selectExpr("*", "1L AS occurrences", "0L AS n_words")


def _count_ngrams_by_bucket(segments: DataFrame, ngrams: HashedNgrams) -> np.ndarray:
    """Count the n-grams in each hash bucket, pre-aggregating within each partition."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(ngrams.buckets, np.int64)
        for batch in slice_batches(batches, "features"):
            buckets, offsets = ragged.from_binary(batch["features"], ngrams.dtype)
            np.add.at(
                counts,
                buckets,
                np.repeat(batch["occurrences"].to_numpy(), np.diff(offsets)),
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = map_partitions(
        segments.select("occurrences", "features"),
        count_partition,
        _long_columns_ddl("bucket", "count"),
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(ngrams.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _count_target_ngrams(target: DataFrame, ngrams: HashedNgrams) -> np.ndarray:
    texts = select_texts(target.withColumn("doc_id", lit(0)))
    counts = _count_ngrams_by_bucket(_featurize_distinct_lines(texts, ngrams), ngrams)
    if ngrams.longest > 1:
        counts += _count_ngrams_by_bucket(
            _extract_cross_line_ngrams(texts, ngrams), ngrams
        )
    return counts


def _compute_log_ratios(
    target_counts: np.ndarray, source_counts: np.ndarray
) -> np.ndarray:
    target_counts = target_counts + 1.0
    source_counts = source_counts + 1.0
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int32
    )


def _compute_segment_stats(
    segments: DataFrame,
    key: Sequence[str],
    log_ratios: np.ndarray,
    ngrams: HashedNgrams,
) -> DataFrame:
    """Compute each segment's word count, n-gram count and sum of log ratios (``gain``)."""

    def compute_batch_stats(batch: pa.RecordBatch) -> dict:
        buckets, offsets = ragged.from_binary(batch["features"], ngrams.dtype)
        gain = np.diff(ragged.lengths_to_offsets(log_ratios[buckets])[offsets])
        passthrough = {name: batch[name] for name in (*key, "n_words")}
        return passthrough | {"n_features": np.diff(offsets), "gain": gain}

    projected = segments.select(*key, "n_words", "features")
    return map_texts(
        projected,
        compute_batch_stats,
        _long_columns_ddl(*key, *_STAT_COLUMNS),
        "features",
    )


def _join_line_stats(
    texts: DataFrame, common_stats: DataFrame, rare_stats: DataFrame
) -> DataFrame:
    """Join every line of every document to its statistics.

    Common lines are resolved by a broadcast join. To avoid skew in the shuffle join that follows,
    they are rekeyed by document id, which spreads them across partitions and matches nothing.
    """
    doc_lines = texts.select("doc_id", _explode_lines()).select(
        "doc_id", *_line_hash_columns()
    )
    common_stats = common_stats.select(
        *_LINE_KEY, struct(*_STAT_COLUMNS).alias("common")
    )
    is_rare = col("common").isNull()
    return (
        doc_lines.join(broadcast(common_stats), _LINE_KEY, "left")
        .withColumns(
            {
                "key_high": when(is_rare, col("key_high")).otherwise(col("doc_id")),
                "key_low": when(is_rare, col("key_low")),
            }
        )
        .join(
            rare_stats.select(*_LINE_KEY, struct(*_STAT_COLUMNS).alias("rare")),
            _LINE_KEY,
            "left",
        )
        .select("doc_id", coalesce("common", "rare").alias("amounts"))
        .select("doc_id", "amounts.*")
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from the first 32 bits of a hash of the seed and document id."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return floor(-UNITS_PER_NAT * ln(-ln(uniform)))


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)
