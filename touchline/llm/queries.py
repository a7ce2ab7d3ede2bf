"""Jobs that run each operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    trim,
)

from touchline.llm import (
    conversations,
    jaccard,
    licenses,
    neighbours,
    packing,
    quality_rules,
    resampling,
    segmentation,
    substrings,
    token_files,
)
from touchline.llm.frames import Workspace
from touchline.llm.hashed_ngrams import HashedNgrams
from touchline.llm.language_id import fit_language_identifier
from touchline.llm.quality_model import QualityModel, fit_quality_model
from touchline.llm.ragged import TOKEN_DTYPE
from touchline.llm.tokens import get_tokenizer_path
from touchline.llm.url_filter import UrlRule, classify_pages

SEQUENCE_TOKENS = 4096

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training.

    Every row is scored, including duplicates. ``held_out`` is null for rows with a null id.
    """
    docs = read(spark, data_dir, "documents")
    score = train_quality_model(docs, read(spark, data_dir, "labels")).score(
        col("text")
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model, holding out a third of the labels for evaluation."""
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences each document declares, with one null-filled row if it declares none."""
    docs = read(spark, data_dir, "documents")
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(licenses.scan_licenses(docs), "doc_id", "left")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return quality_rules.evaluate_quality_rules(
        read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read(spark, data_dir, "documents")
    checksummed = (
        _pieces(docs, tokenizer_dir).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packing.pack_pieces(
        checksummed, SEQUENCE_TOKENS, packing.compute_shard_count(docs)
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens; see :func:`packing.build_sequences`."""
    pieces = _pieces(docs, tokenizer_dir)
    return packing.build_sequences(
        packing.pack_pieces(pieces, SEQUENCE_TOKENS, packing.compute_shard_count(docs))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans and return each document's word counts and remaining-text digest."""
    deduplicated = substrings.remove_duplicate_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each web page as allowed or blocked, with the reason."""
    return classify_pages(read(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read(spark, data_dir, "documents")
    return jaccard.find_near_duplicate_groups(docs, shingle=4, threshold=0.85)


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, with a round-trip check."""
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = segmentation.encode_n_best(
        read(spark, data_dir, "documents"), model_path, n=4
    )
    return encoded.select(
        "doc_id", "rank", "score", *_token_digest_columns(), "lossless"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, then read them back and return a summary row for each."""
    output_path = out_dir or Workspace(spark).new_path()
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        read(spark, data_dir, "documents"), output_path, tokenizer_path, end_id=0
    )
    return token_files.read_token_files(spark, output_path).select(
        "doc_id", "start", *_token_digest_columns()
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if sampled.

    Samples 10% of the documents that have at least 20 words.
    """
    docs, target = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    weights = resampling.compute_importance_weights(
        docs, target, HashedNgrams(longest=1, buckets=10_000)
    )
    return resampling.sample_by_importance(
        weights, percent=10, min_words=20, seed=2024
    ).drop("n_words")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation into well-formed messages, reporting its errors and the fixes."""
    return conversations.repair_conversations(read(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and flag the 20% held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _id_checksum() % 5 == 0
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


JOBS = (
    similar_embeddings,
    quality_scores,
    license_scan,
    rule_verdicts,
    packed_pieces,
    repeated_passages,
    page_verdicts,
    near_duplicates,
    piece_segmentations,
    stored_tokens,
    benchmark_like_sample,
    repaired_conversations,
    document_languages,
)


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return packing.split_documents(docs, tokenizer_path, SEQUENCE_TOKENS, end_id=1)


def _is_held_out() -> Column:
    return _id_checksum() % 3 == 1


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))


def _token_digest_columns() -> list[Column]:
    token_count = (length("ids") / TOKEN_DTYPE.itemsize).cast("long")
    return [token_count.alias("n_tokens"), crc32("ids").alias("ids_crc32")]
