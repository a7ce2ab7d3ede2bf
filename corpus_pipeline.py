"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input data directory.
All but the last return documents. Stages use only ``doc_id`` and the full, untruncated ``text``;
other columns may be null and have any name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from touchline.llm import jaccard, quality_rules, queries, substrings
from touchline.llm.frames import Workspace, results_used_up


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Rows are scored independently, including duplicates and rows with a null id. A score of exactly
    0.5 passes. Null texts and texts without words are dropped.
    """
    return queries.train_quality_model(
        docs, queries.read(spark, sf_dir, "labels")
    ).keep_good(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that violate a quality rule.

    Rows are evaluated independently, including duplicates and rows with a null id. Thresholds are
    inclusive. Null and empty texts are dropped as too short.
    """
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Rows with a null id are dropped, and duplicate ids resolve to the greatest text. Null texts and
    texts without words never match another document, so they are kept.
    """
    return jaccard.deduplicate_by_jaccard(docs, shingle=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, then compute ``n_chars``.

    Documents that lose every word are dropped. Null texts are kept as empty strings. Rows with a
    null id are dropped, and duplicate ids resolve to the greatest text.
    """
    return substrings.deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens; only longer documents are split.

    Returns one row per sequence: its token ``ids``, and the ``doc_ids``, ``pieces`` and ``offsets``
    of its parts. A null or empty text encodes to just the EOS token. Equal-length pieces are placed
    in id order. Rows with a null id are dropped, and duplicate ids resolve to the greatest text.
    """
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each, and return the sequences.

    The cleaned documents and sequences are saved as ``documents.parquet`` and ``sequences.parquet``
    in ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = queries.read(spark, sf_dir, "documents")
    intermediate_dfs = []
    output_names = {STAGES[-2][0]: "documents", STAGES[-1][0]: "sequences"}
    with Workspace(spark) as workspace:
        out_dir = out_dir or workspace.new_path()
        for name, stage in STAGES:
            with results_used_up():
                result = stage(spark, docs, sf_dir)
                if name in output_names:
                    docs = workspace.keep(
                        result, f"{out_dir}/{output_names[name]}.parquet"
                    )
                else:
                    docs = workspace.save(result)
            workspace.release(*intermediate_dfs)
            intermediate_dfs = [] if name in output_names else [docs]
    return docs
