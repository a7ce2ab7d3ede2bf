"""Detect licence notices and full licence texts in documents using only built-in Spark functions.

1. Split documents and templates into overlapping windows of word shingles, then join on each
   window's MinHash bands to retrieve candidate templates. The join carries only ids, not text.
2. Verify each candidate by exact containment: the fraction of the template's shingles that occur
   within a single span of the document.
3. Resolve overlapping matches by keeping the most specific one, since related licences share most
   of their wording.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    shiftright,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.frames import (
    Workspace,
    broadcast_if_small,
    let,
    deduplicate_by_key,
    select_texts,
)
from touchline.llm.license_notices import NOTICES, LicenseTemplate

# Maximum length of a matching span, as a multiple of the template length.
SPAN_FACTOR = 1.5

# Bucket positions into ranges of 2^8 shingles to avoid comparing all matches in a long document.
_POSITION_BUCKET_BITS = 8

_MIN_BANDS = 8
_DOC_TEMPLATE_KEYS = ["doc_id", "template"]


@dataclass(frozen=True)
class BandingConfig:
    """Shingle size (in words), window size (in shingles), rows per band and false negative rate."""

    shingle: int = 3
    window: int = 4
    rows: int = 1
    miss_probability: float = 1e-6

    @property
    def stride(self) -> int:
        """Step between window starts, chosen so that consecutive windows overlap by half."""
        return max(1, self.window // 2)

    def bands(self, size: int, shared: int) -> int:
        """Return the number of bands needed to retrieve a template of ``size`` shingles.

        Each of the ``shared`` shingles occurs in both a document window and a template window, and
        in the worst case is all they have in common. A short notice therefore needs about fifty
        bands, while a long text needs only a few.
        """
        collision_prob = (
            1 / max(2, self.window + min(size, self.window) - 1)
        ) ** self.rows
        num_bands = math.log(self.miss_probability) / (
            shared * math.log1p(-collision_prob)
        )
        return max(math.ceil(num_bands), _MIN_BANDS)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NOTICES,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return one row per document and detected licence: ``doc_id``, ``license``, ``containment``.

    Containment is the fraction of a template's distinct shingles found in a single span of the
    text. Each licence is reported with the containment of its best match. A match is dropped if at
    least half of it overlaps a more specific match, where specificity is shingles found minus
    shingles missing. Ties are kept.

    Matching ignores case and punctuation. The false negative rate is at most about
    ``banding.miss_probability``, regardless of text or template length. Texts and templates that
    are null or shorter than one shingle never match. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the maximum text. Other columns are ignored. The result is empty if
    there are no documents or no templates.
    """
    template_table = _build_template_table(
        docs.sparkSession, templates, min_containment, banding
    )
    texts = deduplicate_by_key(select_texts(docs))
    with Workspace(docs.sparkSession) as workspace:
        candidates = workspace.save(
            _retrieve_candidates(texts, template_table, banding)
        )
        matches = workspace.save(
            _find_matches(
                _find_shared_shingles(texts, candidates, template_table, banding)
            )
        )
        by_license = _keep_most_specific(matches).groupBy("doc_id", "license")
        return workspace.save(
            by_license.agg(F.max("containment").alias("containment")), True
        )


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    min_containment: float,
    banding: BandingConfig,
) -> pa.Table:
    """Build a table of each template's shingles, match threshold (``needed``) and band count.

    Templates without shingles are dropped. Collecting to the driver is safe because the caller
    already holds the templates in memory.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    input_table = pa.table(
        {
            "template": pa.array(range(len(templates)), pa.int32()),
            "license": pa.array(
                [template.license for template in templates], pa.string()
            ),
            "text": pa.array([template.text for template in templates], pa.string()),
        }
    )
    shingled = spark.createDataFrame(input_table).select(
        "template", "license", _hash_shingles(banding)
    )
    table = shingled.withColumn("size", F.size(array_distinct("shingles"))).toArrow()
    table = table.filter(table["size"].to_numpy() > 0)
    sizes = table["size"].to_pylist()
    min_shared = [math.ceil(round(min_containment * size, 9)) for size in sizes]
    table = table.append_column("needed", pa.array(min_shared, pa.int32()))
    return table.append_column(
        "bands", pa.array(map(banding.bands, sizes, min_shared), pa.int32())
    )


def _retrieve_candidates(
    texts: DataFrame, template_table: pa.Table, banding: BandingConfig
) -> DataFrame:
    """Return the (document, template) pairs with enough colliding windows to possibly match.

    The required shingles cover at least ``needed / stride`` windows. Requiring an eighth of those
    preserves recall while preventing a boilerplate phrase from retrieving a long licence.
    """
    templates = texts.sparkSession.createDataFrame(template_table)
    min_windows = ceil(col("needed") / (8 * banding.stride)).alias("least")
    index = (
        _compute_minhash_bands(templates, col("bands"), banding)
        .select("band", "template", min_windows)
        .distinct()
    )
    band_counts = template_table["bands"].to_pylist()
    index_rows = sum(
        len(shingles) * bands
        for shingles, bands in zip(template_table["shingles"], band_counts)
    )
    return (
        _compute_minhash_bands(
            texts.select("doc_id", _hash_shingles(banding)),
            lit(max(band_counts, default=1)),
            banding,
        )
        .join(
            broadcast_if_small(index, index_rows // banding.stride + sum(band_counts)),
            "band",
        )
        .groupBy(*_DOC_TEMPLATE_KEYS, "least")
        .agg(count_distinct("start").alias("windows"))
        .filter("windows >= least")
        .select(*_DOC_TEMPLATE_KEYS)
    )


def _find_shared_shingles(
    texts: DataFrame,
    candidates: DataFrame,
    template_table: pa.Table,
    banding: BandingConfig,
) -> DataFrame:
    """Return each position (``place``) where a document has a candidate template's ``shingle``."""
    template_shingles = texts.sparkSession.createDataFrame(template_table).select(
        "template",
        "license",
        "size",
        "needed",
        ceil(F.size("shingles") * SPAN_FACTOR).alias("span"),
        explode(array_distinct("shingles")).alias("shingle"),
    )
    num_candidates = candidates.count()
    return (
        texts.join(
            broadcast_if_small(candidates.select("doc_id"), num_candidates),
            "doc_id",
            "semi",
        )
        .select("doc_id", posexplode(_hash_shingles(banding)).alias("place", "shingle"))
        .join(
            broadcast_if_small(
                template_shingles, sum(template_table["size"].to_pylist())
            ),
            "shingle",
        )
        .join(
            broadcast_if_small(candidates, num_candidates), _DOC_TEMPLATE_KEYS, "semi"
        )
    )


def _find_matches(shared: DataFrame) -> DataFrame:
    """Return each template occurrence: the best of consecutive spans that meet the threshold.

    Only the first occurrence of a shingle within a span counts, so the distinct count over a
    sliding span reduces to a running sum. Each window partition holds at most one document's rows.
    """
    group_cols = [*_DOC_TEMPLATE_KEYS, "license", "size", "needed", "span"]
    position = col("place")
    prev_position = lag(position).over(
        Window.partitionBy(*_DOC_TEMPLATE_KEYS, "shingle").orderBy(position)
    )
    range_start = greatest(prev_position, position - col("span")) + 1
    range_end = position.cast("long") + 1
    deltas = stack(lit(2), "enters", lit(1), range_end, lit(-1)).alias(
        "start", "change"
    )
    running_window = Window.partitionBy(*_DOC_TEMPLATE_KEYS).orderBy("start")
    spans = (
        shared.repartition(*_DOC_TEMPLATE_KEYS)
        .withColumn("enters", range_start)
        .select(*group_cols, deltas)
        .groupBy(*group_cols, "start")
        .agg(F.sum("change").alias("change"))
        .select(
            *group_cols,
            "start",
            F.sum("change").over(running_window).alias("found"),
            (lead("start").over(running_window) - 1).alias("first"),
            (col("start") + col("span") - 1).alias("last"),
        )
        .withColumn(
            "occurrence", count_if(col("found") < col("needed")).over(running_window)
        )
    )
    best_span = F.max(struct("found", "first", "last")).alias("best")
    return (
        spans.filter("found >= needed")
        .groupBy(*group_cols, "occurrence")
        .agg(best_span)
        .select(
            "doc_id",
            "license",
            least("best.first", "best.last").alias("first"),
            greatest("best.first", "best.last").alias("last"),
            (col("best.found") / col("size")).alias("containment"),
            (2 * col("best.found") - col("size")).alias("specificity"),
        )
    )


def _keep_most_specific(matches: DataFrame) -> DataFrame:
    """Drop matches that are at least half covered by a more specific match.

    Such an overlap includes the match's midpoint, so the midpoint's bucket is used as a join key.
    """
    midpoint = shiftright(col("first") + col("last"), 1)
    position_buckets = sequence(
        *(shiftright(bound, _POSITION_BUCKET_BITS) for bound in ("first", "last"))
    )
    left = matches.withColumn("middle", midpoint).alias("own")
    right = matches.withColumn("stretch", explode(position_buckets)).alias("rival")
    is_superseded = expr(f"""
        own.doc_id = rival.doc_id AND shiftright(own.middle, {_POSITION_BUCKET_BITS}) = rival.stretch
        AND rival.specificity > own.specificity
        AND 2 * (least(own.last, rival.last) - greatest(own.first, rival.first) + 1)
            > own.last - own.first""")
    return left.join(right, is_superseded, "anti")


def _hash_shingles(banding: BandingConfig) -> Column:
    """Split ``text`` into lowercase alphanumeric words and hash each shingle, preserving order."""

    def hash_ngrams(words: Column) -> Column:
        num_shingles = greatest(F.size(words) - banding.shingle + 1, lit(0))
        return transform(
            F.slice(words, 1, num_shingles),
            lambda _, i: xxhash64(
                *(words[i + offset] for offset in range(banding.shingle))
            ),
        )

    lowercase_text = lower(coalesce("text", lit("")))
    return let(
        array_remove(split(lowercase_text, r"[^\p{L}\p{N}]"), ""), hash_ngrams
    ).alias("shingles")


def _compute_minhash_bands(
    df: DataFrame, num_bands: Column, banding: BandingConfig
) -> DataFrame:
    """Return one row per MinHash ``band`` of each window, identified by its ``start`` offset.

    Each band combines MinHash values from its own hash functions. The exploded rows are pipelined
    into the join within generated code rather than materialised.
    """
    last_index = F.size("shingles") - 1
    start = col("start")
    window_starts = when(
        last_index >= 0, sequence(lit(0), last_index, lit(banding.stride))
    )
    shingle_cols = {
        f"member_{step}": col("shingles")[least(start + step, last_index)]
        for step in range(banding.window)
    }

    def compute_minhash(band_row: int) -> Column:
        seed = col("number") * banding.rows + band_row
        hashes = [xxhash64(seed, col_name) for col_name in shingle_cols]
        return least(*hashes) if len(hashes) > 1 else hashes[0]

    return (
        df.withColumn("start", explode(window_starts))
        .withColumns(shingle_cols)
        .withColumn("number", explode(sequence(lit(1), num_bands)))
        .withColumn("band", xxhash64(*map(compute_minhash, range(banding.rows))))
    )
