"""Heuristic quality rules: a table of thresholds, compiled into one projection.

All counts are computed per row with Spark's built-in string and array functions, so no shuffle or
UDF is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from touchline.llm.frames import let

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be this by at are from have not or but
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als auch
    de la le et les en un du une que est pour qui dans au sur par pas avec il
    el y los se del las por con no una para su es al lo como más
    """.split())

# Maps each metric to its (numerator, denominator) counts; a None denominator means a raw count.
METRICS = {
    "word_count": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


class QualityRule(NamedTuple):
    """Inclusive bounds that a metric must satisfy for a text to pass; None means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


# Always reject texts that are too short or mostly repetition, regardless of the other rules.
BASE_RULES = (
    QualityRule("word_count", least=50),
    QualityRule("repeat_word_ratio", most=0.5),
)

# Based on the filters of Rae et al. (2021). The symbol limit is looser because more symbol types
# are counted, and the duplicate line limit because a text with a few duplicates is still useful.
RULES = (
    QualityRule("mean_word_length", least=3, most=10),
    QualityRule("symbol_ratio", most=0.25),
    QualityRule("stop_word_ratio", least=0.04),
    QualityRule("dup_line_ratio", most=0.5),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`verdict` for each row.

    Rows are evaluated independently, including duplicates and rows with a null id. Other columns
    are ignored. Empty input returns no rows.
    """
    evaluated = docs.select(
        "doc_id", verdict(col("text"), rules, stop_words).alias("verdict")
    )
    return evaluated.select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, preserving all columns."""
    return docs.filter(verdict(col("text"), rules, stop_words)["kept"])


def verdict(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """Build a struct of the :data:`METRICS` counts, ``base_failed``, ``failed_rules`` and ``kept``.

    A null or empty text has zero counts and fails the word count rule. A 0/0 ratio never fails a
    rule. Runs in O(n log n) time in the number of words.
    """
    if unknown := {rule.measure for rule in rules} - METRICS.keys():
        raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")

    def apply_rules(counts: Column) -> Column:
        failed = _failed_metrics(counts, [*BASE_RULES, *rules])
        count_names = dict.fromkeys(
            name for pair in METRICS.values() for name in pair if name
        )
        return struct(
            *(counts[name].cast("long").alias(name) for name in count_names),
            (size(_failed_metrics(counts, BASE_RULES)) > 0).alias("base_failed"),
            failed.alias("failed_rules"),
            (size(failed) == 0).alias("kept"),
        )

    return let(
        _compute_text_counts(coalesce(text.cast("string"), lit("")), stop_words),
        apply_rules,
    )


def _failed_metrics(counts: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the names of the metrics that fall outside their rule's bounds."""
    failures = []
    for rule in rules:
        numerator, denominator = METRICS[rule.measure]
        value = (
            try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        out_of_bounds = (value < lit(rule.least)) | (value > lit(rule.most))
        failures.append(when(out_of_bounds, rule.measure))
    return array_compact(array(*failures))


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]

        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        return struct(
            size(words).alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
            size(F.filter(words, lambda word: word.isin(stop_word_forms))).alias(
                "n_stop_words"
            ),
            _count_repeated_words(words).alias("n_repeat_words"),
            size(lines).alias("n_lines"),
            (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
            count_matching_lines(r"\A\s*+[-*•‣◦]").alias("n_bullet_lines"),
            count_matching_lines(r"(?s)\A(?>.*\S)(?<=\.\.\.|…)").alias(
                "n_ellipsis_lines"
            ),
        )

    words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is cheap, so trigrams are first sorted by a key with a 32-bit hash in the high
    bits and the position in the low bits. Only trigrams that share a hash are then sorted by their
    text, which rules out hash collisions and makes the count exact.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def encode_key(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: F.least(lit(3), start - get(starts, i - 1))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    keys = transform(sequence(lit(0), size(words) - 3), encode_key)
    candidates = _filter_duplicate_entries(keys, lambda key: shiftright(key, 32))
    duplicates = _filter_duplicate_entries(
        transform(candidates, decode_key), lambda entry: entry["words"]
    )
    return when(
        size(words) > 3, let(sort_array(duplicates["start"]), count_covered_words)
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep entries whose key is not unique. ``key_fn`` must return a prefix of the sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key_fn(entry) == key_fn(get(sorted_entries, i - 1)))
            | (key_fn(entry) == key_fn(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)
