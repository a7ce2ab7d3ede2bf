"""Synthetic corpora and naive reference implementations of the operators."""

import random
import re
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from touchline.llm.tokens import get_tokenizer_path

# Synthetic texts covering whitespace variants, unusual characters and special token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  words\n",
    "It's 12 345.6 cafés  and　 ΣΟΣ   ﬁn e ́ \x00 \x1c x\x85 y",
    "日本語のテキスト 🙂🙂 ▁literal ▁ <|endoftext|> a<|endoftext|>b\r\n\r\n  indented;\r\n",
    "same " * 300,
    "x" * 3000,
]


def generate_words(seed, length, vocabulary=2000):
    """Generate a list of random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def good_text(seed, length=80):
    """Generate a text of ``2 * length`` words that passes every quality rule."""
    stop_words = random.Random(seed).choices(["the", "of", "and"], k=length)
    return " ".join(
        f"{stop} {word}ing"
        for stop, word in zip(stop_words, generate_words(seed, length))
    )


def replace_random_words(words, num_edits, seed):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"new{rng.randrange(10**6)}"
    return edited_words


def make_documents_df(spark, texts, clashing=()):
    """Build a DataFrame from texts or (id, text) tuples, plus the extra columns in ``clashing``."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in clashing))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def get_deduplicated_words(texts, window):
    """Map each id to its words, excluding those in an n-gram found in a text with a smaller id."""
    seen, words_by_id = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words, window))
            if ngram in seen
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        words_by_id[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(get_ngrams(words, window))
    return words_by_id


def build_shingle_sets(texts, shingle_size):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = (
            set(get_ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
    return shingle_sets


def find_similar_pairs(shingle_sets, threshold_pct):
    """Return all id pairs with a Jaccard similarity of at least ``threshold_pct`` percent."""
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def find_duplicate_groups(texts, shingle_size, threshold_pct):
    """Map each id to its shingle count and the smallest id in its connected component."""
    shingle_sets, roots = build_shingle_sets(texts, shingle_size), {
        doc_id: doc_id for doc_id in texts
    }
    for id_a, id_b in find_similar_pairs(shingle_sets, threshold_pct):
        min_root, max_root = sorted((roots[id_a], roots[id_b]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    return {doc_id: (len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in texts}


def encode_texts(tokenizer_name, eos_id, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in texts.items()
    }


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
