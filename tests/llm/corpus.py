"""Test corpus builders and reference implementations of the operators.

All words and texts are synthetic, including those labelled as toxic.
"""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi nu pe ra si tö ve wa xi yé zu an el is or".split()
_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "a b count cut ids label learn node rest row runs score size stays text_hash token odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "ÄÖ Ü 日本語\x00😀\r\n",
    "y" * 70_000,
    "so so " * 30_000,
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("kept").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(
    spark, texts: Sequence[str | None], ids: Sequence | None = None
) -> DataFrame:
    """Build a documents DataFrame with all conflicting columns. IDs default to 0, 1, 2, ..."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return add_conflicting_columns(spark.createDataFrame(table))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_TO_LOWER))


def build_shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_into_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left: set, right: set, threshold: float) -> bool:
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def brute_force_components(sets: Iterable[set], threshold: float) -> list[int]:
    """Compare all pairs and label each set with the lowest index in its connected component."""
    sets = list(sets)
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if labels[a] != labels[b] and is_similar(sets[a], sets[b], threshold):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def compute_roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the ROC AUC: the probability that a positive row scores above a negative one."""
    pos, neg = (
        [s for s, label in zip(scores, labels) if label == target] for target in (1, 0)
    )
    return sum((a > b) + (a == b) / 2 for a in pos for b in neg) / (len(pos) * len(neg))
