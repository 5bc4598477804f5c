"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vi", "do", "ñu", "pe", "zo"]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "block",
    "node",
    "size",
    "score",
    "spans",
    "kept",
    "carried",
    "lane",
    "rank",
    "a.b",
    "odd`name",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def documents(spark, rows):
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
