"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """key _key zone copies shard spans original first set_id is_target text_hash
    n_words kept tokens sketch host path rule verdict anchor part position draw a.b""".split()


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingle_set(words: list[str], shingle_size: int) -> set[tuple[str, ...]]:
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, blanks, unusual characters, long texts/words and duplicate IDs/rows."""
    shared_text = generate_text(1, 40)
    long_word = "ü" * 5000
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "one"),
        (5, "One"),
        (6, "two\xa0words \x1c joined\u3000here \x00 ÄÖ 😀😀"),
        (7, shared_text),
        (7, shared_text),
        (7, f"{shared_text} again"),
        (-8, shared_text.upper()),
        (None, f"before {shared_text}"),
        (None, None),
        (2**62, "\n".join(shared_text.split())),
        (9, f"{long_word}a {long_word}b {long_word}a"),
        (10, f"{generate_text(2, 30_000)} {shared_text} {generate_text(3, 30_000)}"),
        (11, "la " * 3000),
        (12, "la " * 20),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
