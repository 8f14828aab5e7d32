"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = (
    "ka",
    "ri",
    "mo",
    "tan",
    "el",
    "su",
    "bre",
    "on",
    "vi",
    "da",
    "ne",
    "pol",
    "it",
    "ush",
)
# Names that operators use for internal columns and aliases.
CLASHING_COLUMNS = (
    "row_hash",
    "score",
    "node",
    "kept",
    "count",
    "line",
    "lines",
    "hash",
    "row",
    "reads",
    "docs",
    "decisions",
    "block",
    "epoch",
    "first",
    "toxic",
    "features",
    "task",
    "rows",
    "gone",
    "a.b",
)


def generate_text(
    seed: int, num_words: int = 60, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]) for start in range(0, num_words, 9)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "xyzé"
) -> str:
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def edit_distances(pattern: str, text: str, anywhere: bool = False) -> list[int]:
    """Return the last row of the Levenshtein matrix: the distance to each prefix of `text`.

    With `anywhere`, each entry is the distance to the closest substring ending at that position.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with sequential ids from 0 and a single language and source."""
    return create_df(
        spark,
        [(n, text, "xx", "web") for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate rows and ids."""
    return [
        (1, generate_text(1), "xx", "web"),
        (2, None, "xx", "web"),
        (3, "", None, "web"),
        (4, " \t\n ", "xx", None),
        (5, generate_text(5, 120_000), "xx", "books"),
        (6, "z" * 300_000, None, "books"),
        (7, generate_text(7), "xx", None),
        (7, generate_text(7), "xx", None),
        (8, generate_text(8), "xx", "web"),
        (8, generate_text(88), "xx", "web"),
        (None, generate_text(9), "xx", "web"),
        (None, None, None, None),
        (-(2**63), "12 + 34 = 46 \U0001f600", "xx", "web"),
        (2**63 - 1, generate_text(1), "xx", "web"),
    ]


def edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `edge_case_rows` with extra columns that collide with internal names."""
    extra_columns = [F.lit("mine").alias(name) for name in CLASHING_COLUMNS]
    return create_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA).select(
        "*", *extra_columns
    )
