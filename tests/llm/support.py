"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key text_hash row key label score size node length position piece spans seed words "
    "place kept count content address token shingles group turn start sequence_id offset"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the words at the given positions."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty or very long text, null or extreme ids, and duplicate rows and ids."""
    duplicate_text = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "ONE"),
        (6, "É two\u00a0words 漢字 🙂 \x00"),
        (7, "é two\u00a0words 漢字 🙂 \x00"),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, duplicate_text.upper()),
        (10, generate_text(2, 40)),
        (10, generate_text(3, 40)),
        (None, duplicate_text),
        (None, generate_text(4, 40)),
        (None, None),
        (-(2**63), generate_text(5, 30)),
        (2**63 - 2, generate_text(5, 30)),
        (11, "x" * 70_000),
        (12, generate_text(6, 250_000) + " " + generate_text(2, 40)),
        (13, generate_text(7, 50)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to test for name collisions."""
    return (
        table(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x")))
    )
