"""Synthetic corpora and pure-Python reference implementations of word tokenization."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bincard.llm.reports import COUNTING_TOKENIZER, MULTILINGUAL_RANKS, tokenizer_path
from tests.support import create_dataframe

TOKENIZER = tokenizer_path(COUNTING_TOKENIZER)
RANKS = tokenizer_path(MULTILINGUAL_RANKS)
SYLLABLES = ["ka", "lo", "mi", "ter", "an", "su", "Vor", "é", "ñu", "st", "ing", "ba"]
# Names that collide with the operators' internal columns, plus dotted and duplicate names that are hard to resolve.
CONFLICTING_COLUMNS = [
    "text_key",
    "found_id",
    "row",
    "count",
    "score",
    "repeats",
    "n_words",
    "ids",
    "_0",
    "a.b",
    "row",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicates, and different texts sharing an ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "İK ÉCOLE\u00a0x\u2003y 😀 漢字\x00z\x1c it's"),
        (9006, generate_text(9006, long_text_words)),
        (9007, "x" * 40_000),
        *[(9008, generate_text(9008, 70))] * 3,
        (9009, generate_text(1, 60)),
        (9009, generate_text(2, 60)),
        (None, generate_text(9010, 60)),
        (None, None),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame coalesced to three partitions, with extra columns to test name conflicts."""
    extra_cols = [
        lit(index).alias(name) for index, name in enumerate(CONFLICTING_COLUMNS)
    ]
    return (
        create_dataframe(spark, "doc_id long, text string", rows)
        .coalesce(3)
        .select("*", *extra_cols)
    )


def collect_retained_rows(result_df: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` from filtered :func:`documents` output, asserting the other columns are unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = result_df.collect()
    assert all(row[2:] == tuple(range(len(CONFLICTING_COLUMNS))) for row in rows)
    return [row[:2] for row in rows]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def plain_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))
