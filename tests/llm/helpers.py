"""Helpers that build small DataFrames for the corpus tests. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row text_hash block lane count start spans label score kept host _word before".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "Two  Words",
    "ÉCOLE École ecole İ 😀\x0bß\x1cend\r\n",
    "﻿a\x00b <|endoftext|> it's 1234",
    "x" * 5000,
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_MAP) if lower else text
    )


def table(spark: SparkSession, rows, **types: pa.DataType) -> DataFrame:
    """Create a DataFrame with the given schema, plus extra columns to expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in types
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Enumerate texts, adding edge-case and long texts, a duplicate row, and duplicate/null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(-77, 30_000)]))
    return [*rows, rows[0], (1, prose(-78)), (None, prose(-79)), (-(2**62), prose(-80))]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
