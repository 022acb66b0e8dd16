"""Small synthetic corpora for tests."""

import re
from collections.abc import Callable
from itertools import combinations
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "words version at row size start stop spans score label lot part shard block name identity kept id rank count "
    "fingerprint window length n_words bucket component path depth place number key"
).split()


def generate_text(seed: int, length: int, vocab_size: int = 5000) -> str:
    """Generate random words of two to four syllables with a long-tailed frequency distribution."""
    rng = Random(seed)
    syllables = "ka lo mi ne su ta vé rö bi do pa zu".split()
    word_ids = (11 + int(vocab_size ** rng.random()) for _ in range(length))
    word_syllables = (
        [syllables[word_id // 12**i % 12] for i in range(4) if word_id >= 12**i]
        for word_id in word_ids
    )
    return " ".join(map("".join, word_syllables))


def split(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def shingles(text: str | None, size: int) -> list[str]:
    """Return lowercased shingles of ``size`` words. A shorter text yields one shingle, or none if it has no words."""
    words = split(lower(text))
    return [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def components(values: dict, is_linked: Callable) -> dict:
    """Map each key to the smallest key in its connected component, using ``is_linked`` to compare all value pairs."""
    labels = {key: key for key in values}
    for left, right in combinations(values, 2):
        if labels[left] != labels[right] and is_linked(values[left], values[right]):
            merged_labels = labels[left], labels[right]
            labels = {
                key: min(merged_labels) if label in merged_labels else label
                for key, label in labels.items()
            }
    return labels


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, records) -> DataFrame:
    """Create a multi-partition ``doc_id, text, source`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, records).repartition(3)
    )


def write_tables(folder: Path, **tables) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


LONG_TEXT = generate_text(1, 30_000)

# Covers nulls in each column, empty and very long texts, unusual whitespace, a duplicate row and an ID with two texts.
EDGE_CASE_ROWS = [
    (-5, generate_text(2, 40), "a"),
    (900, None, "a"),
    (901, "", None),
    (902, " \t\n", "b"),
    (903, "One", "b"),
    (904, "\vÉtÉ İ\fK\r\n😀 \x00 x y ", "é"),
    (905, LONG_TEXT, None),
    (906, generate_text(3, 30), "a"),
    (906, generate_text(3, 30), "a"),
    (907, generate_text(3, 30), "b"),
    (907, generate_text(4, 50), "b"),
    (None, generate_text(2, 40), "a"),
    (2**62, generate_text(2, 40).upper(), "Z"),
]
