"""Builders for small corpora. All languages, insults and low-quality text are synthetic test data."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_arrow_table, make_df

TEXTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne", "shi", "ya", "ko"],
    "öl": ["öl", "brä", "sch", "ung", "tz", "ei", "pf", "ver"],
    "жи": ["жи", "ло", "вна", "ст", "ря", "ку", "де", "мы"],
}
INSULTS = ["blockhead", "dolt", "nitwit", "oaf", "numbskull", "dunce"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row repeat size count shingles digest draw label piece pool score features marks length copies".split()

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(random: Random, words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(words)
    )


def apply_random_edits(
    random: Random, text: str, n_edits: int, replacements: list[str] | None = None
) -> str:
    words = text.split()
    for index in random.sample(range(len(words)), n_edits):
        words[index] = (
            random.choice(replacements)
            if replacements
            else f"edit{random.randrange(10**6)}"
        )
    return " ".join(words)


def generate_toxic_text(random: Random, words: int, language: str = "ka") -> str:
    return apply_random_edits(
        random, prose(random, words, language), 2 + words // 50, INSULTS
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def make_df_with_conflicting_columns(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame with extra columns whose names could collide with an operator's internal columns."""
    df = make_df(spark, schema, rows)
    return df.withColumns(
        {
            name: lit(f"extra {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def apply_to_texts(spark, column_fn, texts) -> list:
    """Apply a column function to the texts and return the results in input order."""
    rows = (
        make_df_with_conflicting_columns(spark, TEXTS_SCHEMA, enumerate(texts))
        .select("doc_id", column_fn("text"))
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def write_corpus(folder: Path, **rows_by_table) -> str:
    """Write all corpus tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows_by_id(data_dir: str, name: str) -> dict[int, dict]:
    """Read a table into a dict of rows keyed by its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return {row[table.column_names[0]]: row for row in table.to_pylist()}
