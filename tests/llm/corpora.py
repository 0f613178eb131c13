"""Small synthetic corpora and helpers for tests."""

from __future__ import annotations

import base64
import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from touchmark.definitions import build_sql_definition
from touchmark.llm.packing import SPLIT_PATTERN, Tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.org/ {page_id}\n", "é" * 500)
        for page_id in (-3, 2, 7)
    ),
    *((page_id, None, "x" * 999) for page_id in (10, 11)),
    *((page_id, "filedesc://x", None) for page_id in (20, 21)),
    (30, "", ""),
    (31, "http://example.org/", "\r\n\r\nHTTP/1.1\n\n" + "<p>long</p>" * 5000),
    (32, "http://example.org/" + "u" * 1_200_000, "<p>far away</p>"),
]
SYLLABLES = {
    "north": "sk jor ven ulf hav grim stad fjel".split(),
    "south": "la mi to ca ri ña pe zo".split(),
    "east": "ка ли мо ну жа ще вы др".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "id key place found hits language secrets position fingerprint draw words text_hash count Shard".split()


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate sentences in a synthetic language in which shorter words are more frequent."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + "." * (position % 9 == 0 or position == n_words)
        for position, word in enumerate(words, 1)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate ids."""
    rows = [
        (1, generate_text(1, 120), "north", "a"),
        (1, generate_text(1, 120), "north", "a"),
        (2, generate_text(2, 120, "south"), "south", None),
        (2, generate_text(3, 120, "east"), "east", "b"),
        (None, generate_text(4, 120), "north", "b"),
        (3, None, None, None),
        (4, "", "north", "a"),
        (5, " \t\r\n\v\f", None, "a"),
        (6, generate_text(5, 60_000), None, "a"),
        (7, "q" * 200_000, None, "c"),
        (8, "\ufeff😀 \0 İstanbul ÄÖ x", None, "c"),
        (None, None, None, None),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def reference_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_encoding(pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Build a reference tiktoken encoding from the default vocabulary."""
    lines = map(bytes.split, Tokenizer.load().rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def run_sql_definition_on_tables(name: str, **tables: DataFrame) -> pa.Table:
    """Run the named SQL definition against the given tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return pa.table(connection.sql(build_sql_definition(name)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
