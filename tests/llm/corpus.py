"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from loglens.llm.queries import SCHEMAS
from tests.helpers import to_multiset, create_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "en": ["the", "ing", "sh", "ou", "er", "wh", "ly", "st", "and", "ea"],
    "de": ["sch", "ung", "ein", "ü", "keit", "ie", "ver", "ch", "ß", "au"],
    "ru": ["ст", "но", "ва", "ли", "ко", "ый", "пр", "ен", "то", "жд"],
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "anchor",
    "block",
    "bucket",
    "check",
    "component_id",
    "contaminated",
    "cuts",
    "host",
    "kept",
    "key",
    "lang_pred",
    "leaks",
    "n_links",
    "n_words",
    "node",
    "origin",
    "owner",
    "page",
    "pieces",
    "pii",
    "rank",
    "removed",
    "row",
    "rule",
    "runs",
    "Score",
    "secrets",
    "segments",
    "size",
    "spans",
    "ticket",
    "turns",
    "weight",
    "_block",
    "_fields",
    "_salt",
    "_key",
    "with.dot",
]


def generate_text(seed, n_words, language="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text("long", 120_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34",
    "\x00 \x00",
    "naïve 😀 café\u00a0noir",
    "a\n\na\r\na",
    LONG_TEXT,
]


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs or from plain texts, which use their index as ``doc_id``."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, pairs, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_by_doc_id(df, column):
    """Collect the values of one column, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def assert_matches_sql(result, data_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(query)
        assert result.columns == expected.columns
        assert to_multiset(result.collect()) == to_multiset(expected.fetchall())
