"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re

from sectionqc.workspace import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "numbers spans count rate key first bits node salt bucket line text_hash stratum row part"
    " rejected_id shard rank slot n_words score kept version statistics lot"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t a \r\n",
    "\x00\x00",
    "é ß 漢字 😀",
    "x" * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghé", line: int = 12
) -> str:
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line]) for start in range(0, n_words, line)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, rng.randint(0, 2))
    return " ".join(words)


def make_documents(spark, texts, ids=None, langs=None, sources=None, partitions=3):
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    n_docs = len(texts)
    columns = (
        ids or range(n_docs),
        texts,
        langs or [None] * n_docs,
        sources or [None] * n_docs,
    )
    rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in zip(*columns)]
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return create_local_dataframe(spark, rows, schema).coalesce(partitions)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
