"""Helpers for building small test corpora. All texts are synthetic, including the edge cases."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two  words",
    "  It's   padded, isn't it?  ",
    "I'LL we've 'd 12345 3.14 -- ...",
    "<s></s><unk> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "Straße İstanbul \u212aelvin ſt e\u0301 \u0301x ΟΔΟΣ ﬁn",
    "a\u00a0b \u00a0 c\u2003 d \u3000e\u0085 f\x1c\x1f g\x0b\x0ch ▁i \u200b\ufeff",
    "日本語の文 привет \U0001f600\U0001f44d\U0001f3fd \U0010ffff\ufffd",
    "nul\x00byte \x7f",
    "same line\nsame line\n\n\nsame line\r\n# | <b> & 50% *",
    "a" * 3001,
    " " * 1000 + "x",
    "ha " * 2000,
]

SYLLABLES = {
    "de": ["sch", "ein", "ung", "keit", "ü", "tz", "ber", "ach"],
    "en": ["th", "ing", "ou", "ea", "wh", "ly", "ed", "sh"],
    "fr": ["eau", "é", "oi", "que", "ment", "è", "ier", "aux"],
}

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def generate_varied_texts(num_random_texts: int = 150) -> list[str | None]:
    """Return the edge-case texts, random combinations of their fragments, and one text longer than a task's slice."""
    rng = random.Random(0)
    fragments = [
        text[start : start + rng.randint(1, 6)]
        for text in EDGE_CASE_TEXTS[2:-3]
        for start in range(len(text))
    ]
    fragments += [
        syllable for syllables in SYLLABLES.values() for syllable in syllables
    ] * 8 + [" "] * 80
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 120)))
        for _ in range(num_random_texts)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, generate_text(rng, 200_000)]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def evaluate_column(
    spark: SparkSession, column: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate ``column`` for each text and return the results in input order."""
    return (
        documents(spark, texts)
        .select("doc_id", column)
        .toArrow()
        .sort_by("doc_id")
        .column(1)
        .to_pylist()
    )


def write_corpus(
    corpus_dir: Path,
    docs: Sequence[tuple] = (),
    labels: Sequence[tuple] = (),
    embeddings: Sequence[tuple] = (),
    extra_columns: Sequence[str] = (),
) -> str:
    """Write the documents, labels and embeddings tables as Parquet. Omitted trailing fields default to null."""
    tables = {
        "documents": (docs, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "embeddings": (embeddings, EMBEDDINGS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def run_report(
    spark: SparkSession, report, corpus_dir: Path, texts: Sequence[str | None]
) -> list[dict]:
    """Run ``report`` on a corpus built from ``texts`` and return its rows in input order."""
    return (
        report(spark, write_corpus(corpus_dir, list(enumerate(texts))))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )


def reference_component_ids(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using naive label propagation."""
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
