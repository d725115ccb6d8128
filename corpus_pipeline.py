"""Pipeline that filters, deduplicates, redacts and packs raw documents into training data.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, whose labelled
documents are used to train the two filter models. All stages except the last preserve the input schema.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.queries import (
    build_document_pieces,
    build_language_model,
    read_documents,
    build_toxicity_model,
)
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import TOXIC_SCORE
from tillhouse.scratch import materialize

# Set below 0.5 to retain documents with long quotations in a second language.
MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null texts, empty texts and duplicate rows are kept."""
    return docs.where(
        build_toxicity_model(spark, sf_dir).assess("text")["score"] < TOXIC_SCORE
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts with no letters.

    Duplicate rows are treated identically. If the corpus has no language labels, any text with a letter is kept.
    """
    model = build_language_model(spark, sf_dir)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are kept; clean rows are unchanged."""
    redacted = redact_secrets("text")
    updates = {
        "text": coalesce(redacted, "text"),
        "n_chars": coalesce(length(redacted), "n_chars"),
    }
    return docs.withColumns(
        {name: value for name, value in updates.items() if name in docs.columns}
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a training sequence.

    A null or empty text is packed as a single EOS token. Duplicate rows are packed separately.
    """
    return pack_pieces(build_document_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
