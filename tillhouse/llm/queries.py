"""Predefined reports that apply each operator to a full table in a corpus directory.

The directory contains the ``documents``, ``labels`` and ``embeddings`` Parquet datasets. Tokenizer files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.grid_join import cluster_embeddings
from tillhouse.llm.language import LanguageModel, fit_language_model
from tillhouse.llm.license_templates import COMMON_NAMES, TEMPLATES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.packing import (
    SEQUENCE_LENGTH,
    JsonTokenizer,
    split_into_pieces,
    pack_pieces,
)
from tillhouse.llm.repetition import repetition_quality
from tillhouse.llm.secret_scan import LITERAL, SECRET_PATTERNS, find_secrets
from tillhouse.llm.simhash import simhash_groups
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import TOXIC_SCORE, ToxicityModel, fit_toxicity_model
from tillhouse.llm.transducer import PieceVocabulary
from tillhouse.tuning import estimate_size_bytes

END_OF_DOCUMENT_ID = 2

_MIN_BYTES_PER_TASK = 2 * 2**20

# DuckDB reference query for ``embedding_duplicates``, using an all-pairs comparison.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable AS a JOIN usable AS b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reachable (vec_id, lower_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, lower_id FROM reachable JOIN links USING (vec_id) WHERE lower_id < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(lower_id) AS component_id, min(lower_id) = vec_id AS kept
FROM reachable
GROUP BY vec_id
"""


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A single small file has only one row group, so it is repartitioned for parallelism."""
    docs = _read_table(spark, data_dir, "documents")
    n_partitions = estimate_size_bytes(docs) // _MIN_BYTES_PER_TASK
    is_single_small_file = (
        1 < n_partitions <= spark.sparkContext.defaultParallelism
        and len(docs.inputFiles()) == 1
    )
    return docs.repartition(n_partitions) if is_single_small_file else docs


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC32 of ``doc_id``, which other tools can reproduce. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_language_holdout() -> Column:
    return _in_fold(1, 3)


def build_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on two thirds of the documents."""
    return fit_language_model(
        _read_table(spark, data_dir, "documents").where(~_is_language_holdout())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging held-out documents for accuracy evaluation."""
    prediction = build_language_model(spark, data_dir).identify("text")
    return read_documents(spark, data_dir).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on four fifths of the labels."""
    labels = _read_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return fit_toxicity_model(_read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans, flagging held-out documents for accuracy evaluation."""
    prediction = build_toxicity_model(spark, data_dir).assess("text")
    return read_documents(spark, data_dir).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        prediction["score"].alias("score"),
        (prediction["score"] >= TOXIC_SCORE).cast("int").alias("predicted"),
        array_join(
            transform(
                prediction["spans"], lambda s: concat_ws(":", s["start"], s["end"])
            ),
            ",",
        ).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token IDs and decoded bytes, to audit tokenization."""
    tokenizer = ByteBpe.load(
        _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    encoded = read_documents(spark, data_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence, each with a checksum."""
    tokenizer = JsonTokenizer(
        _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"), by_word=True
    )
    pieces = split_into_pieces(docs, tokenizer.token_ids("text", END_OF_DOCUMENT_ID))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        build_document_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and spans of each kind of secret per document, without exposing the values.

    ``base_sha256`` hashes only the pattern-based findings, so it stays stable when name weights are tuned.
    """

    def format_findings(findings_sql: str) -> Column:
        return expr(
            f"array_join(transform({findings_sql}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
        )

    def count_findings(kind: str) -> Column:
        return expr(f"bigint(size(filter(findings, f -> f.kind = '{kind}')))").alias(
            f"n_{kind}"
        )

    scanned = read_documents(spark, data_dir).select(
        "doc_id", find_secrets("text").alias("findings")
    )
    return scanned.select(
        "doc_id",
        *map(count_findings, SECRET_PATTERNS),
        sha2(
            format_findings(f"filter(findings, f -> f.kind <> '{LITERAL}')"), 256
        ).alias("base_sha256"),
        format_findings("findings").alias("spans"),
        count_findings(LITERAL),
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics = read_documents(spark, data_dir).select(
        "doc_id", repetition_quality("text").alias("quality")
    )
    return metrics.select("doc_id", "quality.*").drop("repeat_spans")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster and whether it is kept as the representative."""
    return cluster_embeddings(_read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes. The base columns cover only the four most common names."""

    def format_labels(matches_column: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_column}.label")), ",")

    common_indices = [TEMPLATES.index(name) for name in COMMON_NAMES]
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(common_indices)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the training sequence length."""
    vocabulary = PieceVocabulary.load(
        _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    counts = read_documents(spark, data_dir).select(
        "doc_id", count_tokens("text", vocabulary).alias("size")
    )
    return counts.select(
        "doc_id", "size.*", (col("size.n_tokens") > SEQUENCE_LENGTH).alias("over_limit")
    )
