"""Detect license names and notices in documents by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to the template n-grams. Every hit votes for a
diagonal: its position in the document minus its position in the template. An exact copy of a notice
puts its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    isnotnull,
    lag,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.license_templates import TEMPLATES, Template

GRAM_WORDS = 4

# A word is a sequence of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# N-gram size for templates shorter than GRAM_WORDS.
_SHORT_GRAM_WORDS = 2
_MAX_TEMPLATE_CHARACTERS = 10_000_000
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    max_drift: int = 8,
) -> DataFrame:
    """Scan the full text of each row of ``docs`` and return ``doc_id``, ``n_words`` and sorted ``matches``.

    Each match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``template`` (an index into
    ``templates``), ``label`` and ``score`` (matching words divided by the greater of the template and span
    lengths). License names must score 1 and notices at least ``min_score``. Up to ``max_drift`` words may be
    inserted or deleted at any one position. When notices overlap, only the best match is kept, with ties
    going to the earlier template.

    ASCII case and punctuation are ignored. Null or empty text has no words and no matches.
    Duplicate rows and null IDs are preserved. Only hits are shuffled, never the document text.
    """
    index = _build_template_index(docs.sparkSession, templates, min_score, max_drift)
    spans = _verify_spans(_merge_diagonals(_count_diagonal_votes(docs, index)))
    match = struct(
        "start",
        "end",
        col("template.number").alias("template"),
        "template.label",
        "score",
    )
    scanned = (
        _flag_best_matches(spans)
        .groupBy(_DOCUMENT_COLUMNS)
        .agg(
            sort_array(collect_list(when(col("best"), match))).alias("matches"),
            expr("sum(votes) FILTER (WHERE template IS NULL)").alias("copies"),
        )
    )
    return _repeat_rows(scanned, "copies").select("doc_id", "n_words", "matches")


def _extract_words(text: str) -> Column:
    non_null_text = coalesce(col(text).cast("string"), lit(""))
    return regexp_extract_all(
        translate(non_null_text, string.ascii_uppercase, string.ascii_lowercase),
        lit(_WORD_PATTERN),
        0,
    )


def _explode_ngrams(rows: DataFrame, *kept: str | Column) -> DataFrame:
    """Explode ``text`` into one ``position`` and ``gram`` per starting word. Text with no words still yields one row."""
    shifted_words = [
        F.slice("words", shift + 1, size("words")).alias(f"w{shift}")
        for shift in range(GRAM_WORDS)
    ]
    with_words = rows.select(*kept, _extract_words("text").alias("words"))
    return with_words.withColumn("n_words", size("words").cast("long")).select(
        *with_words.columns[:-1],
        "n_words",
        posexplode_outer(arrays_zip(*shifted_words)).alias("position", "gram"),
    )


def _gram_hash(gram_size: int) -> Column:
    return xxhash64(lit(gram_size), *(f"gram.w{i}" for i in range(gram_size)))


def _slice_gram_words(gram_size: Column) -> Column:
    return F.slice(array(*(f"gram.w{i}" for i in range(GRAM_WORDS))), 1, gram_size)


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], min_score: float, max_drift: int
) -> DataFrame:
    """Return one row per template n-gram, with its ``hash``, ``offset``, ``expected`` words and ``template``."""
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates are broadcast, and may hold {_MAX_TEMPLATE_CHARACTERS:,} characters in all"
        )
    schema = pa.schema(
        {
            "number": pa.int32(),
            "label": pa.string(),
            "text": pa.string(),
            "verbatim": pa.bool_(),
        }
    )
    template_table = pa.Table.from_pylist(
        [{"number": n, **template._asdict()} for n, template in enumerate(templates)],
        schema,
    )
    is_short = col("n_words") < GRAM_WORDS
    gram_size = when(is_short, _SHORT_GRAM_WORDS).otherwise(GRAM_WORDS)
    template = struct(
        "number",
        "label",
        "verbatim",
        col("n_words").alias("length"),
        gram_size.alias("gram_words"),
        expr(f"IF(verbatim, 0, least({max_drift}, n_words DIV 2))").alias("drift"),
        when(col("verbatim"), 1.0).otherwise(min_score).alias("min_score"),
    )
    ngrams = _explode_ngrams(
        spark.createDataFrame(template_table), "number", "label", "verbatim"
    )
    return ngrams.where(col("position") + gram_size <= col("n_words")).select(
        when(is_short, _gram_hash(_SHORT_GRAM_WORDS))
        .otherwise(_gram_hash(GRAM_WORDS))
        .alias("hash"),
        col("position").alias("offset"),
        _slice_gram_words(gram_size).alias("expected"),
        template.alias("template"),
    )


def _count_diagonal_votes(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Count votes by document, template and diagonal, and collect the template offsets whose words match exactly.

    Each row of ``docs`` also emits one sentinel vote with a null template, so it is retained without a second scan.
    """
    hashes = [_gram_hash(_SHORT_GRAM_WORDS), _gram_hash(GRAM_WORDS)]
    join_keys = when(col("position") > 0, array(*hashes)).otherwise(
        array(*hashes, lit(None))
    )
    ngrams = _explode_ngrams(docs, "doc_id", xxhash64("text").alias("text_hash"))
    hits = (
        ngrams.withColumn("hash", explode_outer(join_keys))
        .join(broadcast(index), "hash", "left")
        .where("offset IS NOT NULL OR hash IS NULL")
    )
    is_exact_match = _slice_gram_words(col("template.gram_words")) == col("expected")
    return hits.groupBy(
        *_DOCUMENT_COLUMNS, "template", expr("position - offset").alias("diagonal")
    ).agg(
        F.count("*").alias("votes"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        collect_set(when(is_exact_match, col("offset"))).alias("offsets"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals into one candidate span while each gap is within the template's allowed drift."""
    window = Window.partitionBy(_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    is_same_candidate = (lag("template").over(window) == col("template")) & (
        gap <= col("template.drift")
    )
    return (
        diagonals.withColumn("opens", ~is_same_candidate.eqNullSafe(True))
        .withColumn("candidate", count_if("opens").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "candidate")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first").cast("long").alias("start"),
            F.max(expr("last + template.gram_words")).cast("long").alias("end"),
            array_distinct(flatten(collect_list("offsets"))).alias("offsets"),
        )
    )


def _verify_spans(candidates: DataFrame) -> DataFrame:
    """Score and filter spans by their exactly matching template words, so hash collisions do not count as matches."""
    matched_positions = expr(
        "transform(offsets, offset -> sequence(offset, offset + template.gram_words - 1))"
    )
    return (
        candidates.withColumn(
            "agreeing", size(array_distinct(flatten(matched_positions)))
        )
        .withColumn(
            "score",
            col("agreeing") / greatest("template.length", col("end") - col("start")),
        )
        .where("template IS NULL OR score >= template.min_score")
    )


def _flag_best_matches(spans: DataFrame) -> DataFrame:
    """Set ``best`` on every name and on the top notice in each overlapping group, since related licenses share text."""
    position_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "verbatim").orderBy(
        "start", "candidate"
    )
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "verbatim", "run").orderBy(
        expr("agreeing * score").desc(), "candidate"
    )
    return (
        spans.withColumn("verbatim", col("template.verbatim"))
        .withColumn("opens", col("start") >= coalesce(prev_max_end, lit(0)))
        .withColumn("run", count_if("opens").over(position_window))
        .withColumn(
            "best",
            isnotnull("verbatim")
            & (col("verbatim") | (row_number().over(rank_window) == 1)),
        )
    )


def _repeat_rows(rows: DataFrame, count: str, batch_size: int = 2**16) -> DataFrame:
    """Repeat each row ``count`` times. Exploding in two stages keeps the arrays small for large counts."""
    batches = rows.withColumn(
        "left", explode(expr(f"sequence({count}, 1L, -{batch_size}L)"))
    )
    return batches.withColumn(
        "copy", explode(expr(f"sequence(1L, least(`left`, {batch_size}L))"))
    )
