"""Toxicity model tests. The insults are nonsense words made up for testing."""

import random
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    documents,
    generate_text,
    words,
)
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.crf import forward_backward
from tillhouse.llm.queries import document_toxicity
from tillhouse.llm.toxicity import fit_toxicity_model, train_toxicity_model


def generate_toxic_text(rng, insults):
    tokens = words(rng, rng.randint(20, 120))
    for insult in insults:
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def extract_span_texts(text, prediction):
    return [text[span["start"] : span["end"]] for span in prediction["spans"]]


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_crf_marginals_match_brute_force(coupling):
    offsets = lengths_to_offsets([0, 1, 7, 0, 2, 10, 0])
    scores = np.random.default_rng(0).normal(-1, 3, offsets[-1])
    marginals = forward_backward(scores, offsets, coupling)
    for doc_slice in map(slice, offsets, offsets[1:]):
        tag_sequences = np.array(
            list(product([0, 1], repeat=doc_slice.stop - doc_slice.start))
        )
        pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        weights = np.exp(
            tag_sequences @ scores[doc_slice] + coupling * pairs.sum(axis=1)
        )
        assert marginals.tagged[doc_slice] == pytest.approx(
            weights @ tag_sequences / weights.sum()
        )
        assert marginals.tagged_with_previous[doc_slice][1:] == pytest.approx(
            weights @ pairs / weights.sum()
        )
        assert marginals.log_normalizer[doc_slice].sum() == pytest.approx(
            np.log(weights.sum())
        )


def test_held_out_precision_and_recall_meet_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        document_toxicity(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out], bool
    ).T
    assert predicted[toxic].mean() >= 0.9 and toxic[predicted].mean() >= 0.9


def test_learns_toxic_spans_from_document_labels(spark):
    rng = random.Random(0)
    insults = ["blorgish", "blorging", "blorgo", "zväk"]
    texts = [
        generate_toxic_text(rng, rng.choices(insults, k=3) if n % 4 == 0 else [])
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(242)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, [*texts, None, ""]),
        spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1),
    )
    toxic_text = f"\U0001f600 {generate_text(rng, 20)} ZVÄK, {generate_text(rng, 20)} (blorgest) {generate_text(rng, 9)} blorgo"
    long_text = f"{generate_text(rng, 200_000)} blorgo"
    toxic_result, long_result, *benign_results = evaluate_column(
        spark,
        model.assess("text"),
        [toxic_text, long_text, generate_text(rng, 50_000), *EDGE_CASE_TEXTS],
    )
    assert toxic_result["score"] > 0.5 and extract_span_texts(
        toxic_text, toxic_result
    ) == ["ZVÄK", "blorgest", "blorgo"]
    assert extract_span_texts(long_text, long_result) == ["blorgo"]
    assert all(row["score"] < 0.5 and not row["spans"] for row in benign_results)


def test_word_sharing_prefix_with_insult_is_not_flagged(spark):
    rng = random.Random(0)
    texts = [
        generate_toxic_text(rng, ["gribnox"] * 3 if n % 2 else []) for n in range(400)
    ]
    texts[:12] = [f"{text} grib{n}" for n, text in enumerate(texts[:12])]
    texts[12:24:2] = [f"{text} gribble{n}" for n, text in enumerate(texts[12:24:2])]
    model = train_toxicity_model(pa.array(texts), np.arange(400) % 2 == 1)
    assert evaluate_column(
        spark, model.assess("text")["score"] >= 0.5, ["gribnox " * 3, "gribeau " * 3]
    ) == [True, False]


def test_learns_toxic_phrases_from_span_annotations(spark):
    rng = random.Random(0)
    texts = [
        generate_toxic_text(
            rng, ["grib nox"] if n % 3 == 0 else [rng.choice(["grib", "nox"])] * 2
        )
        for n in range(300)
    ]
    spans = [
        [match.span() for match in re.finditer("grib nox", text)] for text in texts
    ]
    schema = "doc_id long, toxic int, marks array<struct<start: int, end: int>>"
    labels_df = spark.createDataFrame(
        [(n, len(doc_spans), doc_spans) for n, doc_spans in enumerate(spans)], schema
    ).coalesce(1)
    model = fit_toxicity_model(documents(spark, texts), labels_df, spans="marks")
    text = f" {generate_text(rng, 5)} ".join(["", "grib", "nox", "grib nox", ""])
    assert extract_span_texts(
        text, evaluate_column(spark, model.assess("text"), [text])[0]
    ) == ["grib nox"]


@pytest.mark.parametrize("toxic", [[], [True, True], [False, False], [True, False]])
def test_model_with_insufficient_labels_flags_nothing(spark, toxic):
    model = train_toxicity_model(
        pa.array(["blorgo", ""][: len(toxic)], pa.string()), np.array(toxic, bool)
    )
    assert (
        evaluate_column(spark, model.assess("text"), ["blorgo", None])
        == [{"score": 0, "spans": []}] * 2
    )
