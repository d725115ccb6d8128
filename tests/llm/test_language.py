import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, evaluate_column, generate_text
from tillhouse.llm.language import UNDETERMINED, LanguageModel, fit_language_model
from tillhouse.llm.queries import document_languages


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60, lang), lang)
        for lang in rng.choices(list(SYLLABLES), [1, 20, 1], k=200)
    ]
    return spark.createDataFrame(
        [*rows, (None, "xx"), ("", "xx"), ("zzz", None)], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_windows=150, steps=100)


def test_identifies_language_of_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    rows = (
        document_languages(spark, corpus_dir)
        .join(spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 5_000, 'de')} {generate_text(rng, 150_000, 'fr')}",
        generate_text(rng, 20, "de"),
    ]
    predictions = evaluate_column(spark, model.identify("text"), texts)
    assert [row["language"] for row in predictions] == [
        "fr",
        "de",
    ] and 0.9 < predictions[0]["score"] < 0.98


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15", "\U0001f600"]
    assert model.languages == ("de", "en", "fr")
    for text, row in zip(texts, evaluate_column(spark, model.identify("text"), texts)):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            row["language"] in model.languages
            if has_letter
            else row == {"language": UNDETERMINED, "score": 0}
        )


def test_model_does_not_depend_on_partitioning(labelled, model):
    refitted_model = fit_language_model(
        labelled.repartition(3), max_windows=150, steps=100
    )
    assert all(
        np.array_equal(*pair)
        for pair in zip(refitted_model.parameters, model.parameters)
    )


@pytest.mark.parametrize(
    ("condition", "language"), [("false", UNDETERMINED), ("lang = 'de'", "de")]
)
def test_fit_handles_fewer_than_two_languages(spark, labelled, condition, language):
    prediction_col = fit_language_model(labelled.where(condition)).identify("text")
    assert evaluate_column(spark, prediction_col["language"], ["thing"]) == [language]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = tuple(rng.standard_normal((width, 256, 3)) for width in (2, 3, 4))
    model = LanguageModel(
        ("a", "b"), filters, 0.1 * rng.standard_normal((9, 2)), np.zeros(2)
    )
    batch = rng.integers(0, 256, (5, 128), np.uint8), rng.integers(0, 2, 5)
    for i, parameter in enumerate(model.parameters):
        loss, gradients = model.loss_and_gradients(*batch)
        delta = 1e-7 * rng.standard_normal(parameter.shape)
        parameter += delta
        assert model.loss_and_gradients(*batch)[0] - loss == pytest.approx(
            np.sum(gradients[i] * delta), rel=1e-3
        )
