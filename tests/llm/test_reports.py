"""Edge-case tests for all reports and the corpus pipeline. Toxic terms and credentials are synthetic."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import collect_row_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text, write_corpus
from tillhouse.llm import queries
from tillhouse.scratch import materialize

REPORTS = [
    queries.document_languages,
    queries.document_toxicity,
    queries.bpe_round_trip,
    queries.packing_layout,
    queries.secret_report,
    queries.repetition_report,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.license_report,
    queries.token_count_report,
]
CONFLICTING_COLUMNS = "score held_out ids start length words hash count rank row vector fingerprint".split()


def labelled_documents():
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), k=150)
    texts = [
        f"{generate_text(rng, 80, lang)}{' blorgo and zvak' * (n % 5 == 0)}"
        for n, lang in enumerate(languages)
    ]
    docs = [
        (n, text, lang, "web", len(text))
        for n, (text, lang) in enumerate(zip(texts, languages))
    ]
    return docs, [(n, int(n % 5 == 0)) for n in range(len(docs))]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_returns_one_result_per_edge_case_row(spark, tmp_path, report):
    docs = [
        (n, text, "en" if n % 2 else None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs += [
        docs[0],
        docs[6],
        docs[6],
        (None, "no id", "de"),
        (None, None),
        (-(2**63), "x"),
        (2**63 - 1, "y"),
    ]
    labels = [(doc[0], [0, 1, None][n % 3]) for n, doc in enumerate(docs)]
    embeddings = [(doc[0], doc[1] and [len(doc[1]), 9.0] or None) for doc in docs]
    report_df = report(
        spark, write_corpus(tmp_path, docs, labels, embeddings, CONFLICTING_COLUMNS)
    )
    assert Counter(report_df.toArrow().column(0).to_pylist()) == Counter(
        doc[0] for doc in docs
    )


@pytest.mark.parametrize(
    "report", [*REPORTS, corpus_pipeline.run], ids=lambda report: report.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def assign_fold(doc_id, num_folds):
        return zlib.crc32(b"%d" % doc_id) % num_folds

    docs, labels = labelled_documents()
    relabelled_docs = [
        (n, text, "xx" if assign_fold(n, 3) == 1 else lang, "other")
        for n, text, lang, *_ in docs
    ]
    flipped_labels = [
        (n, 1 - toxic if assign_fold(n, 5) == 0 else toxic) for n, toxic in labels
    ]
    corpora = [(docs, labels), (relabelled_docs, flipped_labels)]
    corpus_dirs = [
        write_corpus(tmp_path_factory.mktemp("corpus"), *tables) for tables in corpora
    ]
    for report in (queries.document_languages, queries.document_toxicity):
        assert collect_row_counts(report(spark, corpus_dirs[0])) == collect_row_counts(
            report(spark, corpus_dirs[1])
        )


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    docs, labels = labelled_documents()
    text_with_secret = f"{generate_text(random.Random(1), 50)} password=r2Vb8zQp4"
    dirty_docs = [
        (201, None),
        (202, ""),
        (203, "12 34"),
        (204, docs[1][1].replace(" ", "\n")),
        docs[2],
        (None, text_with_secret),
    ]
    corpus_dir = write_corpus(
        tmp_path, [*docs, *dirty_docs], labels, extra_columns=CONFLICTING_COLUMNS
    )

    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    id_counts = [Counter(row.doc_id for row in df.collect()) for df in stage_dfs]
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert (
        dropped_ids == [list(range(0, 150, 5)), [201, 202, 203], [2, 204], [], []]
        and id_counts[-1] == id_counts[-2]
    )
    redacted = text_with_secret.replace("password=r2Vb8zQp4", "[SECRET]")
    changed_rows = collect_row_counts(stage_dfs[4]) - collect_row_counts(stage_dfs[3])
    assert list(changed_rows) == [
        (
            None,
            redacted,
            None,
            None,
            len(redacted),
            *["extra"] * len(CONFLICTING_COLUMNS),
        )
    ]
