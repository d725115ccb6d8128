import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.helpers import get_physical_plan
from tests.llm.corpus import documents, generate_text, run_report, generate_varied_texts
from tillhouse.llm import licenses
from tillhouse.llm.license_templates import NOTICES, Template
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.queries import license_report

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def collect_license_matches(spark, texts, templates):
    return (
        scan_licenses(documents(spark, texts), templates)
        .toArrow()
        .sort_by("doc_id")["matches"]
        .to_pylist()
    )


def test_license_name_detection_matches_naive_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "Public-License",
        "license",
        "MIT",
        "mİt",
        "apache",
        "cc",
        "BY",
        "cc_by",
        "by\u00a0",
    ]
    texts = [
        *generate_varied_texts(20),
        *(" ".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(300)),
    ]
    texts.append(f"{generate_text(rng, 30_000)} cc by cc by")
    for text, row in zip(
        texts, run_report(spark, license_report, tmp_path, texts), strict=True
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for name, label in LICENSE_NAMES.items()
            for start in range(len(words))
            if words[start : start + name.count(" ") + 1] == name.split()
        ]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            (min(matches)[0], max(matches)[0]) if matches else (None, None)
        )
        assert set(labels) <= set(row["labels"].split(",")) and row["score"] == float(
            bool(row["labels"])
        )


def test_each_notice_matches_only_its_own_template(spark):
    doc_matches = collect_license_matches(
        spark, [f"one two /* {notice.text} */ three" for notice in NOTICES], NOTICES
    )
    actual = [
        [(match["label"], match["start"], match["score"]) for match in matches]
        for matches in doc_matches
    ]
    assert actual == [[(notice.label, 2, 1)] for notice in NOTICES]


def test_fuzzy_match_merges_nearby_diagonals_to_tolerate_edits(spark):
    words = [f"w{n}" for n in range(40)]
    edited = [*words[:12], "x", "y", "z", *words[12:25], *words[27:]]
    with_large_gaps = [
        *words[:13],
        *["x"] * 20,
        *words[13:26],
        *["x"] * 20,
        *words[26:],
    ]
    texts = [
        " ".join(tokens)
        for tokens in (edited, with_large_gaps, words * 2, words[::-1], words[:20])
    ]
    doc_matches = collect_license_matches(
        spark, texts, [Template("own", " ".join(words))]
    )
    spans = [
        [(match["start"], match["end"], match["score"]) for match in matches]
        for matches in doc_matches
    ]
    assert spans == [[(0, 41, 38 / 41)], [], [(0, 40, 1), (40, 80, 1)], [], []]


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(licenses, "_gram_hash", lambda size: lit(size).cast("long"))
    doc_matches = collect_license_matches(
        spark,
        ["some other words", "the MIT license"],
        [Template("mit", "MIT License", verbatim=True)],
    )
    assert [[match["start"] for match in matches] for matches in doc_matches] == [
        [],
        [1],
    ]


def test_duplicate_rows_have_independent_match_counts(spark):
    rows = [(1, "cc by")] * 3 + [
        (1, "mit license cc by"),
        (None, None),
        (None, None),
        (None, "cc by"),
    ]
    counts_df = scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).select("doc_id", F.size("matches"))
    assert Counter(map(tuple, counts_df.collect())) == {
        (1, 1): 3,
        (1, 2): 1,
        (None, 0): 2,
        (None, 1): 1,
    }


def test_plan_has_one_file_scan_and_no_python_udfs_or_cross_joins(spark, data_root):
    plan = get_physical_plan(license_report(spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan") == 1
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
