import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import evaluate_column, run_report, generate_varied_texts
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.queries import repetition_report
from tillhouse.llm.repetition import (
    compute_repeat_lengths,
    repetition_quality,
    build_suffix_array,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=40)


def count_words_in_duplicate_ngrams(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
    )


@settings(database=None, deadline=None)
@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_array = [
        0,
        *(
            len(commonprefix([symbols[a:], symbols[b:]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]
    assert [array.tolist() for array in build_suffix_array(np.array(symbols))] == [
        suffix_array,
        lcp_array,
    ]


@settings(database=None, deadline=None)
@given(st.lists(SEQUENCES, min_size=1, max_size=4))
def test_repeats_do_not_cross_document_boundaries(texts):
    expected = [
        max(
            (
                len(commonprefix([text[a:], text[b:]]))
                for b in range(len(text))
                if b != a
            ),
            default=0,
        )
        for text in texts
        for a in range(len(text))
    ]
    word_ids = np.array(sum(texts, []), np.int32)
    assert (
        compute_repeat_lengths(
            word_ids, lengths_to_offsets([len(text) for text in texts])
        ).tolist()
        == expected
    )


def test_repetition_metrics_match_naive_counts(spark, tmp_path):
    texts = generate_varied_texts()
    for text, row in zip(
        texts, run_report(spark, repetition_report, tmp_path, texts), strict=True
    ):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [
            line
            for line in (text or "").split("\n")
            if re.search(r"[^\x20\x09-\x0D]", line)
        ]
        num_repeated_words = count_words_in_duplicate_ngrams(words, 3)
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": num_repeated_words,
            "base_failed": len(words) < 50
            or 100 * num_repeated_words > 50 * len(words),
            "covered_fraction": count_words_in_duplicate_ngrams(words, 10)
            / max(len(words), 1),
        }
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])


def test_quality_thresholds_at_boundary_values(spark):
    def build_text(passage_length, num_unique_words):
        passage = [f"p{n}" for n in range(passage_length)]
        return " ".join(
            [*passage, *(f"w{n}" for n in range(num_unique_words)), *passage]
        )

    cases = [(0, 50), (0, 49), (20, 60), (20, 59), (200, 1000), (201, 1000)]
    results = evaluate_column(
        spark, repetition_quality("text"), [build_text(*case) for case in cases]
    )
    assert [row["kept"] for row in results] == [True, False] * 3
    assert [row["base_failed"] for row in results] == [
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert results[2]["repeat_spans"] == [
        {"start": 0, "end": 20},
        {"start": 80, "end": 100},
    ]
    assert results[5]["longest_repeat"] == 201
