"""Quality rules that reject texts that are too short or too repetitive.

A word-level suffix array makes identical passages adjacent. Its longest common prefix (LCP)
intervals identify the maximal repeats, regardless of length or distance, and their spans are then merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    sequence_indices,
    reduce_sequences,
    find_true_runs,
    to_struct_lists,
)
from tillhouse.llm.workers import Fields, map_texts

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW_WORDS = 3

_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat long,
    repeat_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Quality thresholds that a text must meet. All bounds are inclusive."""

    min_words: int = 50
    # Maximum percentage of words that are part of a repeated trigram.
    max_window_percent: int = 50
    # Shorter repeats are treated as common phrases and excluded from the covered fraction.
    min_repeat_words: int = 10
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200


def repetition_quality(
    text: Column | str, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct with repetition metrics for the full text and whether it passes ``rules``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts the
    characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in repeated trigrams. ``base_failed`` is true if the text fails
    ``min_words`` or ``max_window_percent``. ``repeat_spans`` holds the word ranges covered by long repeats
    (including first and overlapping occurrences), and ``covered_fraction`` is the fraction of words in those
    ranges. ``longest_repeat`` is measured in words. ``kept`` is true if all rules pass.
    Null or empty text has all-zero metrics and is not kept.
    """
    return map_texts(text, lambda texts: _assess(texts, rules), _RESULT_SCHEMA)


def _assess(texts: pa.Array, rules: RepetitionRules) -> Fields:
    data, byte_offsets = flatten_bytes(texts)
    word_mask = ~_IS_SPACE.take(data)
    starts, ends, offsets = find_true_runs(word_mask, byte_offsets)
    word_ids = (
        to_binary_array(data[word_mask], lengths_to_offsets(ends - starts))
        .dictionary_encode()
        .indices.to_numpy()
    )
    n_words = np.diff(offsets)

    repeat_lengths = compute_repeat_lengths(word_ids, offsets)
    n_repeat_words = reduce_sequences(
        np.add, _build_repeat_mask(repeat_lengths, _WINDOW_WORDS), offsets
    )
    repeat_mask = _build_repeat_mask(repeat_lengths, rules.min_repeat_words)
    covered_fraction = reduce_sequences(np.add, repeat_mask, offsets) / np.maximum(
        n_words, 1
    )
    longest_repeat = reduce_sequences(np.maximum, repeat_lengths, offsets)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_window_percent * n_words
    )

    span_starts, span_ends, span_offsets = find_true_runs(repeat_mask, offsets)
    text_starts = offsets[sequence_indices(span_offsets)]
    return {
        "n_words": n_words,
        "word_chars": reduce_sequences(
            np.add, word_mask & (data >> 6 != 0b10), byte_offsets
        ),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), byte_offsets)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat_words),
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
        "repeat_spans": to_struct_lists(
            span_offsets, start=span_starts - text_starts, end=span_ends - text_starts
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _build_repeat_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a boolean mask of the words inside a maximal repeat of at least ``min_length`` words."""
    # A repeat shorter than the one starting at the previous word is just its suffix, so it is not maximal.
    is_maximal = (repeat_lengths >= min_length) & (
        np.diff(repeat_lengths, prepend=0) >= 0
    )
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(np.where(is_maximal, positions + repeat_lengths, 0))
        > positions
    )


def compute_repeat_lengths(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest passage starting at each word that also occurs elsewhere in the same text.

    This is the depth of the innermost LCP interval containing the suffix that starts at the word.
    """
    # Give each text a disjoint alphabet and terminate it with a unique sentinel.
    text_indices = np.arange(len(offsets) - 1)
    symbols = np.insert(
        sequence_indices(offsets) << 32 | (word_ids + 1),
        offsets[1:],
        text_indices << 32,
    )
    suffixes, lcp = build_suffix_array(symbols)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    return np.delete(lengths, offsets[1:] + text_indices)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int32)
    unsorted, keys = np.arange(size), symbols
    levels = []
    while len(unsorted):
        order = np.argsort(keys)
        suffixes[unsorted] = reordered = suffixes[unsorted[order]]
        is_tied = np.diff(keys[order], prepend=-1) == 0
        ranks[reordered] = np.maximum.accumulate(np.where(is_tied, 0, unsorted))
        prefix_length = 1 << len(levels)
        levels.append((prefix_length, ranks.copy(), unsorted[is_tied].astype(np.int32)))

        unsorted = unsorted[is_tied | np.roll(is_tied, -1)]
        keys = (
            ranks[suffixes[unsorted]].astype(np.int64) << 32
            | ranks[suffixes[unsorted] + prefix_length]
        )

    lcp = np.zeros(size, np.int64)
    for prefix_length, ranks, tied in reversed(levels):
        current_lcp = lcp[tied]
        lcp[tied] += prefix_length * (
            ranks[suffixes[tied - 1] + current_lcp]
            == ranks[suffixes[tied] + current_lcp]
        )
    return suffixes, lcp
