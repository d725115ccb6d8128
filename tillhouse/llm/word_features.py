"""Split texts into words and compute hashed whole-word and prefix features."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    bounded_slices,
    flatten_code_points,
    lengths_to_offsets,
    find_true_runs,
)

# Prefixes approximate stemming, so that word forms missing from the labelled data are still recognized.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8, 10)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words in a batch of texts. Words that match case-insensitively share an ID in ``forms``."""

    # Code point offsets relative to the text containing the word. Ends are exclusive.
    starts: np.ndarray
    ends: np.ndarray
    # Each text's offset into the per-word arrays.
    offsets: np.ndarray
    forms: np.ndarray
    # For each word form, the whole-word hash and one hash per prefix length (0 if the word is too short).
    features: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words, defined as runs of Unicode letters, marks and numbers."""
    code_points, text_offsets = flatten_code_points(texts)
    normalized = _normalize_code_points(code_points)
    starts, ends, offsets = find_true_runs(normalized > 0, text_offsets)

    # Prefix sums of a polynomial hash give any substring's hash in constant time.
    prefix_sums = np.zeros(len(normalized) + 1, np.uint64)
    powers = np.cumprod(np.full(len(normalized), _HASH_MULTIPLIER, np.uint64))
    np.cumsum(normalized * powers, out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_MULTIPLIER, -len(normalized), 2**64))

    def hash_substrings(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (
            (prefix_sums[end] - prefix_sums[start]) * powers[-1 - start] * inverse_power
        )

    forms, word_hashes = pd.factorize(hash_substrings(starts, ends))
    unique_indices = np.empty(len(word_hashes), np.int64)
    unique_indices[forms] = np.arange(len(forms))
    start = starts[unique_indices]
    end = ends[unique_indices]
    prefix_hashes = [
        hash_substrings(start, np.where(start + length <= end, start + length, start))
        for length in PREFIX_LENGTHS
    ]
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    starts = (starts - text_starts).astype(np.int32)
    ends = (ends - text_starts).astype(np.int32)
    return Words(
        starts, ends, offsets, forms, np.column_stack([~word_hashes, *prefix_hashes])
    )


def split_words_in_batches(texts: pa.Array, batch_bytes: int = 2**20) -> Words:
    """Run ``split_words`` in batches to limit working memory. ``texts`` must not be empty."""
    batches = [
        split_words(texts[rows])
        for rows in bounded_slices(pc.binary_length(texts).to_numpy(), batch_bytes)
    ]
    features = np.concatenate([batch.features for batch in batches])
    _, unique_indices, merged_form_ids = np.unique(
        features[:, 0], return_index=True, return_inverse=True
    )
    form_offsets = lengths_to_offsets([len(batch.features) for batch in batches])
    return Words(
        np.concatenate([batch.starts for batch in batches]),
        np.concatenate([batch.ends for batch in batches]),
        lengths_to_offsets(
            np.concatenate([np.diff(batch.offsets) for batch in batches])
        ),
        np.concatenate(
            [
                merged_form_ids[offset + batch.forms]
                for offset, batch in zip(form_offsets, batches)
            ]
        ),
        features[unique_indices],
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase word characters and map all other code points to 0."""
    table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    table[code_points] = 1
    for code in np.flatnonzero(table).tolist():
        table[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in "LMN"
            else 0
        )
    return table.take(code_points)
