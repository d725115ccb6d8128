"""Cache tokenization results so that each distinct word in a partition is encoded only once."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import to_binary_array, flatten_bytes

TOKEN_ID = np.dtype("<i4")

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Punctuation, excluding characters used in special tokens such as <|end_of_text|>.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))
# UTF-8 lead bytes that never start whitespace. Excludes controls and the blocks with whitespace in U+0085 to U+3000.
_STARTS_WORD = np.arange(256) > 0x20
_STARTS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_BYTES_PER_ENTRY = 130


class ChunkEncoder:
    """Encodes texts in chunks and caches each chunk's token IDs.

    A chunk starts at the whitespace character before a word, or at a punctuation mark after a letter.
    Results are exact for tokenizers that always split at those boundaries. ``encode`` maps a list of chunks
    to their token IDs as raw bytes. The cache is cleared once it exceeds ``max_cache_bytes``.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[bytes]],
        max_cache_bytes: int = 96 * 2**20,
    ) -> None:
        self._encode = encode
        self._memory_bytes = max_cache_bytes
        self._known: dict[str, bytes] = {}
        self._used_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the flattened token IDs and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary[space_indices] = _IS_SPACE.take(
            data[space_indices]
        ) & _STARTS_WORD.take(data[space_indices + 1])
        before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
        is_boundary[before_punctuation + 1] = _IS_LETTER.take(data[before_punctuation])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        id_bytes, id_offsets = flatten_bytes(
            self._ids_of(distinct_chunks).take(chunks.indices)
        )
        return (
            id_bytes.view(TOKEN_ID),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize,
        )

    def _ids_of(self, chunks: list[str]) -> pa.Array:
        if self._used_bytes > self._memory_bytes:
            self._known, self._used_bytes = {}, 0
        cache = self._known
        if misses := [chunk for chunk in chunks if chunk not in cache]:
            ids = self._encode(misses)
            cache.update(zip(misses, ids))
            self._used_bytes += (
                _BYTES_PER_ENTRY * len(misses)
                + sum(map(len, misses))
                + sum(map(len, ids))
            )
        return pa.array([cache[chunk] for chunk in chunks], pa.binary())
