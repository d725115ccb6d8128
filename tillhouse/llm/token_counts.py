"""Count tokens without materializing them, by running a transducer over all chunks of a text in parallel.

Each chunk defines a map from its entry state to its exit state and emitted token count.
Map composition is associative, so a prefix scan yields cumulative counts (Mytkowicz et al.,
"Data-Parallel Finite-State Machines", 2014).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tillhouse.llm.arrays import flatten_code_points, lengths_to_offsets
from tillhouse.llm.transducer import (
    END_OF_TEXT,
    START_STATE,
    CountingTransducer,
    PieceVocabulary,
)
from tillhouse.llm.workers import Fields, map_texts

# Prime, so that chunk boundaries hit every phase of a periodic text and all its states are discovered quickly.
_CHUNK_SIZE = 127
_LOOKBACK_LENGTH = 12
_CHUNKS_PER_SCAN = 2**14
_MOST_KEPT_STATES = 150_000


def count_tokens(text: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Return a struct of the text's ``n_bytes`` and ``n_tokens``, both 0 for null or empty text.

    Counts match SentencePiece, excluding BOS and EOS tokens. Strings such as ``<s>`` are treated as plain text.
    """
    # Broadcast values persist across tasks, so each Python worker reuses its compiled transitions.
    counter = SparkSession.active().sparkContext.broadcast(TokenCounter(vocabulary))

    def count_batch(texts: pa.Array) -> Fields:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": counter.value.count(texts),
        }

    return map_texts(text, count_batch, "n_bytes long, n_tokens long", 2**21)


class TokenCounter:
    """Counts tokens in arrays of texts, resetting the cached transducer when it exceeds the state limit."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        self._transducer: CountingTransducer | None = None

    def count(self, texts: pa.Array) -> np.ndarray:
        if self._transducer is None or self._transducer.state_count > _MOST_KEPT_STATES:
            self._transducer = CountingTransducer(self._vocabulary)
        chunks, chunk_offsets = _split_into_chunks(self._transducer, texts)
        state = START_STATE
        totals = [np.zeros(1, np.int64)]
        for batch in np.array_split(chunks, len(chunks) // _CHUNKS_PER_SCAN or 1):
            states, counts = _prefix_scan(
                _build_state_maps(self._transducer, batch, state)
            )
            state = states[-1]
            totals.append(totals[-1][-1] + counts)
        return np.diff(np.concatenate(totals)[chunk_offsets])


def _split_into_chunks(
    transducer: CountingTransducer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as chunks of symbols, prefixed with a word boundary marker and padded with ``END_OF_TEXT``."""
    code_points, offsets = flatten_code_points(texts)
    lengths = np.diff(offsets)
    chunk_offsets = lengths_to_offsets((lengths + 1) // _CHUNK_SIZE + 1)
    starts = chunk_offsets[:-1] * _CHUNK_SIZE
    symbols = np.full(chunk_offsets[-1] * _CHUNK_SIZE, END_OF_TEXT, np.int32)
    symbols[starts[lengths > 0]] = transducer.symbols(ord(" "))
    symbols[np.repeat(starts + 1 - offsets[:-1], lengths) + np.arange(offsets[-1])] = (
        transducer.symbols(code_points)
    )
    return symbols.reshape(-1, _CHUNK_SIZE), chunk_offsets


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> np.ndarray:
    """Return entry states, exit states and token counts, indexed by chunk and slot. Unused slots have state -1.

    Each chunk first runs from a state predicted from the end of the previous chunk. The previous chunk's
    exit states are then added as entry states, until every exit state has a matching entry.
    """
    predicted_states, _ = transducer.run(
        np.full(len(chunks) - 1, START_STATE, np.int32), chunks[:-1, -_LOOKBACK_LENGTH:]
    )
    rows = np.arange(len(chunks))
    entry_states = np.insert(predicted_states, 0, initial_state)
    state_maps = np.full((3, len(chunks), 1), -1, np.int64)
    used_slots = np.zeros(len(chunks), np.int64)
    while len(rows):
        exit_states, counts = transducer.run(entry_states, chunks[rows])
        if used_slots[rows].max() == state_maps.shape[2]:
            state_maps = np.pad(
                state_maps, ((0, 0), (0, 0), (0, 1)), constant_values=-1
            )
        state_maps[:, rows, used_slots[rows]] = entry_states, exit_states, counts
        used_slots[rows] += 1

        has_next = rows + 1 < len(chunks)
        rows = rows[has_next] + 1
        entry_states = exit_states[has_next]
        is_new = (state_maps[0, rows] != entry_states[:, None]).all(axis=1)
        rows = rows[is_new]
        entry_states = entry_states[is_new]
    return state_maps


def _prefix_scan(state_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and cumulative token count after each chunk, starting from the first chunk's first slot.

    After the step with stride d, row i holds the composition of the 2d maps ending at chunk i.
    """
    entry_states, exit_states, counts = state_maps
    next_slots = (
        exit_states[:, :, None] == np.roll(entry_states, -1, axis=0)[:, None, :]
    ).argmax(axis=2)
    composed = np.stack([next_slots, exit_states, counts])
    stride = 1
    while stride < len(entry_states):
        previous = composed[:, :-stride]
        combined = np.take_along_axis(composed[:, stride:], previous[:1], axis=2)
        combined[2] += previous[2]
        composed[:, stride:] = combined
        stride *= 2
    return composed[1, :, 0], composed[2, :, 0]
