"""Identify a text's language with a small convolutional network over its UTF-8 bytes.

The full text is split into byte windows. Each window passes through convolution filters of several
widths, global max pooling and a softmax layer that predicts its language.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from tillhouse.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
    reduce_sequences,
)
from tillhouse.llm.workers import SCORE_DECIMALS, Fields, map_texts

UNDETERMINED = "und"

_WINDOW = 128
_WIDTHS = (2, 3, 4)
# Windows overlap so that no filter misses a byte n-gram at a window boundary.
_STRIDE = _WINDOW - max(_WIDTHS) + 1
# Pads short windows. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
# Assumed bytes per word for scripts written without spaces.
_UNSPACED_WORD_BYTES = 12
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN language classifier.

    ``filters`` holds one (offset, byte, filter) array per kernel width. ``weights`` and ``bias`` form the softmax layer.
    """

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted ``language`` and ``score``, its mean probability over all words.

        Ties are broken alphabetically. Returns ``und`` with a score of 0 if the text is null or contains
        no letters, or if the model was not trained on any language.
        """
        return map_texts(text, self._identify, "language string, score double")

    def _identify(self, texts: pa.Array) -> Fields:
        if not self.languages:
            return {
                "language": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, lengths, offsets = _split_into_windows(*flatten_bytes(texts))
        pooled = [
            self._pool(self._responses(windows[i : i + _BATCH_SIZE]))
            for i in range(0, len(windows), _BATCH_SIZE)
        ]
        # Weight by word count: byte counts would favour languages with long words or multibyte characters in mixed text.
        is_space = windows <= ord(" ")
        word_counts = np.maximum(
            (is_space[:, 1:] & ~is_space[:, :-1]).sum(axis=1),
            lengths / _UNSPACED_WORD_BYTES,
        )
        probabilities = self._softmax(np.concatenate(pooled, dtype=np.float64))
        votes = reduce_sequences(
            np.add, probabilities * word_counts[:, None], offsets, np.float64
        )
        has_letter = np.array(
            [_LETTER_PATTERN.search(text) is not None for text in texts.to_pylist()]
        )
        scores = np.divide(
            votes.max(axis=1),
            votes.sum(axis=1),
            out=np.zeros(len(texts)),
            where=has_letter,
        )
        return {
            "language": np.where(
                has_letter,
                np.array(self.languages, object)[votes.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": scores.round(SCORE_DECIMALS),
        }

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Compute one (position, window, filter) feature map per kernel width.

        Convolution over one-hot bytes reduces to a sum of table lookups.
        """
        columns = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.filters:
            output_length = _WINDOW - len(kernel) + 1
            feature_map = kernel[0].take(columns[:output_length], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    columns[offset : offset + output_length], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    @staticmethod
    def _pool(feature_maps: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [feature_map.max(axis=0) for feature_map in feature_maps], axis=1
        ).clip(0)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return a batch's mean cross-entropy loss and its gradient with respect to each of ``parameters``."""
        rows = np.arange(len(windows))
        feature_maps = self._responses(windows)
        pooled = self._pool(feature_maps)
        error = self._softmax(pooled)
        loss = -np.log(error[rows, labels] + 1e-30).mean()
        error[rows, labels] -= 1
        error /= len(windows)

        gradients = []
        pooled_grads = np.split(
            (error @ self.weights.T) * (pooled > 0), len(self.filters), axis=1
        )
        for kernel, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            max_indices = feature_map.argmax(axis=0)
            gradient = np.zeros_like(kernel)
            for offset in range(len(kernel)):
                input_bytes = windows[rows[:, None], max_indices + offset]
                np.add.at(
                    gradient[offset],
                    (input_bytes, np.arange(kernel.shape[2])),
                    pooled_grad,
                )
            gradients.append(gradient)
        return loss, [*gradients, pooled.T @ error, error.sum(axis=0)]


def _split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows. Return the windows, their unpadded lengths and per-text window offsets."""
    window_offsets = lengths_to_offsets(
        1 + (np.maximum(np.diff(offsets) - _WINDOW, 0) + _STRIDE - 1) // _STRIDE
    )
    text_indices = sequence_indices(window_offsets)
    starts = offsets[text_indices] + positions_in_sequence(window_offsets) * _STRIDE
    lengths = np.minimum(offsets[text_indices + 1] - starts, _WINDOW)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, _WINDOW)), _WINDOW
    )[starts]
    windows[np.arange(_WINDOW) >= lengths[:, None]] = _PADDING_BYTE
    return windows, lengths, window_offsets


def fit_language_model(
    labelled_df: DataFrame,
    max_windows: int = 40_000,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, ignoring rows with null or empty text or a null label.

    Training uses at most ``max_windows`` distinct windows, sampled from all parts of all texts and roughly
    balanced across languages. Sampling is hash-based, so the model does not depend on partitioning.
    """
    sample = _sample_windows(labelled_df, max_windows, seed)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        tuple(languages),
        tuple(
            0.1 * rng.standard_normal((width, 256, filters_per_width), np.float32)
            for width in _WIDTHS
        ),
        0.1
        * rng.standard_normal(
            (len(_WIDTHS) * filters_per_width, len(languages)), np.float32
        ),
        np.zeros(len(languages), np.float32),
    )
    if len(languages) > 1:
        windows, _, _ = _split_into_windows(
            *flatten_bytes(sample["window"].combine_chunks().cast(pa.binary()))
        )
        sample_weights = 1 / np.bincount(labels)[labels] / len(languages)
        _train(
            model,
            windows,
            labels,
            rng.choice(len(labels), (steps, _BATCH_SIZE), p=sample_weights),
        )
    return model


def _sample_windows(labelled_df: DataFrame, max_windows: int, seed: int) -> pa.Table:
    texts_df = labelled_df.selectExpr(
        "string(lang) AS lang", "binary(string(text)) AS bytes"
    )
    texts_df = texts_df.where("lang IS NOT NULL AND length(bytes) > 0")
    window_counts = texts_df.groupBy("lang").agg(
        expr(f"sum(ceil(length(bytes) / {_WINDOW})) AS windows")
    )
    # The sample cannot contain more languages than windows, which bounds the size of the collect and broadcast.
    window_counts = (
        window_counts.orderBy(desc("windows"), "lang").limit(max_windows).toArrow()
    )
    windows_per_language = max_windows / max(1, len(window_counts))

    def is_sampled(start: Column) -> Column:
        return pmod(
            xxhash64("text_hash", start), lit(2**52)
        ) / 2**52 < windows_per_language / col("windows")

    def explode_slices(size: int, predicate: Callable[[Column], Column]) -> Column:
        starts = F.filter(sequence(lit(1), length("bytes"), lit(size)), predicate)
        return explode(transform(starts, lambda start: substring("bytes", start, size)))

    # Spark copies the whole value for every substring, so split long texts into chunks first.
    return (
        texts_df.withColumn("bytes", explode_slices(512 * _WINDOW, lambda _: lit(True)))
        .withColumn("text_hash", xxhash64("bytes", lit(seed)))
        .join(
            broadcast(labelled_df.sparkSession.createDataFrame(window_counts)), "lang"
        )
        .select("lang", explode_slices(_WINDOW, is_sampled).alias("window"))
        .distinct()
        .orderBy(xxhash64("window"), "lang")
        .limit(max_windows)
        .toArrow()
    )


def _train(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray, batches: np.ndarray
) -> None:
    """Train the model in place using Adam, with the learning rate decaying linearly to zero."""
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in model.parameters
    ]
    for step, batch in enumerate(batches, start=1):
        _, gradients = model.loss_and_gradients(windows[batch], labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            model.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
