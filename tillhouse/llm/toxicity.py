"""Tag toxic spans with a linear-chain conditional random field (CRF), and score documents from its marginals.

The CRF is trained on token labels. If only document labels are available, token labels are
derived first: a word in a toxic document is labelled toxic if the word or its prefix is far more frequent
in toxic documents than in clean ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    reduce_sequences,
    find_true_runs,
    to_struct_lists,
)
from tillhouse.llm.crf import (
    fit_crf,
    has_previous_token,
    forward_backward,
    logistic,
    minimize_lbfgs,
)
from tillhouse.llm.word_features import Words, split_words, split_words_in_batches
from tillhouse.llm.workers import SCORE_DECIMALS, Fields, map_texts
from tillhouse.scratch import materialize

TOXIC_SCORE = 0.5

# A toxicity cue must exceed this toxic-to-clean frequency ratio, with at least this log-likelihood ratio.
_MIN_CUE_RATIO = 3.0
_MIN_CUE_EVIDENCE = 5.0
_TAGGER_PENALTY = 0.3
_SCORE_PENALTY = 0.1

Spans = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters (hashed word feature weights, bias and coupling) and document scoring weights.

    The default model is untrained and flags nothing as toxic.
    """

    features: pd.Index = field(default_factory=lambda: pd.Index([], dtype=np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -np.inf
    coupling: float = 0.0
    score_weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` (the probability that it is toxic) and its toxic ``spans``.

        A span is a run of words with toxicity probability of at least 0.5, given as ``start`` and exclusive
        ``end`` offsets in code points. Null text and text without words have score 0 and no spans.
        """
        return map_texts(
            text,
            self._assess,
            "score double, spans array<struct<start: int, end: int>>",
        )

    def _assess(self, texts: pa.Array) -> Fields:
        words = split_words(texts)
        marginals = self._marginals(words)
        run_starts, run_ends, offsets = find_true_runs(marginals >= 0.5, words.offsets)
        can_be_toxic = (np.diff(words.offsets) > 0) & (len(self.features) > 0)
        scores = can_be_toxic * logistic(
            _compute_document_features(marginals, words.offsets) @ self.score_weights
        )
        return {
            "score": scores.round(SCORE_DECIMALS),
            "spans": to_struct_lists(
                offsets, start=words.starts[run_starts], end=words.ends[run_ends - 1]
            ),
        }

    def _marginals(self, words: Words) -> np.ndarray:
        scores = self.bias + np.append(self.weights, 0)[
            _lookup_feature_indices(words.features, self.features)
        ].sum(axis=1)
        return forward_backward(
            scores[words.forms], words.offsets, self.coupling
        ).tagged


def _lookup_feature_indices(hashes: np.ndarray, feature_index: pd.Index) -> np.ndarray:
    return feature_index.get_indexer(hashes.ravel()).reshape(hashes.shape)


def _compute_document_features(
    marginals: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute document scoring features. Squaring keeps small marginals from accumulating in long texts."""
    toxic_words = reduce_sequences(np.add, marginals**2, offsets, np.float64)
    return np.column_stack(
        [
            np.log(toxic_words + 0.1),
            np.log1p(np.diff(offsets) / 100),
            np.ones(len(toxic_words)),
        ]
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    max_docs_per_label: int = 3000,
    max_bytes_per_label: int = 6 * 2**20,
) -> ToxicityModel:
    """Train on ``docs.text`` and ``labels.toxic`` (0 or 1), joined on ``doc_id``.

    ``spans`` optionally names a column of ``labels`` holding toxic spans as an array of (start, end) structs.
    For each label, documents are sampled in ascending order of ID hash, up to the document and byte limits.
    Null IDs, texts and labels are ignored. IDs are deduplicated, and conflicting labels resolve to toxic.
    """
    spans_col = (
        col(spans) if spans else lit(None).cast("array<struct<start: int, end: int>>")
    )
    doc_labels = (
        labels.select(
            "doc_id",
            struct(expr("int(toxic) > 0 AS toxic"), spans_col.alias("spans")).alias(
                "verdict"
            ),
        )
        .where("verdict.toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("verdict").alias("verdict"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "verdict.*", xxhash64("doc_id").alias("draw"))
    )
    toxic, clean = (
        doc_labels.where(label).orderBy("draw").limit(max_docs_per_label)
        for label in ("toxic", "!toxic")
    )
    sampled_labels = docs.sparkSession.createDataFrame(toxic.union(clean).toArrow())
    sample = materialize(
        docs.select("doc_id", make_valid_utf8(col("text").cast("string")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "toxic", "spans")
        .agg(F.min("text").alias("text"))
        .where(octet_length("text") <= max_bytes_per_label)
    )
    sizes = (
        sample.select("draw", "toxic", octet_length("text").cast("long").alias("bytes"))
        .toArrow()
        .to_pandas()
    )
    within_limit = (
        sizes.sort_values("draw").groupby("toxic")["bytes"].cumsum()
        <= max_bytes_per_label
    )
    train_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": sizes["draw"][within_limit].to_numpy()})
    )
    train_table = sample.join(broadcast(train_keys), "draw").toArrow().sort_by("draw")

    texts = train_table["text"].combine_chunks().cast(pa.string())
    span_labels = (
        [
            [tuple(span.values()) for span in doc_spans or ()]
            for doc_spans in train_table["spans"].to_pylist()
        ]
        if spans
        else None
    )
    return train_toxicity_model(texts, train_table["toxic"].to_numpy(), span_labels)


def train_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, spans: Sequence[Spans] | None = None
) -> ToxicityModel:
    """Train on an in-memory sample. Return the default model if no token is labelled toxic."""
    if not len(texts):
        return ToxicityModel()
    words = split_words_in_batches(texts)
    tags = (
        _tags_from_document_labels(words, is_toxic)
        if spans is None
        else _tags_from_spans(words, spans)
    )
    if not tags.any():
        return ToxicityModel()
    tagger = _train_tagger(words, tags)
    doc_features = np.concatenate(
        [
            _compute_document_features(tagger._marginals(batch), batch.offsets)
            for batch in _split_into_batches(words)
        ]
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = doc_features @ weights
        loss = (
            np.sum(np.logaddexp(0, logits) - is_toxic * logits)
            + _SCORE_PENALTY / 2 * weights @ weights
        )
        return (
            loss,
            (logistic(logits) - is_toxic) @ doc_features + _SCORE_PENALTY * weights,
        )

    return replace(
        tagger, score_weights=minimize_lbfgs(loss_and_gradient, tagger.score_weights)
    )


def _split_into_batches(words: Words, num_batches: int = 8) -> list[Words]:
    """Split ``words`` into consecutive batches of whole documents to reduce peak memory during tagging."""
    boundaries = np.unique(
        np.linspace(0, len(words.offsets) - 1, num_batches + 1).astype(int)
    )
    batches = []
    for start, end in zip(boundaries, boundaries[1:]):
        rows = slice(words.offsets[start], words.offsets[end])
        offsets = words.offsets[start : end + 1] - rows.start
        batches.append(
            Words(
                words.starts[rows],
                words.ends[rows],
                offsets,
                words.forms[rows],
                words.features,
            )
        )
    return batches


def _tags_from_spans(words: Words, spans: Sequence[Spans]) -> np.ndarray:
    tags = np.zeros(len(words.forms), bool)
    for doc_start, doc_end, doc_spans in zip(words.offsets, words.offsets[1:], spans):
        starts = words.starts[doc_start:doc_end]
        ends = words.ends[doc_start:doc_end]
        for start, end in doc_spans:
            tags[
                doc_start
                + np.searchsorted(ends, start, "right") : doc_start
                + np.searchsorted(starts, end)
            ] = True
    return tags


def _tags_from_document_labels(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    word_to_doc = sequence_indices(words.offsets)
    # Count each word once per document and skip near-duplicate documents, so repetition cannot make a rare word a cue.
    dedup_mask = _build_dedup_mask(words)[word_to_doc]
    form_count = len(words.features)
    doc_indices, forms = np.divmod(
        pd.unique((word_to_doc * form_count + words.forms)[dedup_mask]), form_count
    )
    if is_toxic[doc_indices].all() or not is_toxic[doc_indices].any():
        return np.zeros(len(words.forms), bool)

    feature_ids, _ = _encode_features(words)
    toxic_counts, totals = (
        _count_forms_per_feature(feature_ids, subset)
        for subset in (forms[is_toxic[doc_indices]], forms)
    )
    odds = _MIN_CUE_RATIO * is_toxic[doc_indices].sum() / (~is_toxic[doc_indices]).sum()
    expected_toxic = totals * odds / (1 + odds)
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        for observed, expected in (
            (toxic_counts, expected_toxic),
            (totals - toxic_counts, totals - expected_toxic),
        )
    )
    # One frequent toxic word is not enough to make its prefix a cue: most words with that prefix must skew toxic.
    skews_toxic = (toxic_counts > expected_toxic)[feature_ids[:, 0]]
    is_cue = (
        (toxic_counts > expected_toxic)
        & (log_likelihood_ratio >= _MIN_CUE_EVIDENCE)
        & _build_majority_feature_mask(feature_ids, np.flatnonzero(skews_toxic))
    )
    is_toxic_form = skews_toxic & (is_cue[feature_ids] & (words.features > 0)).any(
        axis=1
    )
    return is_toxic_form[words.forms] & is_toxic[word_to_doc]


def _build_dedup_mask(words: Words) -> np.ndarray:
    """Return a mask of documents to keep. Near-duplicates usually share their minimum or maximum bigram hash."""
    hashes = pd.util.hash_array(words.features[:, 0])[words.forms]
    bigram_hashes = hashes + 3 * np.roll(hashes, 1) * has_previous_token(words.offsets)
    signatures = (
        reduce_sequences(ufunc, bigram_hashes, words.offsets, np.uint64)
        for ufunc in (np.minimum, np.maximum)
    )
    return ~np.logical_or(*(pd.Index(values).duplicated() for values in signatures))


def _encode_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word form's features as consecutive integer IDs, and the hash for each ID."""
    feature_ids, hashes = pd.factorize(words.features.ravel())
    return feature_ids.reshape(words.features.shape), hashes


def _count_forms_per_feature(feature_ids: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """Count the entries of ``forms`` that have each feature."""
    return np.bincount(
        feature_ids.ravel(),
        np.bincount(forms, minlength=len(feature_ids)).repeat(feature_ids.shape[1]),
    )


def _build_majority_feature_mask(
    feature_ids: np.ndarray, forms: np.ndarray
) -> np.ndarray:
    """Return, for each feature, whether ``forms`` contains over half of the distinct word forms that have it."""
    return 2 * _count_forms_per_feature(feature_ids, np.unique(forms)) > np.bincount(
        feature_ids.ravel()
    )


def _train_tagger(words: Words, tags: np.ndarray) -> ToxicityModel:
    feature_ids, hashes = _encode_features(words)
    is_selected = _build_majority_feature_mask(feature_ids, words.forms[tags]) & (
        hashes > 0
    )
    is_candidate = is_selected[feature_ids].any(axis=1)
    # A non-toxic word with a toxic prefix needs its own whole-word weight to offset the prefix weight.
    is_selected[feature_ids[is_candidate, 0]] = True
    features = pd.Index(hashes[is_selected])

    near_candidate = np.convolve(is_candidate[words.forms], [True, True, True])[1:-1]
    starts, ends, _ = find_true_runs(near_candidate, words.offsets)
    feature_indices = _lookup_feature_indices(
        words.features[words.forms[near_candidate]], features
    )
    crf_params = fit_crf(
        feature_indices,
        tags[near_candidate],
        lengths_to_offsets(ends - starts),
        np.sum(~near_candidate),
        _TAGGER_PENALTY,
    )
    return ToxicityModel(features, *crf_params)
