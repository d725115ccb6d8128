"""Pack tokenized documents into fixed-length training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Planning needs only the length histogram, so plan size is independent of corpus size.
Token IDs are serialized to binary as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    when,
)
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_binary_array, lengths_to_offsets
from tillhouse.llm.chunks import TOKEN_ID, ChunkEncoder
from tillhouse.llm.workers import Fields, map_texts
from tillhouse.operators.ordered import order_globally, sum_before
from tillhouse.scratch import materialize

SEQUENCE_LENGTH = 4096

# Latin and Cyrillic letters, whose normalization does not depend on adjacent characters.
_PLAIN_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x130), *range(0x400, 0x460)])
    )
)
_PLAIN_WORD_PATTERN = re.compile(f"[ \n]?([{_PLAIN_LETTERS}]+)")


class JsonTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file, applied without special tokens, truncation or padding.

    Set ``by_word`` if the tokenizer always splits on whitespace and punctuation and has no special handling
    for the first word. Each distinct word is then encoded only once, which is several times faster.
    """

    def __init__(self, path: str, by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word

    def token_ids(self, text: Column | str, eos_id: int) -> Column:
        """Return the token IDs of the full text followed by ``eos_id``. Null or empty text yields only ``eos_id``."""
        encode_by_word = ChunkEncoder(self._encode_chunks)

        def encode_batch(texts: pa.Array) -> Fields:
            if self._by_word:
                return {"ids": to_binary_array(*encode_by_word(texts))}
            return {"ids": [self._encode(text) for text in texts.to_pylist()]}

        return concat(
            map_texts(text, encode_batch, "ids binary", 2**22)["ids"],
            lit(_serialize_ids([eos_id])),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, text: str) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode chunks, passing plain words directly to the model because preprocessing costs more than merging."""
        translation_table = self._plain_spelling
        tokenize = self._tokenizer.model.tokenize
        if translation_table is None:
            return list(map(self._encode, chunks))
        return [
            (
                _serialize_ids(
                    [
                        token.id
                        for token in tokenize(match[1].translate(translation_table))
                    ]
                )
                if match
                else self._encode(chunk)
            )
            for chunk, match in zip(chunks, map(_PLAIN_WORD_PATTERN.fullmatch, chunks))
        ]

    @cached_property
    def _plain_spelling(self) -> dict[int, str] | None:
        """Map each plain letter to its preprocessed form, or return None if that cannot reproduce word preprocessing."""
        tokenizer = self._tokenizer
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if tokenizer.pre_tokenizer is None or any(
            token.isspace() or _PLAIN_WORD_PATTERN.fullmatch(token)
            for token in added_tokens
        ):
            return None

        def preprocess(text: str) -> list[str]:
            normalized = (
                text
                if tokenizer.normalizer is None
                else tokenizer.normalizer.normalize_str(text)
            )
            return [
                word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        translation_table = {
            ord(letter): "".join(preprocess(letter)) for letter in _PLAIN_LETTERS
        }
        expected = [_PLAIN_LETTERS.translate(translation_table)]
        return (
            translation_table
            if all(
                preprocess(prefix + _PLAIN_LETTERS) == expected
                for prefix in ("", " ", "\n")
            )
            else None
        )


def _serialize_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def split_into_pieces(
    docs: DataFrame, ids: Column, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split each document's ``ids`` into full-length pieces and a remainder. Documents that fit are not split.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``. Each input row is treated as a separate document, even if it is a duplicate or has a null ID.
    """
    bytes_per_token = TOKEN_ID.itemsize
    token_count_sql = f"length(ids) DIV {bytes_per_token}"
    pieces_sql = f"""transform(
        sequence(0L, greatest({token_count_sql} - 1, 0), {sequence_length}L),
        start -> struct(start, substring(ids, int(start * {bytes_per_token} + 1), {sequence_length * bytes_per_token}) AS piece))"""
    return (
        docs.select("doc_id", ids.alias("ids"))
        .selectExpr(
            "doc_id", f"{token_count_sql} AS doc_tokens", f"inline({pieces_sql})"
        )
        .selectExpr(
            "doc_id",
            "start",
            f"length(piece) DIV {bytes_per_token} AS length",
            "doc_tokens",
            "piece AS ids",
        )
        .where("length > 0")
    )


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` packs. ``lengths`` holds (piece length, occurrences per pack) pairs."""

    total: int
    lengths: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, occurrences: int, count: int) -> PackingPattern:
        length_counts = dict(self.lengths)
        length_counts[length] = length_counts.get(length, 0) + occurrences
        return PackingPattern(
            self.total + length * occurrences, tuple(length_counts.items()), count
        )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each length, longest first, to the shortest pack, creating new packs only when it does not fit.

    Identical packs are extended together, so each distinct length adds at most two patterns regardless of its count.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    patterns: list[PackingPattern] = []
    for length, unassigned in sorted(histogram.items(), reverse=True):
        while unassigned and patterns and patterns[0].total + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(unassigned, shortest.count)
            unassigned -= assigned
            heapq.heappush(patterns, shortest.extended(length, 1, assigned))
            if assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - assigned)
                )
        full_packs, remainder = divmod(unassigned, capacity // length)
        for occurrences, count in ((capacity // length, full_packs), (remainder, 1)):
            if occurrences and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        length * occurrences, ((length, occurrences),), count
                    ),
                )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based with no gaps.

    Pieces are ranked by ``length``, ``doc_id`` and ``start``, then assigned to the planned slots in that order.
    Ties on all three columns are broken arbitrarily. Empty input returns no rows.
    """
    numbered = pieces.select(
        monotonically_increasing_id().alias("number"), F.struct("*").alias("piece")
    )
    materialized = materialize(numbered)
    sort_keys = materialized.select(
        "piece.length", "piece.doc_id", "piece.start", "number"
    )
    # One row per distinct length, so valid input collects at most sequence_length rows.
    histogram = dict(
        sort_keys.groupBy("length").count().limit(sequence_length + 1).collect()
    )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, sequence_length))
    )

    ranked = (
        order_globally(sort_keys, sort_keys.columns).add(rank=sum_before("1L")).rows()
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assignments = ranked.join(broadcast(slots), join_condition).selectExpr(
        "number",
        "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )
    passthrough_columns = [
        col("piece")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return materialized.join(assignments.hint("shuffle_hash"), "number").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Return one row per pattern and length, with its range of piece ranks and the first piece's sequence and offset.

    For capacity c there are at most 2c patterns, each with fewer than sqrt(2c) distinct lengths.
    """
    rows = []
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, occurrences in pattern.lengths:
            rows.append(
                (length, sequence_id, offset, occurrences, occurrences * pattern.count)
            )
            offset += length * occurrences
        sequence_id += pattern.count
    *columns, piece_counts = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    rank_bounds = lengths_to_offsets(piece_counts)
    column_names = [
        "slot_length",
        "first_sequence",
        "first_offset",
        "times",
        "first_rank",
        "end_rank",
    ]
    return pa.table([*columns, rank_bounds[:-1], rank_bounds[1:]], column_names)


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` and the ordered ``doc_ids`` and ``lengths`` of its pieces.

    Sequences are padded to ``sequence_length`` unless their length is a power of two, which is its own batch shape.
    """
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(F.struct("offset", "doc_id", "length", "ids"))).alias(
            "pieces"
        )
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        "ids", sequence_length * TOKEN_ID.itemsize, lit(_serialize_ids([pad_id]))
    )
    return sequences.withColumn("ids", ids).select(
        "sequence_id",
        when(bit_count(F.length("ids")) == 1, col("ids"))
        .otherwise(padded)
        .alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
