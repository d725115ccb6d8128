"""Byte-level BPE encoding and decoding, implemented as recursive DuckDB queries inside each Spark task.

Token IDs match tiktoken's ``encode_ordinary``: special tokens are treated as plain text. Results can differ
only around recently added Unicode letters that just one of the two regex engines recognizes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
    sequence_indices,
)
from tillhouse.llm.chunks import ChunkEncoder
from tillhouse.llm.workers import Fields, map_texts, ship_library

# Pre-tokenization pattern expected by the rank files. Tokens never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query runs one iteration per merge, so its cost is quadratic in word length.
MAX_SQL_WORD_LENGTH = 256

# Each row holds one token of a word and the next token. A merged token's ID is its rank.
# Each iteration deletes the left row of a word's lowest-rank pair and updates the two adjacent rows.
BPE_MERGE_SQL = """
WITH RECURSIVE state (word, position, token, next_token, settled) AS (
    SELECT word, position, token, next_token, false FROM first_tokens
    UNION ALL (
        WITH best AS (
            SELECT word,
                   min((rank::BIGINT << 32) + position) AS choice,
                   (choice >> 32)::INTEGER AS merged,
                   (choice & 4294967295)::INTEGER AS place
            FROM state JOIN merges ON left_token = token AND right_token = next_token
            WHERE NOT settled
            GROUP BY word
        )
        SELECT word,
               if(position > place, position - 1, position),
               if(position = place + 1, merged, token),
               if(position = place - 1, merged, next_token),
               place IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT settled AND position IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE settled ORDER BY position
"""

DECODE_IDS_SQL = """
SELECT text, if(count(digits) = count(*), unhex(string_agg(digits, '' ORDER BY position)), NULL) AS decoded
FROM text_tokens LEFT JOIN vocabulary USING (token)
GROUP BY text
"""

_DECODED_IDS_PER_QUERY = 2**18


class ByteBpe:
    """Byte-level BPE tokenizer. The vocabulary maps byte strings to ranks and must include all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._merges = np.array(merges, np.int32).reshape(-1, 3)

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Load a ``.tiktoken`` rank file. The file is only needed on the machine that builds the query plan."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an ``array<int>`` of token IDs. Null or empty text yields an empty array."""
        encoder = ChunkEncoder(self._encode_chunks)
        return map_texts(
            text,
            lambda texts: {"ids": _to_id_lists(*encoder(texts))},
            "ids array<int>",
            2**22,
        )["ids"]

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to bytes. Return null if the array is null or any ID is null or unknown."""
        ship_library(SparkSession.active())

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self._decode_lists, batches)

        return decode_batches(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one Python worker, returning a struct of token ``ids`` and ``decoded`` bytes."""
        encoder = ChunkEncoder(self._encode_chunks)

        def encode_and_decode(texts: pa.Array) -> Fields:
            ids = _to_id_lists(*encoder(texts))
            return {"ids": ids, "decoded": self._decode_lists(ids)}

        return map_texts(
            text, encode_and_decode, "ids array<int>, decoded binary", 2**22
        )

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        """In-memory DuckDB connection, opened lazily per task and single-threaded to match the task's one core."""
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        connection.from_arrow(
            pa.table(list(self._merges.T), ["left_token", "right_token", "rank"])
        ).create("merges")
        ids = pa.array(self._ranks.values(), pa.int32())
        hex_tokens = [token.hex() for token in self._ranks]
        connection.from_arrow(pa.table({"token": ids, "digits": hex_tokens})).create(
            "vocabulary"
        )
        return connection

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words_by_chunk = list(map(regex.compile(SPLIT_PATTERN).findall, chunks))
        words = pa.array(
            list(chain.from_iterable(words_by_chunk)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[
            lengths_to_offsets([len(chunk_words) for chunk_words in words_by_chunk])
        ]
        return (
            to_binary_array(ids.values.to_numpy(), offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words with the SQL merge query, handling in-vocabulary and overlong words in Python instead."""
        precomputed_ids = {
            index: (
                [self._ranks[word]]
                if word in self._ranks
                else self._contract_long_word(word)
            )
            for index, word in enumerate(words.to_numpy(zero_copy_only=False))
            if word in self._ranks or len(word) > MAX_SQL_WORD_LENGTH
        }
        sql_indices = np.delete(np.arange(len(words)), list(precomputed_ids))
        ids = [
            self._contract(words.take(sql_indices)),
            pa.array(precomputed_ids.values(), pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([sql_indices, list(precomputed_ids)]))
        )

    def _contract(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        tokens = self._byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": sequence_indices(offsets).astype(np.int32),
            "position": np.arange(len(data), dtype=np.int32),
        }
        self._database.register(
            "first_tokens",
            pa.table({**columns, "token": tokens, "next_token": next_tokens}),
        )
        result = self._database.execute(BPE_MERGE_SQL).fetchnumpy()
        return _to_id_lists(
            result["token"],
            lengths_to_offsets(np.bincount(result["word"], minlength=len(words))),
        )

    def _contract_long_word(self, word: bytes) -> list[int]:
        """Apply the same BPE merges as the SQL query using a min-heap, in O(n log n) for an n-byte word."""
        end_by_start = {start: start + 1 for start in range(len(word))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap: list[tuple[int, int, int]] = []

        def push_merge_candidate(mid: int) -> None:
            if (
                0 < mid < len(word)
                and (
                    rank := self._ranks.get(word[start_by_end[mid] : end_by_start[mid]])
                )
                is not None
            ):
                heapq.heappush(merge_heap, (rank, start_by_end[mid], end_by_start[mid]))

        for mid in range(len(word)):
            push_merge_candidate(mid)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            if (
                start in end_by_start
                and end_by_start.get(mid := end_by_start[start]) == end
            ):
                del end_by_start[mid], start_by_end[mid]
                end_by_start[start], start_by_end[end] = end, start
                push_merge_candidate(start)
                push_merge_candidate(end)
        return [self._ranks[word[start:end]] for start, end in end_by_start.items()]

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        decoded = [
            b"" if is_valid else None for is_valid in id_lists.is_valid().to_pylist()
        ]
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        for batch in bounded_slices(lengths, _DECODED_IDS_PER_QUERY):
            text_ids = (
                batch.start + sequence_indices(lengths_to_offsets(lengths[batch]))
            ).astype(np.int32)
            columns = {
                "text": text_ids,
                "position": np.arange(len(text_ids), dtype=np.int32),
                "token": id_lists[batch].flatten(),
            }
            self._database.register("text_tokens", pa.table(columns))
            for text_id, content in self._database.execute(DECODE_IDS_SQL).fetchall():
                decoded[text_id] = content
        return pa.array(decoded, pa.binary())


def _to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )
