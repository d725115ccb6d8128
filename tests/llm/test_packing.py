import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    evaluate_column,
    generate_text,
    run_report,
    generate_varied_texts,
)
from tillhouse.llm.packing import (
    JsonTokenizer,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    shortest_pack_first,
)
from tillhouse.llm.queries import packing_layout


def validate_sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous from offset 0, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_packs_each_token_once_with_low_padding_overhead(
    spark, tmp_path, tokenizer_dir
):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    rng = random.Random(0)
    texts = [
        *generate_varied_texts()[:-1],
        "a " * 4095,
        "a " * 4096,
        *(generate_text(rng, rng.randint(1, 3000)) for _ in range(40)),
    ]
    pieces = run_report(spark, packing_layout, tmp_path, texts)

    expected_ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    packed_counts = [0] * len(texts)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_id = piece["doc_id"]
        start = piece["start"]
        length = piece["length"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[doc_id],
            len(expected_ids[doc_id]),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(expected_ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == [len(ids) for ids in expected_ids]
    lengths = validate_sequence_lengths(pieces)
    assert max(lengths) <= 4096 and len(lengths) <= sum(packed_counts) / 4096 + 2


@pytest.mark.parametrize("seed", range(20))
def test_patterns_match_naive_greedy_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 12)), k=200)
    totals = []
    for length in sorted(lengths, reverse=True):
        fits = totals and totals[0] + length <= 40
        totals = sorted(
            [totals[0] + length, *totals[1:]] if fits else [length, *totals]
        )

    patterns = shortest_pack_first(Counter(lengths), 40)
    assert (
        sorted(pattern.total for pattern in patterns for _ in range(pattern.count))
        == totals
    )
    packed_lengths = [
        length
        for pattern in patterns
        for length, repeats in pattern.lengths
        for _ in range(repeats * pattern.count)
    ]
    assert Counter(packed_lengths) == Counter(lengths)


def test_pattern_count_is_bounded_regardless_of_piece_counts():
    rng = random.Random(0)
    assert (
        len(
            shortest_pack_first(
                {length: rng.randint(1, 10**11) for length in range(1, 513)}, 512
            )
        )
        <= 1024
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        shortest_pack_first({9: 1}, 8)


def test_sequences_preserve_token_ids_with_duplicate_rows_and_conflicting_columns(
    spark,
):
    rows = [(7, [7, 7, 7])] * 30 + [
        (None, [5]),
        (1, list(range(100, 119))),
        (2, []),
        (3, None),
    ]
    encoded_rows = [
        (doc_id, ids if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    pieces_df = split_into_pieces(
        spark.createDataFrame(encoded_rows, "doc_id long, length binary"),
        col("length"),
        8,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            dict.fromkeys(["number", "piece", "rank", "offset"], lit("x"))
        ),
        8,
    )
    pieces = packed_df.toArrow().to_pylist()
    assert sum(validate_sequence_lengths(pieces)) == 110 and {
        piece["rank"] for piece in pieces
    } == {"x"}

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 99, 8).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece["sequence_id"]]
            .ids[4 * piece["offset"] :]
            .startswith(piece["ids"])
        )
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert np.frombuffer(row.ids, "<u4")[num_tokens:].tolist() == (
            [] if num_tokens in (1, 2, 4) else [99] * (8 - num_tokens)
        )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(length, 0, length, length, bytes(4 * length)) for length in range(1, 9)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    sequences = sorted(assemble_sequences(packed_df, 99, 8).collect())
    assert [len(row.ids) // 4 for row in sequences] == [1, 2, 8, 4, 8, 8, 8, 8]


def test_json_tokenizer_matches_reference_on_full_texts(spark, tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    texts = generate_varied_texts(20)[:-1]
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    actual = evaluate_column(spark, JsonTokenizer(path).token_ids("text", 50256), texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        [*encoding.ids, 50256] for encoding in expected
    ]
