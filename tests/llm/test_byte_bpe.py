import base64
import random
from hashlib import sha256

import pytest
import tiktoken

from tests.llm.corpus import evaluate_column, run_report, generate_varied_texts
from tillhouse.llm.byte_bpe import MAX_SQL_WORD_LENGTH, SPLIT_PATTERN, ByteBpe
from tillhouse.llm.queries import bpe_round_trip


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks(path):
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def test_token_ids_match_tiktoken_and_round_trip(spark, tmp_path, tokenizer_dir):
    reference_tokenizer = make_tiktoken_encoding(
        load_ranks(tokenizer_dir / "byte_bpe_50k.tiktoken")
    )
    rng = random.Random(1)
    lengths = (MAX_SQL_WORD_LENGTH, MAX_SQL_WORD_LENGTH + 1, 50_000)
    texts = [
        *generate_varied_texts(),
        *("".join(rng.choices("aetnh", k=length)) for length in lengths),
    ]
    for text, row in zip(
        texts, run_report(spark, bpe_round_trip, tmp_path, texts), strict=True
    ):
        expected_ids = reference_tokenizer.encode_ordinary(text or "")
        assert row["n_tokens"] == len(expected_ids), text
        assert (
            row["ids_sha256"]
            == sha256(" ".join(map(str, expected_ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == sha256((text or "").encode()).hexdigest()


def test_encode_breaks_ties_leftmost_and_supports_arbitrary_rank_order(spark):
    rng = random.Random(2)
    tokens = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30))
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = [
        "".join(rng.choices("aab", k=rng.choice([2, 3, 5, 9, 40, 400])))
        for _ in range(200)
    ]
    assert evaluate_column(
        spark, ByteBpe(ranks).encode("text"), texts
    ) == make_tiktoken_encoding(ranks).encode_ordinary_batch(texts)


@pytest.mark.parametrize("kind", ["int", "long"])
def test_decode_returns_bytes_for_valid_ids_and_null_otherwise(spark, kind):
    tokenizer = ByteBpe({**{bytes([byte]): byte for byte in range(256)}, b"ab": 256})
    id_lists = [[256, 0xC3, 256], [], None, [97, None], [97, 999]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], f"ids array<{kind}>"
    ).coalesce(1)
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"ab\xc3ab",
        b"",
        None,
        None,
        None,
    ]
