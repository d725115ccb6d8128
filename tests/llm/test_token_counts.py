import random
from itertools import pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import run_report, generate_varied_texts
from tillhouse.llm import token_counts
from tillhouse.llm.queries import token_count_report
from tillhouse.llm.token_counts import TokenCounter
from tillhouse.llm.transducer import PieceVocabulary


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=str(tokenizer_dir / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return PieceVocabulary.load(str(tokenizer_dir / "piece_bpe_32k.model"))


def test_token_counts_match_sentencepiece(spark, tmp_path, library):
    texts = [*generate_varied_texts(), "a " * 4095 + "a", "a " * 4096 + "a"]
    for text, row in zip(
        texts, run_report(spark, token_count_report, tmp_path, texts), strict=True
    ):
        count = len(library.encode(text or ""))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len((text or "").encode()),
            count,
            count > 4096,
        )


def test_counts_for_random_token_sequences_match_sentencepiece(library, vocabulary):
    rng = random.Random(0)
    texts = ["".join(rng.choices(vocabulary.tokens, k=6)) for _ in range(600)]
    assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_state_propagates_through_periodic_text_and_across_scans(
    monkeypatch, library, vocabulary
):
    monkeypatch.setattr(token_counts, "_CHUNKS_PER_SCAN", 50)
    monkeypatch.setattr(token_counts, "_MOST_KEPT_STATES", 1)
    texts = [
        prefix + pattern * 1500
        for pattern in ("a", " ", "-", "=", "ab", "the", "* ")
        for prefix in ("", "x")
    ]
    counter = TokenCounter(vocabulary)
    for _ in range(2):
        assert counter.count(pa.array(texts)).tolist() == [
            len(library.encode(text)) for text in texts
        ]


@pytest.mark.parametrize("seed", range(8))
def test_counts_for_random_vocabulary_match_reference_bpe(seed):
    def apply_bpe_merges(text):
        symbols = list(text)
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]:
            i = min(pairs)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    rng = random.Random(seed)
    ranks = dict.fromkeys("ab▁", 0)
    for rank in range(1, 40):
        ranks[
            "".join(
                rng.choice(list(pairwise(apply_bpe_merges(rng.choices("aab▁", k=40)))))
            )
        ] = rank
    texts = ["".join(rng.choices("aab▁", k=rng.randint(1, 300))) for _ in range(40)]
    counts = TokenCounter(PieceVocabulary(ranks)).count(pa.array(texts))
    assert counts.tolist() == [len(apply_bpe_merges(f"▁{text}")) for text in texts]


def test_rejects_non_bpe_vocabulary():
    with pytest.raises(ValueError, match="Not a BPE vocabulary"):
        PieceVocabulary({"a": 0, "b": 0, "aab": 1, "aa": 2})
