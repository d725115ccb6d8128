"""Compile a SentencePiece BPE vocabulary into a deterministic transducer that counts tokens.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). An automaton can therefore
read characters, hypothesize tokens, and validate each against its predecessor. Its weighted subset
construction is deterministic: a state holds all active hypotheses, and a transition emits the
number of tokens that all of them have completed. Transitions are compiled lazily on first use.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

# Symbol 0 ends a text. Symbols 1-4 are out-of-vocabulary characters of that UTF-8 length, at one token per byte.
END_OF_TEXT = 0
START_STATE = 0

_WORD_MARK = "▁"
_FIRST_CHARACTER_SYMBOL = 5
_INFINITE_RANK = 2**30
_PAGE_BITS = 6
_COUNT_BITS = 8
_UNCOMPILED = -1

# A token's leftmost or rightmost symbol at some stage of BPE merging: its text, and the ranks of the
# merges that create and consume it.
Edge = tuple[str, int, int]
# The token prefix read so far, a bitmask of the allowed tokens with that prefix, and the number of
# tokens completed but not yet emitted.
Hypothesis = tuple[str, int, int]
# The last token if the text ended here ("" if irrelevant), the number of tokens that would still be
# pending, and the hypotheses for longer tokens.
State = tuple[str, int, tuple[Hypothesis, ...]]


class PieceVocabulary:
    """BPE pieces by merge rank, with byte fallback, a leading word boundary marker, and no normalization."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self.characters = [piece for piece in ranks if len(piece) == 1]
        edges = {
            piece: piece_edges
            for piece in ranks
            if (piece_edges := _compute_piece_edges(piece, ranks))
        }
        self.tokens = sorted(edges)
        self._right_edges = {token: right for token, (_, right) in edges.items()}

        # Sorted tokens that share a prefix are contiguous, so map each prefix to (first token ID, token count).
        self.prefixes: dict[str, tuple[int, int]] = {}
        for token_id, token in enumerate(self.tokens):
            for length in range(len(token) + 1):
                first_id, count = self.prefixes.get(token[:length], (token_id, 0))
                self.prefixes[token[:length]] = first_id, count + 1

        token_ids = {token: token_id for token_id, token in enumerate(self.tokens)}
        left_edges = [
            (token_ids[token], token_ids[text], end)
            for token in token_ids
            for text, _, end in edges[token][0]
        ]
        self._edge_tokens, self._edge_symbols, self._edge_ends = np.array(
            left_edges
        ).T.copy()
        merges = defaultdict(list)
        for piece, rank in ranks.items():
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in token_ids and right in token_ids:
                    merges[left].append(
                        (token_ids[right], rank, ranks[right] if len(right) > 1 else -1)
                    )
        self._merges = {
            left: np.array(rules, np.int32).T for left, rules in merges.items()
        }

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Load a SentencePiece model. The file is only needed on the driver."""
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        probe = " A  ﬁ\t"
        if model.normalize(probe) != f" {probe}".replace(
            " ", _WORD_MARK
        ) or not model.is_byte(model["<0x00>"]):
            raise ValueError(
                f"{path} must fall back to bytes, add a word mark and leave text otherwise as it is"
            )
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        ranks = np.unique(np.negative(model.get_score(piece_ids)), return_inverse=True)[
            1
        ]
        return cls(dict(zip(model.id_to_piece(piece_ids), ranks.tolist())))

    def followers(self, token: str) -> int:
        """Return a bitmask of the tokens that can follow ``token`` without a cross-boundary merge taking priority."""
        cross_ranks = np.full(len(self.tokens), _INFINITE_RANK + 1)
        for text, created_rank, consumed_rank in self._right_edges.get(token, ()):
            if text in self._merges:
                right_ids, ranks, right_ranks = self._merges[text]
                can_merge = np.maximum(ranks, right_ranks) < consumed_rank
                np.minimum.at(
                    cross_ranks,
                    right_ids[can_merge],
                    np.maximum(ranks[can_merge], created_rank).astype(np.int64),
                )
        allowed = np.ones(len(self.tokens), bool)
        allowed[
            self._edge_tokens[cross_ranks[self._edge_symbols] <= self._edge_ends]
        ] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


def _compute_piece_edges(
    piece: str, ranks: Mapping[str, int]
) -> tuple[list[Edge], list[Edge]] | None:
    """Return the successive left and right edges as ``piece`` is encoded, or None if it never merges into one token."""
    symbols, current_rank = list(piece), -1
    left_ranks = {piece[0]: current_rank}
    right_ranks = {piece[-1]: current_rank}
    while len(symbols) > 1:
        pairs = [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]
        if not pairs:
            return None
        rank, pos = min(pairs)
        if rank < current_rank or not all(
            symbol in ranks for symbol in symbols[pos : pos + 2]
        ):
            raise ValueError(
                f"Not a BPE vocabulary: {piece!r} is not built from pieces ranked before it"
            )
        symbols[pos : pos + 2], current_rank = [symbols[pos] + symbols[pos + 1]], rank
        left_ranks.setdefault(symbols[0], current_rank)
        right_ranks.setdefault(symbols[-1], current_rank)
    left, right = (
        list(zip(side, side.values(), [*list(side.values())[1:], _INFINITE_RANK]))
        for side in (left_ranks, right_ranks)
    )
    return left, right


class CountingTransducer:
    """A lazily compiled transition table, paged by symbol so that memory scales with the Unicode scripts in use."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        self._followers = lru_cache(maxsize=8192)(vocabulary.followers)
        self._symbols = np.repeat(
            np.arange(1, 5, dtype=np.int32),
            np.diff([0, 0x80, 0x800, 2**16, sys.maxunicode + 1]),
        )
        vocab_code_points = [ord(character) for character in vocabulary.characters]
        self._symbols[vocab_code_points] = _FIRST_CHARACTER_SYMBOL + np.arange(
            len(vocab_code_points)
        )
        self._symbols[ord(" ")] = self._symbols[ord(_WORD_MARK)]

        self._states: list[State] = [("", 0, ())]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._pages_per_state = (
            (_FIRST_CHARACTER_SYMBOL + len(vocab_code_points)) >> _PAGE_BITS
        ) + 1
        self._page_starts = np.zeros(self._pages_per_state, np.int32)
        # The first page is never compiled. It is a shared sentinel for all pages that have no transitions yet.
        self._transitions = np.full(1 << _PAGE_BITS, _UNCOMPILED, np.int32)
        self._pages = 1

    @property
    def state_count(self) -> int:
        return len(self._states)

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        return self._symbols.take(code_points)

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``symbols`` from its initial state. Return the final states and emitted token counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            transitions = self._look_up(states, column)
            if len(missing := np.flatnonzero(transitions == _UNCOMPILED)):
                for state, symbol in set(
                    zip(states[missing].tolist(), column[missing].tolist())
                ):
                    self._compile(state, symbol)
                transitions[missing] = self._look_up(states[missing], column[missing])
            states = transitions >> _COUNT_BITS
            counts += transitions & ((1 << _COUNT_BITS) - 1)
        return states, counts

    def _look_up(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        pages = self._page_starts.take(
            states * self._pages_per_state + (symbols >> _PAGE_BITS)
        )
        return self._transitions.take(pages + (symbols & ((1 << _PAGE_BITS) - 1)))

    def _compile(self, source: int, symbol: int) -> None:
        state, emitted = self._step(self._states[source], symbol)
        target = self._numbers.setdefault(state, len(self._states))
        if target == len(self._states):
            self._states.append(state)
            self._page_starts = _ensure_capacity(
                self._page_starts, len(self._states) * self._pages_per_state, 0
            )
        page, offset = divmod(symbol, 1 << _PAGE_BITS)
        page += source * self._pages_per_state
        if not self._page_starts[page]:
            self._page_starts[page] = self._pages << _PAGE_BITS
            self._pages += 1
            self._transitions = _ensure_capacity(
                self._transitions, self._pages << _PAGE_BITS, _UNCOMPILED
            )
        self._transitions[self._page_starts[page] + offset] = (
            target << _COUNT_BITS | emitted
        )

    def _step(self, state: State, symbol: int) -> tuple[State, int]:
        last_token, pending, hypotheses = state
        if symbol < _FIRST_CHARACTER_SYMBOL:
            return self._states[START_STATE], pending + symbol
        vocabulary = self._vocabulary
        character = vocabulary.characters[symbol - _FIRST_CHARACTER_SYMBOL]
        active = []
        for prefix, allowed, completed in (
            *hypotheses,
            ("", self._followers(last_token), pending),
        ):
            if (next_prefix := prefix + character) in vocabulary.prefixes:
                first_id, count = vocabulary.prefixes[next_prefix]
                allowed = (allowed >> (first_id - vocabulary.prefixes[prefix][0])) & (
                    (1 << count) - 1
                )
                # The BPE encoding of a text is unique, so exactly one hypothesis completes a token here.
                if allowed & 1 and vocabulary.tokens[first_id] == next_prefix:
                    last_token, pending, allowed = (
                        vocabulary.tokens[first_id],
                        completed + 1,
                        allowed ^ 1,
                    )
                if allowed:
                    active.append((next_prefix, allowed, completed))
        emitted = min([pending, *(completed for _, _, completed in active)])
        hypotheses = tuple(
            (prefix, allowed, completed - emitted)
            for prefix, allowed, completed in active
        )
        return (last_token, pending - emitted, hypotheses), emitted


def _ensure_capacity(values: np.ndarray, size: int, fill_value: int) -> np.ndarray:
    return (
        values
        if size <= len(values)
        else np.pad(values, (0, size // 2 + 1), constant_values=fill_value)
    )
