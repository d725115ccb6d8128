"""Score how likely a value is to be a secret, using a compact summary that can be merged on concatenation."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)change.?me|your[_ -]|placeholder|redacted|x{5}|\*{3}"
)
# The longest placeholder keyword can extend this many characters to either side of a concatenation boundary.
_BOUNDARY_LENGTH = len("placeholder") - 1
_BRACKETED_PATTERN = re.compile(r"(?i)(\$?\{.*\}|<.*>|%.*[%s])$")
_NON_WORD_PATTERN = re.compile(r"\W")
_NON_NAME_PATTERN = re.compile(r"\d|[^\w.-]")
_ENTROPY_THRESHOLD_BITS = 32
_MIN_LITERAL_LENGTH = 6
# Higher counts cannot change the weight: a value this long either repeats one character or meets the entropy threshold.
_MAX_COUNT = 2**_ENTROPY_THRESHOLD_BITS


class _CharacterStats(NamedTuple):
    length: int
    spaces: int
    newlines: int
    digits: int
    non_word: int
    non_name: int


@dataclass(slots=True)
class ValueSummary:
    """The statistics needed to compute a value's ``weight``.

    Total entropy never decreases under concatenation, so ``characters`` is None once the entropy threshold is reached.
    """

    head: str
    tail: str
    tally: _CharacterStats
    characters: Counter[str] | None
    has_stand_in_word: bool

    @classmethod
    def of(cls, value: str) -> ValueSummary:
        stats = _CharacterStats(
            length=len(value),
            spaces=value.count(" "),
            newlines=value.count("\n"),
            digits=sum(map(str.isdigit, value)),
            non_word=_NON_WORD_PATTERN.subn("", value)[1],
            non_name=_NON_NAME_PATTERN.subn("", value)[1],
        )
        char_counts = _cap_counts_if_low_entropy(Counter(value))
        return cls(
            value[:_BOUNDARY_LENGTH],
            value[-_BOUNDARY_LENGTH:],
            stats,
            char_counts,
            bool(_PLACEHOLDER_PATTERN.search(value)),
        )

    def __add__(self, other: ValueSummary) -> ValueSummary:
        if not self.head or not other.head:
            return self if self.head else other
        is_high_entropy = self.characters is None or other.characters is None
        has_boundary_placeholder = bool(
            _PLACEHOLDER_PATTERN.search(self.tail + other.head)
        )
        return ValueSummary(
            (self.head + other.head)[:_BOUNDARY_LENGTH],
            (self.tail + other.tail)[-_BOUNDARY_LENGTH:],
            _CharacterStats(
                *(
                    min(left + right, _MAX_COUNT)
                    for left, right in zip(self.tally, other.tally)
                )
            ),
            (
                None
                if is_high_entropy
                else _cap_counts_if_low_entropy(self.characters + other.characters)
            ),
            self.has_stand_in_word
            or other.has_stand_in_word
            or has_boundary_placeholder,
        )

    def weight(self, quoted: bool) -> float:
        """Score the value from 0 to 1 by its entropy.

        Short values, placeholders and unquoted identifiers score 0, and sentences are down-weighted.
        """
        if (
            self.tally.length < _MIN_LITERAL_LENGTH
            or (not quoted and self._is_name())
            or self._is_stand_in()
        ):
            return 0.0
        entropy_bits = (
            _ENTROPY_THRESHOLD_BITS
            if self.characters is None
            else _compute_entropy_bits(self.characters)
        )
        is_sentence = self.tally.spaces >= 2 and not self.tally.digits
        return entropy_bits / _ENTROPY_THRESHOLD_BITS * (0.4 if is_sentence else 1.0)

    def _is_name(self) -> bool:
        """Check whether the value is a word or dotted name, optionally ending in ``!``, ``?`` or ``:``.

        When unquoted, such values are treated as prose or variable references.
        """
        return self.tally.non_name == int(self.tail[-1] in "!?:")

    def _is_stand_in(self) -> bool:
        trailing_newlines = int(self.tail.endswith("\n"))
        is_variable = (
            self.head.startswith("$") and self.tally.non_word == 1 + trailing_newlines
        )
        is_bracketed = (
            self.tally.newlines == trailing_newlines
            and _BRACKETED_PATTERN.match(self.head[:2] + self.tail[-2:])
        )
        return self.has_stand_in_word or is_variable or bool(is_bracketed)


def _compute_entropy_bits(char_counts: Counter[str]) -> float:
    length = char_counts.total()
    return sum(count * math.log2(length / count) for count in char_counts.values())


def _cap_counts_if_low_entropy(char_counts: Counter[str]) -> Counter[str] | None:
    if _compute_entropy_bits(char_counts) >= _ENTROPY_THRESHOLD_BITS:
        return None
    return Counter(
        {char: min(count, _MAX_COUNT) for char, count in char_counts.items()}
    )
