"""Lex assignments in source code and configuration files, and propagate constants through them.

One lexer handles all common syntaxes, since a document may mix them with prose: ``a = "x" + b``,
``a: str = 'x'``, ``a := "x"``, ``"a": "x"``, ``a => 'x'``, ``a += "x"``, ``env["A"] = b``,
``export A=${B}x``, ``#define A "x"``, ``ENV A x`` and ``<a>x</a>``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

import regex

_OPERATOR = regex.compile(
    r"[=:>]+|\#define[ \t]+(?P<name>\w+)[ \t]|ENV[ \t]+(?P<name>\w+)[ \t]"
)
_ASSIGNMENT_OPERATORS = {"=", ":", ":=", "=>"}
# The next two patterns match backwards from an operator.
_TARGET = regex.compile(
    r"""(?r)(?P<name>[\w.-]+)(?:["']\]?)?"""
    r"(?::[ ]?&?(?:str|[Ss]tring|bytes|Final)|[ ]string|\[\])?[ \t]*(?P<appends>\+)?"
)
_OPENING_TAG = regex.compile(r"(?r)<(?P<name>[\w.-]+)")
_ELEMENT_TEXT = regex.compile(r"\s*+(?P<text>[^<>\s]++)\s*+</")
_TERM = regex.compile(
    r'''[ \t]*+(?:\(\s*+|\\\r?\n\s*+)?
    (?: (?P<prefix>[bfru]{0,2})(?: """(?P<quoted>(?s:.*?))""" | \'\'\'(?P<quoted>(?s:.*?))\'\'\'
            | "(?P<quoted>(?:[^"\\\n]++|\\.)*+)" | '(?P<quoted>(?:[^'\\\n]++|\\.)*+)' | `(?P<quoted>[^`\n]*+)` )
      | (?P<bare>(?:\$\{[\w.-]++\}|[^\s"'`,;&<>()\[\]{}$]++|\$)++)(?P<call>[(\[])? )''',
    regex.VERBOSE,
)
_CONCAT_OPERATOR = regex.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]*["'$]))\s*+|[ \t]*+(?:\\\r?\n\s*+)?(?=["'])"""
)
_NEXT_LINE_STRING = regex.compile(r"""\s++(?=["'])""")
_NAME = regex.compile(r"[\w.-]++")
_PLACEHOLDER = regex.compile(
    r"[$#]?\{\{?[ ]?(?P<name>[\w.-]++)[ ]?\}\}?|\$(?P<name>[A-Za-z_]\w*)"
)

_Summary = TypeVar("_Summary")


class Term(NamedTuple):
    """One operand of an assignment: ``text[start:end]``, without its quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    name: str
    terms: list[Term]
    appends: bool = False
    rebinds: bool = True


@dataclass(eq=False)
class Constant:
    """The value assigned to ``name``. ``parts`` is an ordered list of text spans and other constants."""

    name: str
    quoted: bool = False
    parts: list[tuple[int, int] | Constant] = field(default_factory=list)

    @property
    def literals(self) -> list[tuple[int, int]]:
        return [part for part in self.parts if not isinstance(part, Constant)]

    @property
    def sources(self) -> list[Constant]:
        return [part for part in self.parts if isinstance(part, Constant)]

    def add_literal(self, start: int, end: int) -> None:
        if start < end:
            self.parts.append((start, end))

    def add_source(self, source: Constant) -> None:
        self.parts.append(source)
        self.quoted |= source.quoted


class _TermSuffix(NamedTuple):
    """The suffix of a term that begins with the placeholder at ``start``, resolved to ``constant``."""

    start: int
    constant: Constant


def lex_assignments(
    text: str, start: int = 0, end: int | None = None, bare: bool = False
) -> Iterator[Assignment]:
    """Yield the assignments in ``text[start:end]`` in order, including those inside strings (e.g. connection strings).

    Inside an unquoted (``bare``) term, every value extends to the term's end, so one pass finds them all.
    Only strings recurse further, and depth is bounded because strings with the same quote style cannot nest.
    """
    while operator := _OPERATOR.search(text, start, end):
        start = operator.end()
        if operator[0] == ">":
            tag = _OPENING_TAG.match(text, 0, operator.start())
            if tag and (element := _ELEMENT_TEXT.match(text, start, end)):
                yield Assignment(
                    tag["name"], [Term(*element.span("text"), quoted=True)]
                )
            continue
        target = (
            _TARGET.match(text, 0, operator.start())
            if operator[0] in _ASSIGNMENT_OPERATORS
            else None
        )
        if name := target["name"] if target else operator["name"]:
            name = name.lstrip("-.")
            appends = bool(target and target["appends"])
            if bare:
                terms = [Term(start, end, quoted=False)] if start < end else []
                # ``db:3306`` in a URL must not shadow a variable named ``db``.
                yield Assignment(name, terms, appends, rebinds=operator[0] != ":")
                continue
            terms, start = _lex_expression(text, start, end)
            yield Assignment(name, terms, appends)
            for term in terms:
                yield from lex_assignments(
                    text, term.start, term.end, bare=not term.quoted
                )


def _lex_expression(
    text: str, position: int, end: int | None
) -> tuple[list[Term], int]:
    """Return the operands of a concatenation, up to the first call or subscript, and the position to resume lexing."""
    terms: list[Term] = []
    in_parentheses = False
    while term := _TERM.match(text, position, end):
        position = term.end()
        if term["call"]:
            break
        quoted = term["bare"] is None
        terms.append(Term(*term.span("quoted" if quoted else "bare"), quoted))
        in_parentheses |= term[0].lstrip().startswith("(")
        separator = _CONCAT_OPERATOR.match(text, position, end) or (
            in_parentheses and _NEXT_LINE_STRING.match(text, position, end)
        )
        if not separator:
            break
        position = separator.end()
    return terms, position


def propagate_constants(text: str) -> list[Constant]:
    """Resolve every assignment in ``text`` to a constant.

    A name resolves to its most recent assignment. Forward references resolve to its last assignment in the text.
    """
    assignments = list(lex_assignments(text))
    bindings: dict[str, Constant] = {}
    _resolve_assignments(text, assignments, bindings)
    return _resolve_assignments(text, assignments, bindings)


def summarize_values(
    text: str, constants: Collection[Constant], summarize: Callable[[str], _Summary]
) -> dict[Constant, _Summary]:
    """Summarize each constant's full value. ``summarize(a) + summarize(b)`` must be equivalent to ``summarize(a + b)``.

    Values are never materialized, since ``b = a + a; c = b + b`` doubles their length at each step.
    """
    sorted_constants = _topological_sort(constants)
    empty_summary = summarize("")
    summaries: dict[tuple[int, int] | Constant, _Summary] = {}
    # Literals with the same end offset, as in ``a=b=c``, reuse the next shorter one's summary to avoid rescanning it.
    longest_by_end: dict[int, tuple[int, _Summary]] = {}
    for start, end in sorted(
        {span for constant in sorted_constants for span in constant.literals},
        reverse=True,
    ):
        suffix_start, suffix_summary = longest_by_end.get(end, (end, empty_summary))
        summaries[start, end] = summarize(text[start:suffix_start]) + suffix_summary
        longest_by_end[end] = start, summaries[start, end]
    for constant in sorted_constants:
        summaries[constant] = sum(
            (summaries[part] for part in constant.parts), empty_summary
        )
    return {constant: summaries[constant] for constant in constants}


def _topological_sort(constants: Collection[Constant]) -> list[Constant]:
    """Return the constants and their transitive dependencies, deduplicated and with dependencies first."""
    ordered: list[Constant] = []
    visited: set[Constant] = set()
    stack = [(constant, False) for constant in constants]
    while stack:
        constant, is_expanded = stack.pop()
        if is_expanded:
            ordered.append(constant)
        elif constant not in visited:
            visited.add(constant)
            stack += [
                (constant, True),
                *((source, False) for source in constant.sources),
            ]
    return ordered


def _resolve_assignments(
    text: str, assignments: list[Assignment], bindings: dict[str, Constant]
) -> list[Constant]:
    # Values inside an unquoted term share its end offset and suffixes, so cache these to expand the term only once.
    suffixes_by_end: dict[int, list[_TermSuffix]] = {}
    return [
        _resolve_assignment(text, assignment, bindings, suffixes_by_end)
        for assignment in assignments
    ]


def _resolve_assignment(
    text: str,
    assignment: Assignment,
    bindings: dict[str, Constant],
    suffixes_by_end: dict[int, list[_TermSuffix]],
) -> Constant:
    constant = Constant(assignment.name)
    if assignment.appends and assignment.name in bindings:
        constant.add_source(bindings[assignment.name])
    for start, end, quoted in assignment.terms:
        if (
            not quoted
            and _NAME.fullmatch(text, start, end)
            and text[start:end] in bindings
        ):
            constant.add_source(bindings[text[start:end]])
            continue
        constant.quoted |= quoted
        if quoted:
            suffixes = _expand_placeholders(text, start, end, bindings)
        elif (suffixes := suffixes_by_end.get(end)) is None:
            suffixes = suffixes_by_end[end] = _expand_placeholders(
                text, start, end, bindings
            )
        while suffixes and suffixes[-1].start < start:
            suffixes.pop()
        _append_term_suffix(constant, start, end, suffixes)
    if assignment.rebinds or assignment.name not in bindings:
        bindings[assignment.name] = constant
    return constant


def _expand_placeholders(
    text: str, start: int, end: int, bindings: dict[str, Constant]
) -> list[_TermSuffix]:
    """Return a suffix for each placeholder in ``text[start:end]`` that references a bound name, in reverse order."""
    suffixes: list[_TermSuffix] = []
    for reference in reversed(list(_PLACEHOLDER.finditer(text, start, end))):
        if reference["name"] in bindings:
            constant = Constant(reference["name"])
            constant.add_source(bindings[reference["name"]])
            _append_term_suffix(constant, reference.end(), end, suffixes)
            suffixes.append(_TermSuffix(reference.start(), constant))
    return suffixes


def _append_term_suffix(
    constant: Constant, start: int, end: int, suffixes: list[_TermSuffix]
) -> None:
    """Append a term from ``start`` onward to ``constant``, reusing the resolved ``suffixes`` after that offset."""
    constant.add_literal(start, suffixes[-1].start if suffixes else end)
    if suffixes:
        constant.add_source(suffixes[-1].constant)
