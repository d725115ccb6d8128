"""Metric model definitions, as plain dataclasses that can be serialized and reloaded."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from hashlib import sha256
from typing import Any, Literal

from tillhouse.functions.numbers import format_grouped_number

_CURRENCY_SYMBOLS = {None: "", "USD": "$"}


@dataclass(frozen=True)
class NumberFormat:
    """A measure's display format: a fixed number of decimal places and an optional currency."""

    decimal_places: int
    currency: str | None = None

    def apply(self, number: str) -> str:
        return format_grouped_number(
            number,
            self.decimal_places,
            _CURRENCY_SYMBOLS.get(self.currency, f"{self.currency} "),
        )


@dataclass(frozen=True)
class Lookup:
    """A dimension table whose unique ``key`` is referenced by the fact table's foreign key ``fact_key``."""

    table: str
    key: str
    fact_key: str


@dataclass(frozen=True)
class FieldDescription:
    """A field's display name, comment and synonyms."""

    display_name: str
    comment: str
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Dimension:
    """A grouping attribute, defined by a SQL expression over the fact table or a lookup table."""

    name: str
    lookup: Lookup | None
    expression: str
    description: FieldDescription

    @property
    def metadata(self) -> dict[str, Any]:
        return asdict(self.description)


@dataclass(frozen=True)
class Aggregate:
    """The sum or distinct count of a fact expression, shared by all measures that use it."""

    kind: Literal["sum", "distinct"]
    expression: str

    @property
    def name(self) -> str:
        return f"_{self.kind}_{sha256(self.expression.encode()).hexdigest()[:12]}"


@dataclass(frozen=True)
class Measure:
    """The ``sum`` or ``distinct`` count of a fact expression, or the ``ratio`` of a sum to a distinct count.

    Measures never reference each other, so redefining one does not affect the others.
    """

    name: str
    kind: Literal["sum", "distinct", "ratio"]
    inputs: tuple[str, ...]
    number_format: NumberFormat
    description: FieldDescription

    @property
    def aggregates(self) -> list[Aggregate]:
        kinds = ("sum", "distinct") if self.kind == "ratio" else (self.kind,)
        return [
            Aggregate(kind, expression)
            for kind, expression in zip(kinds, self.inputs, strict=True)
        ]

    @property
    def metadata(self) -> dict[str, Any]:
        return {**asdict(self.description), "number_format": asdict(self.number_format)}


@dataclass(frozen=True)
class MetricModel:
    """Named dimensions and measures over the table ``fact``."""

    fact: str
    comment: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]

    def __post_init__(self) -> None:
        names = [field.name for field in (*self.dimensions, *self.measures)]
        if len(set(names)) < len(names):
            raise ValueError("Every dimension and measure needs a name of its own")

    def redefined(self, *fields: Dimension | Measure) -> MetricModel:
        """Return a copy of this model with ``fields`` replacing the existing fields of the same names."""
        existing = (
            (self.dimension if isinstance(field, Dimension) else self.measure)(
                field.name
            )
            for field in fields
        )
        overrides = dict(zip(existing, fields))
        dimensions = tuple(overrides.get(field, field) for field in self.dimensions)
        return replace(
            self,
            dimensions=dimensions,
            measures=tuple(overrides.get(field, field) for field in self.measures),
        )

    def dimension(self, name: str) -> Dimension:
        return _find_field(self.dimensions, name, "dimension")

    def measure(self, name: str) -> Measure:
        return _find_field(self.measures, name, "measure")

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> MetricModel:
        data = json.loads(text, object_hook=_lists_to_tuples)
        dimensions = (
            Dimension(**_deserialize_field(field, lookup=Lookup))
            for field in data["dimensions"]
        )
        measures = (
            Measure(**_deserialize_field(field, number_format=NumberFormat))
            for field in data["measures"]
        )
        return cls(data["fact"], data["comment"], tuple(dimensions), tuple(measures))


def _find_field(fields: tuple, name: str, kind: str) -> Any:
    for field in fields:
        if field.name == name:
            return field
    raise KeyError(
        f"There is no {kind} {name!r}; choose from {', '.join(field.name for field in fields)}"
    )


def _lists_to_tuples(saved: dict[str, Any]) -> dict[str, Any]:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in saved.items()
    }


def _deserialize_field(field: dict[str, Any], **nested_types: type) -> dict[str, Any]:
    classes = {"description": FieldDescription, **nested_types}
    return {
        key: classes[key](**value) if key in classes and value else value
        for key, value in field.items()
    }
