"""Query a metric model using joins and aggregations over its tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from tillhouse.metrics.model import Aggregate, Dimension, Lookup, Measure, MetricModel
from tillhouse.operators.grains import aggregate_at_grains, aggregate_small_groups
from tillhouse.operators.joins import hint_hash_join, lookup


@dataclass(frozen=True)
class DerivedDimension:
    """A model ``dimension`` at a coarser grain, such as date to month. ``{}`` in ``sql`` is the source value."""

    name: str
    dimension: str
    sql: str


@dataclass(frozen=True)
class Breakdown:
    """A labelled set of measures, grouped by one dimension or computed as a grand total."""

    label: str
    by: str | DerivedDimension | None
    measures: tuple[str, ...]


@dataclass(frozen=True)
class MetricView:
    """A metric model bound to tables. ``read`` is called for every query, so results reflect current data.

    Fact rows with no lookup match are kept with null dimensions, so sums reconcile at every grain.
    All measures are returned when none are specified. The optional ``read_facts`` receives the min and
    max values a query needs for some fact columns, and may prune rows outside those bounds.
    """

    model: MetricModel
    read: Callable[[str], DataFrame]
    read_facts: Callable[[Mapping[str, tuple]], DataFrame] | None = None

    def query(
        self,
        by: Sequence[str | DerivedDimension] = (),
        measures: Sequence[str] = (),
        filters: Mapping[str, Collection] | None = None,
        top: int | None = None,
        small_groups: bool = False,
    ) -> DataFrame:
        """Aggregate measures at the grain ``by``, attaching each column's description as metadata.

        ``filters`` restricts dimensions to the listed values; ``top`` keeps the top N groups by the
        first measure. ``small_groups`` selects a cheaper plan for grains where every group has few fact rows.
        """
        dimensions = self._dimensions(by)
        selected_measures = self._measures(measures)
        result_df = self._aggregate(
            [dimensions],
            _get_distinct_aggregates(selected_measures),
            filters,
            small_groups=small_groups,
        )
        result_df = result_df.select(
            *_build_columns_with_metadata(
                dimensions, selected_measures, _measure_value_sql
            )
        )
        if top is None:
            return result_df
        return result_df.orderBy(
            desc(selected_measures[0].name), *_get_field_names(dimensions)
        ).limit(top)

    def formatted(
        self, by: Sequence[str | DerivedDimension] = (), measures: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``query``, but return the measures as strings in their declared formats."""
        dimensions = self._dimensions(by)
        selected_measures = self._measures(measures)
        return self._aggregate(
            [dimensions], _get_distinct_aggregates(selected_measures)
        ).select(
            *_build_columns_with_metadata(
                dimensions, selected_measures, _formatted_measure_sql
            )
        )

    def rollup(
        self, by: Sequence[str | DerivedDimension], measures: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate measures for every prefix of ``by``, with the prefix length in ``level``.

        Subtotals are computed from the fact table because distinct counts are not additive.
        """
        dimensions = self._dimensions(by)
        selected_measures = self._measures(measures)
        rollup_df = self._aggregate(
            [dimensions[:level] for level in range(len(dimensions) + 1)],
            _get_distinct_aggregates(selected_measures),
        )
        return rollup_df.select(
            col("_grain").alias("level"),
            *_build_columns_with_metadata(
                dimensions, selected_measures, _measure_value_sql
            ),
        )

    def breakdowns(self, label_col: str, requests: Sequence[Breakdown]) -> DataFrame:
        """Compute multiple breakdowns in one DataFrame from the same snapshot of the tables.

        The columns are ``label_col``, ``member`` (the dimension value as a string) and the measures,
        which are null where not requested. Regardless of the number of requests, the fact table is
        scanned once for all sums and once for all distinct counts.
        """
        snapshot_view = MetricView(self.model, cache(self.read))
        resolved_requests = [
            (
                tuple(self._dimensions([r.by] if r.by else [])),
                self._measures(r.measures),
            )
            for r in requests
        ]
        grains = list(dict.fromkeys(grain for grain, _ in resolved_requests))
        partial_dfs = []
        for kind, aggregate_fn in (
            ("sum", snapshot_view._sums_by_member),
            ("distinct", snapshot_view._counts_by_member),
        ):
            grain_aggregates = [
                (grain, agg)
                for grain, measures in resolved_requests
                for agg in _get_distinct_aggregates(measures)
                if agg.kind == kind
            ]
            if grain_aggregates:
                required_grains, aggregates = (
                    list(dict.fromkeys(items)) for items in zip(*grain_aggregates)
                )
                grain_indices = lit([grains.index(grain) for grain in required_grains])
                partial_dfs.append(
                    aggregate_fn(required_grains, aggregates).withColumn(
                        "_grain", grain_indices[col("_grain")]
                    )
                )
        output_measures = [
            measure
            for measure in self.model.measures
            if any(measure in measures for _, measures in resolved_requests)
        ]
        combined_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            partial_dfs,
        )
        totals_df = combined_df.groupBy("_grain", "member").agg(
            *(
                F.max(name).alias(name)
                for name in _get_field_names(_get_distinct_aggregates(output_measures))
            )
        )

        def render_if_requested(measure: Measure) -> str:
            request_indices = (
                str(index)
                for index, (_, measures) in enumerate(resolved_requests)
                if measure in measures
            )
            return f"IF(_request IN ({', '.join(request_indices)}), {_measure_value_sql(measure)}, NULL)"

        requests_by_grain = lit(
            [
                [
                    index
                    for index, (request_grain, _) in enumerate(resolved_requests)
                    if request_grain == grain
                ]
                for grain in grains
            ]
        )
        return totals_df.withColumn(
            "_request", explode(requests_by_grain[col("_grain")])
        ).select(
            lit([request.label for request in requests])[col("_request")].alias(
                label_col
            ),
            "member",
            *_build_columns_with_metadata([], output_measures, render_if_requested),
        )

    def _sums_by_member(
        self, grains: Sequence[Sequence[Dimension]], sum_aggregates: Sequence[Aggregate]
    ) -> DataFrame:
        """Sum by member, pre-aggregating with one grouping set per join key or fact dimension before the joins."""
        dimensions = list(chain.from_iterable(grains))
        join_keys = _get_lookup_join_keys(dimensions)
        grain_keys = [
            join_keys.get(grain[0].lookup, grain[0].name) if grain else None
            for grain in grains
        ]
        group_cols = [key for key in dict.fromkeys(grain_keys) if key]
        sum_exprs = [
            F.sum(name).alias(name) for name in _get_field_names(sum_aggregates)
        ]
        fact_df = _select_fact_fields(
            self.read(self.model.fact), dimensions, sum_aggregates
        )
        if not group_cols:
            return fact_df.agg(
                lit(0).alias("_grain"), expr("string(NULL) AS member"), *sum_exprs
            )

        # The grand total can be computed from the rows of any single grouping set.
        grain_flags = (
            expr(f"grouping({key or group_cols[0]}) = 0 AS _serves_{n}")
            for n, key in enumerate(grain_keys)
        )
        preaggregated_df = fact_df.groupingSets(
            [[column] for column in group_cols], *group_cols
        ).agg(*grain_flags, *sum_exprs)
        stack_args = ", ".join(
            f"_serves_{n}, {n}, {_dimension_member_sql(grain)}"
            for n, grain in enumerate(grains)
        )
        stacked_df = self._with_lookups(preaggregated_df, dimensions).selectExpr(
            f"stack({len(grains)}, {stack_args}) AS (_serves, _grain, member)",
            *_get_field_names(sum_aggregates),
        )
        if None in grain_keys:
            total_placeholder_df = stacked_df.sparkSession.sql(
                f"SELECT true AS _serves, {grain_keys.index(None)} AS _grain"
            )
            stacked_df = stacked_df.unionByName(
                total_placeholder_df, allowMissingColumns=True
            )
        return stacked_df.where("_serves").groupBy("_grain", "member").agg(*sum_exprs)

    def _counts_by_member(
        self,
        grains: Sequence[Sequence[Dimension]],
        count_aggregates: Sequence[Aggregate],
    ) -> DataFrame:
        return self._aggregate(grains, count_aggregates, as_members=True)

    def _aggregate(
        self,
        grains: Sequence[Sequence[Dimension]],
        aggregates: Sequence[Aggregate],
        filters: Mapping[str, Collection] | None = None,
        as_members: bool = False,
        small_groups: bool = False,
    ) -> DataFrame:
        filters = filters or {}
        sum_cols = [agg.name for agg in aggregates if agg.kind == "sum"]
        distinct_cols = [agg.name for agg in aggregates if agg.kind == "distinct"]
        dimensions = list(
            dict.fromkeys(
                [*chain.from_iterable(grains), *self._dimensions(list(filters))]
            )
        )
        fact_df = _select_fact_fields(
            self._facts_within(filters), dimensions, aggregates
        )
        if any(field.lookup for field in dimensions) and not distinct_cols:
            # Pre-aggregate by join key to shrink the join input and eliminate key skew.
            fact_df = fact_df.groupBy(*fact_df.drop(*sum_cols).columns).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )
        fact_df = self._with_lookups(fact_df, dimensions)
        for name, values in filters.items():
            fact_df = fact_df.where(_isin_null_safe(name, values))
        if small_groups and grains[0]:
            return aggregate_small_groups(
                fact_df, _get_field_names(grains[0]), sum_cols, distinct_cols
            )
        return aggregate_at_grains(
            fact_df,
            [_get_field_names(grain) for grain in grains],
            sum_cols,
            distinct_cols,
            as_members,
        )

    def _facts_within(self, filters: Mapping[str, Collection]) -> DataFrame:
        """Read the fact rows within the join key ranges implied by the dimension filters.

        Unlike the filters, the ranges are pushed down to the fact scan, so a monthly report skips most other data.
        """
        bounds = {}
        for dimension, values in zip(self._dimensions(list(filters)), filters.values()):
            if (table := dimension.lookup) and None not in values:
                lookup_df = self.read(table.table).where(
                    _isin_null_safe(dimension.expression, values)
                )
                if table.fact_key in bounds:
                    lookup_df = lookup_df.where(
                        col(table.key).between(*bounds[table.fact_key])
                    )
                bounds[table.fact_key] = tuple(
                    lookup_df.agg(F.min(table.key), F.max(table.key)).first()
                )
        fact_df = (
            self.read_facts(bounds) if self.read_facts else self.read(self.model.fact)
        )
        for key, (low, high) in bounds.items():
            fact_df = fact_df.where(col(key).between(low, high))
        return fact_df

    def _with_lookups(
        self, fact_df: DataFrame, dimensions: Sequence[Dimension]
    ) -> DataFrame:
        """Add the dimensions that come from lookup tables. Only the referenced tables are joined."""
        for table, key in _get_lookup_join_keys(dimensions).items():
            attributes = (
                f"{field.expression} AS {field.name}"
                for field in dimensions
                if field.lookup == table
            )
            fact_df = lookup(
                fact_df,
                hint_hash_join(
                    self.read(table.table).selectExpr(
                        f"{table.key} AS {key}", *attributes
                    )
                ),
                key,
            )
        return fact_df

    def _dimensions(self, by: Sequence[str | DerivedDimension]) -> list[Dimension]:
        return [
            (
                self.model.dimension(field)
                if isinstance(field, str)
                else self._coarsened(field)
            )
            for field in by
        ]

    def _coarsened(self, field: DerivedDimension) -> Dimension:
        base_dimension = self.model.dimension(field.dimension)
        return replace(
            base_dimension,
            name=field.name,
            expression=field.sql.format(base_dimension.expression),
        )

    def _measures(self, names: Sequence[str]) -> list[Measure]:
        return [self.model.measure(name) for name in names] or list(self.model.measures)


def _get_distinct_aggregates(measures: Sequence[Measure]) -> list[Aggregate]:
    return list(
        dict.fromkeys(agg for measure in measures for agg in measure.aggregates)
    )


def _get_lookup_join_keys(dimensions: Sequence[Dimension]) -> dict[Lookup, str]:
    """Map each referenced lookup table to the alias of its fact-side join key."""
    tables = dict.fromkeys(field.lookup for field in dimensions if field.lookup)
    return {table: f"_key_{index}" for index, table in enumerate(tables)}


def _select_fact_fields(
    fact_df: DataFrame, dimensions: Sequence[Dimension], aggregates: Sequence[Aggregate]
) -> DataFrame:
    return fact_df.selectExpr(
        *(
            f"{table.fact_key} AS {key}"
            for table, key in _get_lookup_join_keys(dimensions).items()
        ),
        *(
            f"{field.expression} AS {field.name}"
            for field in dimensions
            if not field.lookup
        ),
        *(f"{agg.expression} AS {agg.name}" for agg in aggregates),
    )


def _dimension_member_sql(dimensions: Sequence[Dimension]) -> str:
    """Return SQL that casts a row's single grouping dimension to a string."""
    return f"coalesce({', '.join([*(f'string({field.name})' for field in dimensions), 'string(NULL)'])})"


def _get_field_names(fields: Sequence[Dimension | Aggregate]) -> list[str]:
    return [field.name for field in fields]


def _isin_null_safe(expression: str, values: Collection) -> Column:
    column = expr(expression)
    return (
        column.isin(list(values)) | column.isNull()
        if None in values
        else column.isin(list(values))
    )


def _measure_value_sql(measure: Measure) -> str:
    names = ", ".join(_get_field_names(measure.aggregates))
    return f"try_divide({names})" if measure.kind == "ratio" else names


def _formatted_measure_sql(measure: Measure) -> str:
    """Return SQL that formats a measure. Ratios use decimal division, as floats can misround an exact half cent."""
    if measure.kind != "ratio":
        return measure.number_format.apply(_measure_value_sql(measure))
    numerator, denominator = _get_field_names(measure.aggregates)
    return measure.number_format.apply(f"try_divide({numerator} * 1BD, {denominator})")


def _build_columns_with_metadata(
    dimensions: Sequence[Dimension],
    measures: Sequence[Measure],
    render: Callable[[Measure], str],
) -> list[Column]:
    expressions = [*_get_field_names(dimensions), *map(render, measures)]
    return [
        expr(expression).alias(field.name, metadata=field.metadata)
        for field, expression in zip([*dimensions, *measures], expressions)
    ]
