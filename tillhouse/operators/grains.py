"""Compute sums and exact distinct counts at multiple grains in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.scratch import with_bounded_joins
from tillhouse.tuning import compute_task_count

# Row expansion factor that a task of the usual size can handle.
_COPIES_PER_TASK = 16


def aggregate_at_grains(
    rows: DataFrame,
    grains: Sequence[Sequence[str]],
    sum_cols: Sequence[str],
    counted: Sequence[str],
    as_members: bool = False,
) -> DataFrame:
    """For each grain and group, sum the ``sum_cols`` and count the distinct values of each column in ``counted``.

    ``_grain`` is the grain's index in ``grains``, and columns outside that grain are null. The empty
    grain (grand total) returns one row even for empty input. ``as_members`` requires grains of at most
    one column, and returns the value as a string in ``member``, which keeps the rows narrow.

    Rows are hashed into buckets of bounded size by the first counted column, which should have the highest
    cardinality, before being expanded per grain. Each value of that column falls in a single bucket, so its
    distinct counts are additive. The other columns' values are shuffled once per bucket and group.
    Large inputs bucketed this way are aggregated eagerly through ``with_bounded_joins``.
    """
    grain_cols = list(dict.fromkeys(chain.from_iterable(grains)))
    if len(grains) == 1 and len(counted) <= 1 and not as_members:
        count_exprs = (expr(f"count(DISTINCT {name}) AS {name}") for name in counted)
        return rows.groupBy(*grain_cols).agg(
            lit(0).alias("_grain"), *_build_sum_exprs(sum_cols), *count_exprs
        )

    if as_members:
        group_cols = ["_grain", "member"]
        grain_exprs = [[f"string({grain[0] if grain else 'NULL'})"] for grain in grains]
    else:
        group_cols = ["_grain", *grain_cols]
        grain_exprs = [_null_unselected_columns(grain, grain_cols) for grain in grains]
    expand_grains_sql = _stack_sql(
        [[str(index), *exprs] for index, exprs in enumerate(grain_exprs)], group_cols
    )

    bucket_cols = counted[:1]
    other_distinct_cols = counted[1:]
    num_partitions = compute_task_count(
        rows, max(1, len(grains) * len(counted) / _COPIES_PER_TASK)
    )
    if counted:
        # Distinct counts ignore nulls, so rows with a null value can go to any bucket.
        bucketed_df = _in_shares(
            rows,
            f"IF({counted[0]} IS NULL, xxhash64(*), xxhash64({counted[0]}))",
            num_partitions,
        )
        deduplicated_df = _deduplicate_within_buckets(
            bucketed_df.selectExpr("_share", expand_grains_sql, *sum_cols, *counted),
            group_cols,
            sum_cols,
            counted,
        )
        partial_df = deduplicated_df.groupBy(
            "_share", *group_cols, *other_distinct_cols
        ).agg(*_build_sum_exprs(sum_cols), *_build_count_exprs(bucket_cols))
    else:
        partial_df = rows.selectExpr(expand_grains_sql, *sum_cols)
    if other_distinct_cols:
        partial_df = partial_df.repartition(
            num_partitions, *group_cols, *other_distinct_cols
        )
        partial_df = partial_df.groupBy(*group_cols, *other_distinct_cols).agg(
            *_build_sum_exprs([*sum_cols, *bucket_cols])
        )
    for index, grain in enumerate(grains):
        if not grain:
            partial_df = partial_df.unionByName(
                rows.sparkSession.sql(f"SELECT {index} AS _grain"),
                allowMissingColumns=True,
            )
    total_count_exprs = (
        expr(f"zeroifnull(sum({name})) AS {name}") for name in bucket_cols
    )
    totals_df = partial_df.groupBy(*group_cols).agg(
        *_build_sum_exprs(sum_cols),
        *total_count_exprs,
        *_build_count_exprs(other_distinct_cols),
    )
    return with_bounded_joins(totals_df, rows) if counted else totals_df


def aggregate_small_groups(
    rows: DataFrame,
    grain: Sequence[str],
    sum_cols: Sequence[str],
    counted: Sequence[str],
) -> DataFrame:
    """Like ``aggregate_at_grains``, for a single grain too fine to benefit from map-side aggregation.

    Each group falls in one bucket of bounded size, so the rows are shuffled only once.
    """
    bucketed_df = _in_shares(
        rows, f"xxhash64({', '.join(grain)})", compute_task_count(rows)
    )
    deduplicated_df = _deduplicate_within_buckets(bucketed_df, grain, sum_cols, counted)
    totals_df = deduplicated_df.groupBy("_share", *grain).agg(
        lit(0).alias("_grain"),
        *_build_sum_exprs(sum_cols),
        *_build_count_exprs(counted),
    )
    return with_bounded_joins(totals_df.drop("_share"), rows)


def _in_shares(rows: DataFrame, hash_sql: str, num_buckets: int) -> DataFrame:
    """Repartition by hash bucket (``_share``). Any grouping that includes that column needs no further shuffle."""
    return rows.selectExpr(
        "*", f"int(pmod({hash_sql}, {num_buckets})) AS _share"
    ).repartitionById(num_buckets, "_share")


def _deduplicate_within_buckets(
    rows: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
    counted: Sequence[str],
) -> DataFrame:
    """Return one row per bucket, group and value of each counted column. Only the first column's rows hold sums."""
    if len(counted) > 1:
        value_cols = [*counted, *sum_cols]
        projections = [
            _null_unselected_columns([counted[0], *sum_cols], value_cols),
            *(_null_unselected_columns([name], value_cols) for name in counted[1:]),
        ]
        rows = rows.selectExpr(
            "_share", *group_cols, _stack_sql(projections, value_cols)
        )
    dedup_cols = ["_share", *group_cols, *counted]
    return (
        rows.groupBy(*dedup_cols).agg(*_build_sum_exprs(sum_cols))
        if sum_cols
        else rows.select(*dedup_cols).distinct()
    )


def _null_unselected_columns(kept: Sequence[str], names: Sequence[str]) -> list[str]:
    return [name if name in kept else "NULL" for name in names]


def _stack_sql(rows: Sequence[Sequence[str]], names: Sequence[str]) -> str:
    return f"stack({len(rows)}, {', '.join(chain.from_iterable(rows))}) AS ({', '.join(names)})"


def _build_sum_exprs(names: Sequence[str]) -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in names]


def _build_count_exprs(names: Sequence[str]) -> list[Column]:
    return [expr(f"count({name}) AS {name}") for name in names]
