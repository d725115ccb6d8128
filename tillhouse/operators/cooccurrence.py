"""Compute exact co-occurrence counts for item pairs that meet a minimum support threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, expr, lit, row_number

from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize, materialize_and_measure
from tillhouse.tuning import SHUFFLE_PARTITIONS


def find_frequent_pairs(
    memberships_df: DataFrame, min_support: int, chunk_size: int = 200
) -> DataFrame:
    """Find item pairs ``a < b`` that co-occur in at least ``min_support`` groups.

    ``memberships_df`` has non-null ``group`` and ``item`` columns; duplicates are ignored. The result
    counts the groups containing both items (``shared``), those containing each item (``groups_a``,
    ``groups_b``), and all groups (``all_groups``).

    Infrequent items are pruned before pairs are generated. Wide groups, those with more than
    ``chunk_size`` items, are not fully expanded either. Each item is skipped in its ``min_support - 1``
    largest wide groups: a frequent pair still co-occurs in its smallest shared group, and the
    skipped groups are then checked for those candidate pairs only. The cost of a very large group
    is therefore linear in its size rather than quadratic.
    """
    members_df = materialize(memberships_df.select("group", "item").distinct())
    group_sizes_df, group_stats = materialize_and_measure(
        members_df.groupBy("group").agg(count("*").alias("size")),
        all=count("*"),
        wide=expr(f"count_if(size > {chunk_size})"),
    )
    frequent_items_df = (
        members_df.groupBy("item")
        .agg(count("*").alias("groups"))
        .where(f"groups >= {min_support}")
    )
    eligible_df = lookup(members_df, frequent_items_df, "item", "left_semi")
    if group_stats["wide"]:
        pair_counts_df = _count_pairs_with_wide_groups(
            eligible_df,
            group_sizes_df.where(f"size > {chunk_size}"),
            min_support,
            chunk_size,
        )
    else:
        pair_counts_df = _count(
            _explode_pairs(_collect_item_lists(eligible_df, "group"))
        )

    pairs_df = pair_counts_df.where(f"shared >= {min_support}")
    for item_col in ("a", "b"):
        pairs_df = lookup(
            pairs_df,
            frequent_items_df.selectExpr(
                f"item AS {item_col}", f"groups AS groups_{item_col}"
            ),
            item_col,
        )
    return pairs_df.withColumn("all_groups", lit(group_stats["all"]).cast("bigint"))


def _count_pairs_with_wide_groups(
    members_df: DataFrame, wide_groups_df: DataFrame, min_support: int, chunk_size: int
) -> DataFrame:
    narrow_members_df = lookup(members_df, wide_groups_df, "group", "left_anti")
    wide_members_df = materialize(lookup(members_df, wide_groups_df, "group", "inner"))
    group_size_window = Window.partitionBy("item").orderBy(desc("size"), "group")
    skipped_df = wide_members_df.withColumn(
        "rank", row_number().over(group_size_window)
    ).where(f"rank < {min_support}")
    remaining_df = wide_members_df.join(skipped_df, ["group", "item"], "left_anti")
    pairs_df = _explode_pairs(
        _collect_item_lists(narrow_members_df, "group")
    ).unionByName(_generate_chunked_pairs(remaining_df, chunk_size))
    candidates_df = materialize(_count(pairs_df))
    skipped_counts_df = _count(
        _find_skipped_cooccurrences(candidates_df, skipped_df, wide_members_df)
    )
    return (
        candidates_df.unionByName(skipped_counts_df)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )


def _collect_item_lists(members_df: DataFrame, *group_cols: str) -> DataFrame:
    """Collect items into arrays. Only safe for groups or chunks of at most about ``chunk_size`` items."""
    return members_df.groupBy(*group_cols).agg(collect_list("item").alias("items"))


def _count(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("a", "b").agg(count("*").alias("shared"))


def _explode_pairs(chunks_df: DataFrame) -> DataFrame:
    sorted_items_df = chunks_df.where("size(items) > 1").selectExpr(
        "sort_array(items) AS items"
    )
    exploded_df = sorted_items_df.selectExpr(
        "items", "posexplode(items) AS (position, a)"
    )
    return exploded_df.selectExpr(
        "a", "explode(slice(items, position + 2, size(items))) AS b"
    )


def _generate_chunked_pairs(members_df: DataFrame, chunk_size: int) -> DataFrame:
    """Pair the remaining items of wide groups two chunks at a time to distribute the work across the cluster."""
    chunk_counts_df = members_df.groupBy("group").agg(
        expr(f"ceil(count(*) / {chunk_size}) AS chunk_count")
    )
    chunked_members_df = lookup(members_df, chunk_counts_df, "group").withColumn(
        "chunk", expr("pmod(xxhash64(item), chunk_count)")
    )
    chunks_df = _collect_item_lists(chunked_members_df, "group", "chunk")
    chunk_pairs_df = chunks_df.where("chunk > 0").selectExpr(
        "group", "chunk", "explode(sequence(0, chunk - 1)) AS other"
    )
    other_chunks_df = chunks_df.selectExpr(
        "group", "chunk AS other", "items AS other_items"
    )
    cross_chunk_pairs_df = (
        chunk_pairs_df.join(chunks_df, ["group", "chunk"])
        .join(other_chunks_df, ["group", "other"])
        .repartition(SHUFFLE_PARTITIONS.of(members_df), "group", "chunk", "other")
        .selectExpr("explode(items) AS x", "other_items")
        .selectExpr("x", "explode(other_items) AS y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )
    return _explode_pairs(chunks_df).unionByName(cross_chunk_pairs_df)


def _find_skipped_cooccurrences(
    candidates_df: DataFrame, skipped_df: DataFrame, wide_members_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared group in which either item was skipped."""

    def find_shared_groups(skipped_col: str, other_col: str) -> DataFrame:
        skipped_groups_df = lookup(
            candidates_df,
            skipped_df.selectExpr(f"item AS {skipped_col}", "group"),
            skipped_col,
            "inner",
        )
        shared_groups_df = skipped_groups_df.join(
            wide_members_df.selectExpr("group", f"item AS {other_col}"),
            ["group", other_col],
            "left_semi",
        )
        return shared_groups_df.select("a", "b", "group")

    return (
        find_shared_groups("a", "b")
        .unionByName(find_shared_groups("b", "a"))
        .distinct()
    )
