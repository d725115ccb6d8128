"""Change data capture (CDC): build SCD Type 1 and Type 2 tables from change feeds, and diff snapshots.

All merges are idempotent and independent of batch order and size.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    concat_ws,
    desc,
    expr,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.text import quoted_name
from tillhouse.operators.ordered import (
    OrderedGroups,
    order_within_groups,
    next_value,
    previous_value,
)
from tillhouse.tuning import MAX_BROADCAST_KEYS, is_small

# Matches the current version of each record in a history table.
IS_CURRENT = "end_at IS NULL"
# A timeline row is superseded if the next row has the same change timestamp.
_IS_EFFECTIVE_VERSION = "end_at IS DISTINCT FROM start_at"

# Repartitions the rows affected by a merge. Unaffected rows keep their input partitioning.
LayoutTransform = Callable[[DataFrame], DataFrame] | None


@dataclass(frozen=True)
class ChangeKeys:
    """The columns that identify and order the rows of a change feed.

    ``delivery`` is the sequence number assigned by the loader: equal numbers are identical retries, and
    the highest takes precedence among rows with the same ``key`` and ``changed_at``. A row with a null key
    is never merged with another delivery, so that data quality rules can count it later.
    """

    key: str
    changed_at: str
    delivery: str = "delivery_no"

    @property
    def keyless_delivery(self) -> str:
        """SQL that, when grouped with ``key``, puts each null-key delivery in its own group."""
        return f"CASE WHEN {self.key} IS NULL THEN {self.delivery} END"

    @property
    def record(self) -> str:
        """Comma-separated SQL expressions that identify a record across its versions."""
        return f"{self.key}, {self.keyless_delivery}"


def latest(changes: DataFrame, keys: ChangeKeys) -> DataFrame:
    """Return the latest row for each key (SCD Type 1).

    Spark applies the top-1 filter within each input partition before the shuffle, so a skewed key
    sends only one row per partition to the window.
    """
    latest_window = Window.partitionBy(keys.key, expr(keys.keyless_delivery)).orderBy(
        desc(keys.changed_at), desc(keys.delivery)
    )
    return (
        changes.withColumn("_rank", row_number().over(latest_window))
        .where("_rank = 1")
        .drop("_rank")
    )


def as_open_versions(df: DataFrame, keys: ChangeKeys) -> DataFrame:
    """Mark every row as a current version. Applied to ``latest``, this cheaply gives the open rows of ``history``."""
    return df.selectExpr(
        "*", f"{keys.changed_at} AS start_at", "CAST(NULL AS TIMESTAMP) AS end_at"
    )


def history(changes: DataFrame, keys: ChangeKeys) -> DataFrame:
    """Return one version per key and change timestamp, valid over ``[start_at, end_at)`` (SCD Type 2)."""
    return build_ordered_versions(changes, keys).rows().drop("_keyless")


def build_ordered_versions(changes: DataFrame, keys: ChangeKeys) -> OrderedGroups:
    """Return the rows of ``history`` as ordered groups for further window calculations."""
    return _build_timeline(changes, keys).where(_IS_EFFECTIVE_VERSION)


def _build_timeline(
    changes: DataFrame, keys: ChangeKeys, *tie_breakers: str
) -> OrderedGroups:
    """Make each row valid until the next change, so versions can be deduplicated and closed in one pass."""
    versions_df = changes.selectExpr(
        "*", f"{keys.changed_at} AS start_at", f"{keys.keyless_delivery} AS _keyless"
    )
    ordered_groups = order_within_groups(
        versions_df, [keys.key, "_keyless"], ["start_at", keys.delivery, *tie_breakers]
    )
    return ordered_groups.add(end_at=next_value("start_at"))


def merge_latest(
    stored: DataFrame,
    changes: DataFrame,
    keys: ChangeKeys,
    arrange: LayoutTransform = None,
) -> DataFrame:
    """Upsert changes into a current-state table. An older row never overwrites a newer one."""
    affected_df, unaffected_df = split_by_changed_keys(stored, changes, keys.record)
    merged_df = latest(affected_df.unionByName(changes, allowMissingColumns=True), keys)
    return unaffected_df.unionByName(
        arrange(merged_df) if arrange else merged_df, allowMissingColumns=True
    )


def merge_history(
    stored: DataFrame,
    changes: DataFrame,
    keys: ChangeKeys,
    arrange: LayoutTransform = None,
) -> DataFrame:
    """Merge changes into an SCD Type 2 table. A late-arriving row splits the interval it falls in.

    A row inside a stored interval ends no later than that interval did. Replaying old rows therefore
    does not reopen a record that a full sync marked as deleted.
    """
    affected_df, unaffected_df = split_by_changed_keys(stored, changes, keys.record)
    versions_df = affected_df.selectExpr(
        "* EXCEPT (start_at, end_at)", "struct(start_at, end_at) AS _stored"
    )
    timeline = _build_timeline(
        versions_df.unionByName(changes, allowMissingColumns=True), keys, "_stored"
    )
    effective_df = (
        timeline.add(_before=previous_value("_stored"))
        .where(_IS_EFFECTIVE_VERSION)
        .rows()
    )
    inherited_end_sql = "IF(_before.start_at = start_at OR _before.end_at > start_at, _before.end_at, NULL)"
    merged_df = effective_df.withColumn(
        "end_at", expr(f"least(end_at, _stored.end_at, {inherited_end_sql})")
    )
    merged_df = merged_df.drop("_keyless", "_stored", "_before")
    return unaffected_df.unionByName(
        arrange(merged_df) if arrange else merged_df, allowMissingColumns=True
    )


def filter_new_changes(
    changes: DataFrame, stored: DataFrame, keys: ChangeKeys, keeps_history: bool
) -> DataFrame:
    """Filter out replayed or superseded changes that a merge would discard."""
    identity_sql = (
        f"struct({keys.record}, {keys.changed_at})"
        if keeps_history
        else f"struct({keys.record})"
    )
    sequence_sql = f"struct({keys.changed_at}, {keys.delivery})"
    existing_df = stored.selectExpr(
        f"{identity_sql} AS _identity", f"{sequence_sql} AS _standing"
    )
    return changes.join(
        existing_df,
        expr(f"{identity_sql} = _identity AND {sequence_sql} <= _standing"),
        "left_anti",
    )


def split_by_changed_keys(
    stored: DataFrame, changes: DataFrame, key_sql: str
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those the changes may affect and those that can be copied unchanged.

    The split broadcasts the hashes of the changed keys. If there are too many to broadcast, every
    stored row is treated as affected, since a full shuffle is unavoidable anyway.
    """
    key_hash = expr(f"xxhash64({key_sql})")
    if is_small(stored) or changes.agg(approx_count_distinct(key_hash)).first()[
        0
    ] > MAX_BROADCAST_KEYS.of(changes):
        return stored, stored.limit(0)
    changed_hashes_df = broadcast(changes.select(key_hash.alias("_changed")).distinct())
    join_condition = key_hash == col("_changed")
    return stored.join(changed_hashes_df, join_condition, "left_semi"), stored.join(
        changed_hashes_df, join_condition, "left_anti"
    )


def sync_history(
    stored: DataFrame, snapshot_df: DataFrame, keys: ChangeKeys, synced_at: datetime
) -> DataFrame:
    """Reconcile an SCD Type 2 table with a full snapshot that has one row per key.

    New and newer records add an open version. Records missing from the snapshot are closed at ``synced_at``,
    or at their own ``start_at`` if that is later. Afterwards, the open keys are exactly those in the snapshot.
    """
    key, changed_at = keys.key, keys.changed_at
    latest_starts_df = (
        stored.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.max("start_at").alias("start_at"))
    )
    new_versions_df = (
        snapshot_df.join(latest_starts_df, key, "left")
        .where(f"start_at IS NULL OR {changed_at} > start_at")
        .withColumn("start_at", col(changed_at))
    )
    snapshot_changed_at = col(changed_at)
    close_at = when(
        snapshot_changed_at.isNull(), greatest("start_at", lit(synced_at))
    ).when(snapshot_changed_at > col("start_at"), snapshot_changed_at)
    latest_versions_df = latest_starts_df.join(snapshot_df, key, "left").select(
        key, "start_at", close_at.alias("_ending"), lit(True).alias("_is_last")
    )
    end_at = expr(
        "CASE WHEN _is_last IS NULL THEN end_at WHEN _ending IS NOT NULL THEN least(end_at, _ending) END"
    )
    existing_versions_df = stored.join(
        latest_versions_df, [key, "start_at"], "left"
    ).withColumn("end_at", end_at)
    return existing_versions_df.select(*map(quoted_name, stored.columns)).unionByName(
        new_versions_df, allowMissingColumns=True
    )


def compute_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    ignore: Collection[str] = (),
) -> DataFrame:
    """Compute the row-level changes between two table snapshots.

    ``keys`` must be unique and non-null in both. ``change_type`` is ``insert``, ``delete``, or an
    ``update_preimage`` paired with an ``update_postimage``. Comparisons are null-safe, and columns in
    ``ignore`` are returned but not compared.
    """
    value_cols = [name for name in after_df.columns if name not in keys]
    row_image = struct(*map(quoted_name, value_cols))
    old_df = before_df.select(*keys, row_image.alias("_old"))
    new_df = after_df.select(*keys, row_image.alias("_new"))
    joined_df = old_df.join(new_df, list(keys), "full")

    def build_change_sql(change_type: str, image_col: str) -> str:
        return f"struct('{change_type}' AS change_type, {image_col} AS _image)"

    compare_cols = [quoted_name(name) for name in value_cols if name not in ignore]
    update_condition = (
        " OR ".join(
            f"_old.{name} IS DISTINCT FROM _new.{name}" for name in compare_cols
        )
        or "false"
    )
    changes = f"""CASE
        WHEN _old IS NULL THEN array({build_change_sql("insert", "_new")})
        WHEN _new IS NULL THEN array({build_change_sql("delete", "_old")})
        WHEN {update_condition} THEN array({build_change_sql("update_preimage", "_old")}, {build_change_sql("update_postimage", "_new")})
    END"""
    return joined_df.select(*keys, inline(expr(changes))).select(
        "change_type", *keys, "_image.*"
    )


def changed_columns(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return each changed key with its ``change_type`` and, for an ``update``, the sorted ``changed_columns``."""
    value_cols = sorted(name for name in after_df.columns if name != key)
    row_image = struct(*map(quoted_name, value_cols))
    joined_df = before_df.select(key, row_image.alias("_old")).join(
        after_df.select(key, row_image.alias("_new")), key, "full"
    )
    changed_name_exprs = (
        when(~col("_old")[name].eqNullSafe(col("_new")[name]), name)
        for name in value_cols
    )
    return joined_df.where("_old IS DISTINCT FROM _new").select(
        key,
        expr(
            "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END AS change_type"
        ),
        when(
            expr("_old IS NOT NULL AND _new IS NOT NULL"),
            concat_ws(",", *changed_name_exprs),
        ).alias("changed_columns"),
    )


def apply_changes(
    before_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of ``compute_changes`` to the earlier snapshot to produce the later one."""
    upserts_df = changes.where("change_type IN ('insert', 'update_postimage')").drop(
        "change_type"
    )
    return before_df.join(changes, list(keys), "left_anti").unionByName(upserts_df)
