"""Merge-on-read storage for large tables, so that a correction writes only the rows it changes.

Rows are revised in groups, such as all sales with the same opportunity name. A revision appends the
groups' new rows and records their keys, and readers filter out older rows with those keys. Periodic
compaction merges the appended partitions and clears the list of revised keys.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from tillhouse.operators.joins import lookup
from tillhouse.sources.tables import Table, Version
from tillhouse.tuning import MAX_BROADCAST_KEYS, MAX_UNCOMPACTED_WRITES

REVISION_KEY = "revision_key"
REVISION_COLUMNS = (REVISION_KEY, "written_in")

# Maximum number of keys to push down to the scan as an IN filter.
_MAX_LISTED_KEYS = 1000


def read_current_rows(
    table: Table, section_filter: Callable[[str], bool] = lambda _: True
) -> DataFrame:
    """Read any table without its superseded rows, optionally only the sections matching ``section_filter``."""
    version = table.version()
    rows = table.read(
        version,
        {part for part in version.parts if section_filter(_parse_section(part))},
    )
    return (
        _join_revisions(table, version, rows, "left_anti")
        if version.notes.get("revisions")
        else rows
    )


@dataclass(frozen=True)
class RevisedTable:
    """A merge-on-read table whose rows are revised in groups.

    ``key`` is a SQL expression for a row's 64-bit revision key, and ``section`` is one for a low-cardinality
    partition value, such as its month. Groups whose keys collide are revised together.
    """

    table: Table
    key: str
    section: str

    def rows_under(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given revision keys. Files are sorted by key, so small lookups read few pages."""
        key_values = [
            key for (key,) in keys_df.select(REVISION_KEY).take(_MAX_LISTED_KEYS + 1)
        ]
        if len(key_values) <= _MAX_LISTED_KEYS:
            return read_current_rows(self.table).where(
                f"{REVISION_KEY} IN ({', '.join(map(str, key_values)) or 'NULL'})"
            )
        return lookup(read_current_rows(self.table), keys_df, REVISION_KEY, "left_semi")

    def replace(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, notes or {}, keep_others=False)

    def append(
        self,
        rows: DataFrame,
        notes: Mapping[str, Any] | None = None,
        revised: DataFrame | None = None,
    ) -> None:
        """Append ``rows`` and, in the same commit, supersede earlier rows with the ``revised`` keys."""
        self._write(
            rows, {**(notes or {}), **({} if revised is None else self._list(revised))}
        )
        version = self.table.version()
        max_partition_count = max(
            Counter(map(_parse_section, version.parts)).values(), default=0
        )
        if max_partition_count > MAX_UNCOMPACTED_WRITES.of(rows) or version.notes.get(
            "revised_keys", 0
        ) > MAX_BROADCAST_KEYS.of(rows):
            self.fold()

    def fold(self) -> None:
        """Compact each section that has multiple partitions or superseded rows into a single partition."""
        version = self.table.version()
        sections = {
            section
            for section, count in Counter(map(_parse_section, version.parts)).items()
            if count > 1
        }
        if version.notes.get("revisions"):
            superseded_df = _join_revisions(
                self.table, version, self.table.read(version), "left_semi"
            )
            sections |= {
                section
                for (section,) in superseded_df.selectExpr(self.section)
                .distinct()
                .collect()
            }
        partitions_to_compact = [
            part for part in version.parts if _parse_section(part) in sections
        ]
        self._write(
            read_current_rows(self.table, sections.__contains__),
            {"revisions": 0, "revised_keys": 0},
            partitions_to_compact,
        )

    def _write(
        self,
        rows: DataFrame,
        notes: Mapping[str, Any],
        replaced_partitions: Collection[str] = (),
        keep_others: bool = True,
    ) -> None:
        next_version = self.table.version().number + 1
        versioned_df = rows.withColumns(
            {REVISION_KEY: expr(self.key), "written_in": lit(next_version)}
        )
        partition_sql = f"concat({self.section}, '_{next_version}')"
        self.table.put_each(
            partition_sql,
            versioned_df,
            notes,
            keep_others,
            replaced_partitions,
            REVISION_KEY,
        )

    def _list(self, revised: DataFrame) -> dict[str, int]:
        """Upsert into the revised keys table. This takes effect only once the main table's metadata references it."""
        version = self.table.version()
        keys_table = _get_revised_keys_table(self.table)
        keys_df = revised.select(
            REVISION_KEY, lit(version.number + 1).alias("revised_in")
        )
        if version.notes.get("revisions"):
            keys_df = keys_df.union(
                keys_table.read(keys_table.version(version.notes["revisions"]))
            )
        keys_table.replace(
            keys_df.groupBy(REVISION_KEY).agg(F.max("revised_in").alias("revised_in"))
        )
        return {
            "revisions": keys_table.version().number,
            "revised_keys": keys_table.read().count(),
        }


def _parse_section(part: str) -> str:
    return part.partition("_")[0]


def _get_revised_keys_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/revised_keys")


def _join_revisions(
    table: Table, version: Version, rows: DataFrame, how: str
) -> DataFrame:
    keys_table = _get_revised_keys_table(table)
    keys_df = keys_table.read(
        keys_table.version(version.notes["revisions"])
    ).withColumnRenamed(REVISION_KEY, "revised_key")
    if version.notes["revised_keys"] <= MAX_BROADCAST_KEYS.of(rows):
        keys_df = broadcast(keys_df)
    return rows.join(
        keys_df, expr(f"{REVISION_KEY} = revised_key AND written_in < revised_in"), how
    )
