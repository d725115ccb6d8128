"""Mutable tables stored in hash buckets, so that an update rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.sources.tables import Table
from tillhouse.tuning import MIN_BUCKETS, estimate_size_bytes, is_small

# Buckets need compaction at this many extra files each, on top of one file per _TARGET_FILE_BYTES.
_SPARE_FILES = 8
_TARGET_FILE_BYTES = 16 * 2**20


@dataclass(frozen=True)
class KeyedTable:
    """A ``table`` partitioned by hash bucket of ``key``, which is one or more SQL expressions."""

    table: Table
    key: str

    @property
    def bucket_count(self) -> int | None:
        """The number of buckets, or None if the table is not bucketed."""
        return self.table.version().notes.get("buckets")

    @property
    def bucket(self) -> str:
        """The SQL expression that assigns a row to its bucket."""
        return self._bucket(self.bucket_count)

    def _bucket(self, num_buckets: int | None) -> str:
        return (
            f"string(pmod(xxhash64({self.key}), {num_buckets}))"
            if num_buckets
            else "'all'"
        )

    def buckets_of(self, rows: DataFrame) -> set[str]:
        return {
            bucket for (bucket,) in rows.selectExpr(self.bucket).distinct().collect()
        }

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by bucket, so they are co-located like rows read from the table."""
        return (
            rows.selectExpr("*", f"{self.bucket} AS _bucket")
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )

    def can_copy(self, buckets: Collection[str]) -> bool:
        """Return whether a rewrite of ``buckets`` should copy their unchanged rows without a shuffle.

        Each such rewrite adds a file for the changed rows, so buckets are periodically compacted with a full shuffle.
        """
        existing_df = self.table.read(parts=buckets)
        max_files = (
            _SPARE_FILES * len(buckets)
            + estimate_size_bytes(existing_df) // _TARGET_FILE_BYTES
        )
        return not is_small(existing_df) and len(existing_df.inputFiles()) < max_files

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping[str, Any],
        bucket_count: int | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``, by default using at least one bucket per cluster core."""
        num_buckets = bucket_count or max(
            MIN_BUCKETS.of(rows), rows.sparkSession.sparkContext.defaultParallelism
        )
        notes = {**notes, "buckets": num_buckets}
        self.table.put_each(
            self._bucket(num_buckets), rows, notes, keep_others=False, gathered=gathered
        )

    def put(
        self,
        buckets: Collection[str],
        rows: DataFrame,
        notes: Mapping[str, Any],
        gathered: bool = False,
    ) -> None:
        """Overwrite ``buckets`` with ``rows``. Every row must belong to one of those buckets."""
        self.table.put_each(
            self.bucket, rows, notes, instead_of=buckets, gathered=gathered
        )
