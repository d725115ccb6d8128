"""JDBC source for reading changed rows from an operational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.scratch import materialize
from tillhouse.sources.feeds import standardize_columns


@dataclass(frozen=True)
class Database:
    """A drop-in replacement for ``Feeds`` in cursor-based ingestion.

    ``tables`` maps feed names to table names where they differ, ``options`` are passed to Spark's JDBC
    source, and ``connections`` limits the number of concurrent read tasks.
    """

    spark: SparkSession
    url: str = field(repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read_from(
        self, feed_name: str, cursor_col: str, start: datetime | None
    ) -> DataFrame:
        """Read the rows where ``cursor_col`` is at or after ``start``, in change feed format.

        The filter is pushed down to the database, and the cursor range is partitioned across connections.
        The result is materialized because a merge reads it twice and the source keeps changing.
        Primary keys are unique within an extract, so the extract timestamp serves as ``delivery_no``.
        """
        predicate = lit(True) if start is None else col(cursor_col) >= start
        bounds_df = (
            self._reader(feed_name)
            .load()
            .where(predicate)
            .selectExpr(f"string(min({cursor_col}))", f"string(max({cursor_col}))")
        )
        lower_bound, upper_bound = bounds_df.first()
        reader = self._reader(feed_name)
        if lower_bound != upper_bound:
            reader = reader.options(
                partitionColumn=cursor_col,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        df = standardize_columns(reader.load().where(predicate))
        return materialize(
            df.selectExpr(
                "*", "unix_micros(now()) AS delivery_no", "now() AS received_at"
            )
        )

    def _reader(self, feed_name: str) -> DataFrameReader:
        options = {
            "fetchsize": "10000",
            **self.options,
            "url": self.url,
            "dbtable": self.tables.get(feed_name, feed_name),
        }
        return self.spark.read.format("jdbc").options(**options)
