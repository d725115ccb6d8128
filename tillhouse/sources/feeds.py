"""The retailer's raw feeds, each stored as a Parquet dataset in a common directory."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.text import quoted_name
from tillhouse.sources.folders import Folder

# Raw string fields of a sales record, as written by the POS system.
SALES_FIELDS = (
    "transaction_id",
    "opportunity_name",
    "product_id",
    "store_id",
    "quantity",
    "selling_price",
    "discount_amount",
    "transaction_timestamp",
    "payment_mode",
    "sales_channel",
)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names such as ``IsDeleted`` and interpret ``timestamp_ntz`` columns as UTC."""
    ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    if ntz_columns:
        df = df.withColumns(
            {
                name: expr(f"timestamp(concat({quoted_name(name)}, 'Z'))")
                for name in ntz_columns
            }
        )
    lowercase_names = [name.lower() for name in df.columns]
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)


@dataclass(frozen=True)
class Feeds:
    """Reader for the feeds in ``folder``, optionally filtered to rows received in ``[since, before)``."""

    spark: SparkSession
    folder: str
    since: datetime | None = None
    before: datetime | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def received(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Feeds:
        """Return a view of the same files, filtered to rows received in ``[since, before)``."""
        return replace(self, since=since, before=before)

    def has(self, feed_name: str) -> bool:
        return Folder(self.spark, self.folder).has(f"{feed_name}.parquet")

    def read(self, feed_name: str) -> DataFrame:
        """Read a feed. Its files are listed only once, so every read within a job sees the same rows."""
        if feed_name not in self._opened:
            self._opened[feed_name] = standardize_columns(
                self.spark.read.parquet(f"{self.folder}/{feed_name}.parquet")
            )
        df = self._opened[feed_name]
        if self.since is not None:
            df = df.where(col("received_at") >= self.since)
        if self.before is not None:
            df = df.where(col("received_at") < self.before)
        return df

    def read_from(
        self, feed_name: str, cursor_col: str, start: datetime | None
    ) -> DataFrame:
        """Read the rows where ``cursor_col`` is at or after ``start``, or all rows if ``start`` is None."""
        df = self.read(feed_name)
        return df if start is None else df.where(col(cursor_col) >= start)
