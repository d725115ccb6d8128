"""Silver and gold tables computed on demand from the raw feeds, without persisting intermediate tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.changes import as_open_versions, latest
from tillhouse.plans import bronze, calendar, gold, silver
from tillhouse.sources.feeds import Feeds


class LiveTables:
    """Lazy tables with the same rows a refresh would write. Spark reads and cleans only the columns a query uses."""

    def __init__(self, feeds: Feeds) -> None:
        self.feeds = feeds

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> LiveTables:
        return cls(Feeds(spark, data_dir))

    def read(self, name: str) -> DataFrame:
        """Return a table by name, as if it were read from a persisted layer."""
        return getattr(self, name)

    def source_of(self, table: silver.SilverTable) -> DataFrame:
        """Return the bronze source rows for a silver table."""
        if table is silver.TRANSACTIONS:
            return self.feeds.read("pos_transactions")
        bronze_table = bronze.BRONZE_TABLES[table.source]
        return bronze_table.build(self.feeds.read(bronze_table.feed))

    def _clean(self, table: silver.SilverTable) -> DataFrame:
        return table.clean(self.source_of(table))

    def _current_versions(self, table: bronze.BronzeTable) -> DataFrame:
        return as_open_versions(
            latest(self.feeds.read(table.feed), table.keys), table.keys
        )

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return self._clean(silver.TRANSACTIONS)

    @cached_property
    def silver_opportunity(self) -> DataFrame:
        return self._clean(silver.OPPORTUNITY)

    @cached_property
    def silver_account(self) -> DataFrame:
        return self._clean(silver.ACCOUNT)

    @cached_property
    def silver_product(self) -> DataFrame:
        return self._clean(silver.PRODUCT)

    @cached_property
    def silver_inventory(self) -> DataFrame:
        return self._clean(silver.INVENTORY)

    @cached_property
    def current_accounts(self) -> DataFrame:
        """The active rows of ``silver_account`` with their ``start_at``, including deleted accounts."""
        return silver.ACCOUNT.clean(self._current_versions(bronze.ACCOUNT), "start_at")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.current_accounts)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(
            silver.PRODUCT.clean(self._current_versions(bronze.PRODUCT))
        )

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return calendar.dim_calendar(self.feeds.spark)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.silver_transactions, self.silver_opportunity)

    @cached_property
    def timed_transactions(self) -> DataFrame:
        """``silver_transactions`` for queries that filter or join on the transaction timestamp."""
        return silver.parse_time_once(self.silver_transactions)

    @cached_property
    def timed_sales(self) -> DataFrame:
        """``fact_sales`` for queries that filter or join on the transaction timestamp."""
        return gold.fact_sales(self.timed_transactions, self.silver_opportunity)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return gold.fact_inventory(self.silver_inventory)
