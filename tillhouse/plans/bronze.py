"""Bronze table definitions for the four change data capture (CDC) feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.changes import (
    LayoutTransform,
    ChangeKeys,
    history,
    latest,
    merge_history,
    merge_latest,
)


@dataclass(frozen=True)
class BronzeTable:
    """A replica of a source table with either full history (SCD Type 2) or only the current state (SCD Type 1)."""

    name: str
    feed: str
    keys: ChangeKeys
    keeps_history: bool

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a stored row with a non-null key."""
        return [self.keys.key, "start_at"] if self.keeps_history else [self.keys.key]

    def build(self, changes_df: DataFrame) -> DataFrame:
        return (history if self.keeps_history else latest)(changes_df, self.keys)

    def merge(
        self,
        target_df: DataFrame,
        changes_df: DataFrame,
        apply_layout: LayoutTransform = None,
    ) -> DataFrame:
        return (merge_history if self.keeps_history else merge_latest)(
            target_df, changes_df, self.keys, apply_layout
        )


ACCOUNT = BronzeTable(
    "account", "crm_accounts", ChangeKeys("id", "lastmodifieddate"), keeps_history=True
)
OPPORTUNITY = BronzeTable(
    "opportunity",
    "crm_opportunities",
    ChangeKeys("id", "lastmodifieddate"),
    keeps_history=False,
)
PRODUCT = BronzeTable(
    "product_catalog",
    "product_catalog",
    ChangeKeys("product_id", "updated_at"),
    keeps_history=True,
)
INVENTORY = BronzeTable(
    "inventory",
    "inventory_updates",
    ChangeKeys("inventory_id", "last_stock_update"),
    keeps_history=False,
)

BRONZE_TABLES = {
    table.name: table for table in (ACCOUNT, OPPORTUNITY, PRODUCT, INVENTORY)
}
