"""Cleaning logic and data quality rules for the five silver tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from tillhouse.functions.bands import band
from tillhouse.functions.numbers import parse_int
from tillhouse.functions.text import is_not_blank, normalize_name, title_case
from tillhouse.functions.times import parse_pos_timestamp
from tillhouse.operators.changes import IS_CURRENT
from tillhouse.operators.quality import Rule, enforce_rules

PROCESSING_TIME = "silver_ingestion_time"

IS_LOW_STOCK = "(stock_quantity < reorder_level) IS TRUE"
LINE_REVENUE = "CAST(quantity AS BIGINT) * selling_price"

# Business classification bands. Null values map to the default.
INVENTORY_STATUS = band({"LOW_STOCK": IS_LOW_STOCK}, default="HEALTHY")
DEAL_SIZE = band({"SMALL": "amount < 100000"}, default="MID_MARKET")
PRODUCT_SEGMENT = band(
    {"PREMIUM": "unit_price > 10000", "MID_RANGE": "unit_price > 5000"},
    default="BUDGET",
)


@dataclass(frozen=True)
class SilverTable:
    """A silver table defined by row-level transformations, so it supports both batch and streaming.

    ``scope`` (a filter) and ``columns`` are SQL expressions over the bronze table ``source``; ``rules``
    are evaluated on the cleaned columns. ``stamped`` tables are stored with a processing timestamp.
    """

    name: str
    source: str
    key: str
    columns: tuple[str, ...]
    rules: tuple[Rule, ...]
    scope: str = "true"
    stamped: bool = False

    def conform(self, bronze_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Filter bronze rows and select the silver columns plus ``extra_exprs``, without enforcing rules."""
        return bronze_df.where(self.scope).selectExpr(*self.columns, *extra_exprs)

    def clean(self, bronze_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Return the conformed rows that pass the drop rules."""
        return enforce_rules(self.conform(bronze_df, *extra_exprs), self.rules)

    @property
    def stamp(self) -> tuple[str, ...]:
        """SQL expressions for the audit columns added when this table is written."""
        return (f"current_timestamp() AS {PROCESSING_TIME}",) if self.stamped else ()


def _alias_crm_columns(*names: str) -> list[str]:
    """Alias CRM fields to silver column names. The CRM names are the same but without underscores."""
    return [f"{name.replace('_', '')} AS {name}" for name in names]


def _alias_address_columns(prefix: str) -> list[str]:
    return _alias_crm_columns(
        *(
            f"{prefix}_{field}"
            for field in ("street", "city", "state", "postal_code", "country")
        )
    )


ACCOUNT = SilverTable(
    name="account",
    source="account",
    key="id",
    columns=(
        *_alias_crm_columns("id", "is_deleted"),
        f"{normalize_name('name')} AS customer_name",
        *_alias_crm_columns("type", "parent_id"),
        *_alias_address_columns("billing"),
        *_alias_address_columns("shipping"),
        *_alias_crm_columns("phone", "website"),
        "coalesce(industry, 'UNKNOWN') AS industry",
        *_alias_crm_columns("annual_revenue", "number_of_employees", "description"),
        f"{IS_CURRENT} AS is_active",
    ),
    rules=(
        Rule("non-null id", "id IS NOT NULL", "drop"),
        Rule("non-null name", "customer_name IS NOT NULL"),
    ),
    stamped=True,
)

OPPORTUNITY = SilverTable(
    name="opportunity",
    source="opportunity",
    key="id",
    columns=(
        *_alias_crm_columns(
            "id",
            "is_deleted",
            "account_id",
            "name",
            "description",
            "stage_name",
            "amount",
        ),
        f"{DEAL_SIZE} AS deal_size",
        *_alias_crm_columns(
            "probability",
            "close_date",
            "type",
            "next_step",
            "lead_source",
            "is_closed",
            "is_won",
        ),
        *_alias_crm_columns(
            "forecast_category", "owner_id", "created_date", "last_modified_date"
        ),
    ),
    rules=(
        Rule("non-null id", "id IS NOT NULL", "drop"),
        Rule("non-null name", "name IS NOT NULL"),
        Rule("valid amount", "coalesce(amount, 0) >= 0"),
        Rule("valid probability", "coalesce(probability, 0) BETWEEN 0 AND 100"),
        Rule(
            "valid stage", "stage_name IN ('Prospecting', 'Closed Won', 'Closed Lost')"
        ),
    ),
)

PRODUCT = SilverTable(
    name="product",
    source="product_catalog",
    key="product_id",
    # In bronze, is_active means "available for sale"; in silver it marks the current version.
    scope="is_active",
    columns=(
        "product_id",
        f"{title_case('product_name')} AS product_name",
        f"{title_case('category')} AS category",
        f"coalesce({title_case('subcategory')}, 'Unknown') AS subcategory",
        f"coalesce({title_case('brand')}, 'Unknown') AS brand",
        "CAST(unit_price AS DECIMAL(18, 2)) AS unit_price",
        f"{PRODUCT_SEGMENT} AS product_segment",
        f"{title_case('supplier_name')} AS supplier_name",
        f"{IS_CURRENT} AS is_active",
        "launch_date",
        "updated_at",
        "start_at",
        "end_at",
    ),
    rules=(
        Rule("valid_product_id", is_not_blank("product_id"), "drop"),
        Rule("valid_product_name", is_not_blank("product_name"), "drop"),
        Rule("valid_category", "category IS NOT NULL"),
        Rule("valid_price", "unit_price > 0"),
        Rule("valid_launch_date", "launch_date IS NOT NULL", "drop"),
        Rule("valid_supplier", is_not_blank("supplier_name")),
    ),
    stamped=True,
)

INVENTORY = SilverTable(
    name="inventory",
    source="inventory",
    key="inventory_id",
    columns=(
        "inventory_id",
        "product_id",
        "store_id",
        "stock_quantity",
        "reorder_level",
        f"{INVENTORY_STATUS} AS inventory_status",
        "warehouse_location",
        "last_stock_update",
    ),
    rules=(
        Rule(
            "valid_inventory",
            f"inventory_id IS NOT NULL AND {is_not_blank('product_id')}",
            "drop",
        ),
        Rule("valid_stock_quantity", "stock_quantity > 0"),
        Rule("valid_product_id", is_not_blank("product_id")),
        Rule("valid_store_id", is_not_blank("store_id")),
    ),
    stamped=True,
)

TRANSACTIONS = SilverTable(
    name="transactions",
    source="transactions",
    key="transaction_id",
    columns=(
        "transaction_id",
        "opportunity_name",
        "product_id",
        "store_id",
        f"{parse_int('quantity')} AS quantity",
        f"{parse_int('selling_price')} AS selling_price",
        f"CAST({parse_int('quantity')} AS BIGINT) * {parse_int('selling_price')} AS gross_amount",
        f"{parse_int('discount_amount')} AS discount_amount",
        f"{parse_pos_timestamp('transaction_timestamp')} AS transaction_timestamp",
        "payment_mode",
        "sales_channel",
    ),
    rules=(
        Rule("non-null transaction_id", "transaction_id IS NOT NULL", "drop"),
        Rule("valid quantity", "quantity > 0"),
        Rule("valid selling_price", "selling_price >= 0"),
        Rule("valid discount_amount", "discount_amount >= 0"),
        Rule("non-null product_id", "product_id IS NOT NULL"),
        Rule(
            "valid payment_mode",
            "payment_mode IN ('UPI', 'Card', 'Cash', 'Net Banking')",
        ),
    ),
)

SILVER_TABLES = (ACCOUNT, OPPORTUNITY, PRODUCT, INVENTORY, TRANSACTIONS)


def parse_time_once(transactions_df: DataFrame) -> DataFrame:
    """Block predicate pushdown so filters on ``transaction_timestamp`` do not parse it again.

    Spark pushes a filter below a projection by inlining the projected expression into every predicate.
    It does not push one below a generator, so the timestamp is passed through a single-element explode.
    """
    return transactions_df.withColumn(
        "transaction_timestamp", explode(array("transaction_timestamp"))
    )
