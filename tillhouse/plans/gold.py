"""Dimension and fact tables of the star schema, built from silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.functions.text import normalize_name
from tillhouse.functions.times import month_label, utc_date
from tillhouse.operators.changes import compute_changes
from tillhouse.operators.joins import hint_hash_join, join_on_name, lookup
from tillhouse.plans.calendar import in_calendar
from tillhouse.plans.silver import LINE_REVENUE

PRODUCT_ATTRIBUTES = (
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "product_segment",
    "unit_price",
    "supplier_name",
    "launch_date",
    "updated_at",
)

# The normalized name is the join key between sale lines and opportunities.
SALE_MATCH_NAME = f"{normalize_name('opportunity_name')} AS match_name"
DEAL_MATCH_NAME = f"{normalize_name('name')} AS match_name"

# Sales are partitioned by month. The calendar range bounds the partition count, even with bad timestamps.
UNDATED = "undated"
SALE_MONTH = f"IF({in_calendar('transaction_date')}, {month_label('transaction_date')}, '{UNDATED}')"
SALE_DATE = utc_date("transaction_timestamp")

_DEAL_COLUMNS = (
    "name",
    "stage_name",
    "owner_id",
    "amount",
    "account_id AS customer_id",
)


def dim_customer(accounts: DataFrame) -> DataFrame:
    """Return the current version of each account, excluding those where ``is_deleted`` is true or null."""
    return accounts.where("is_active AND NOT is_deleted").selectExpr(
        "id AS customer_id",
        "customer_name",
        "type AS customer_type",
        *(
            f"billing_{field} AS customer_{field}"
            for field in ("city", "state", "country")
        ),
        "phone",
        "website",
        "industry",
        "annual_revenue",
        "number_of_employees",
        "description",
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Return the current version of each active product."""
    return products.where("is_active").selectExpr(*PRODUCT_ATTRIBUTES)


def fact_inventory(inventory: DataFrame) -> DataFrame:
    """Return the stock level and status of each inventory position. Supports streaming DataFrames."""
    return inventory.selectExpr(
        "inventory_id",
        "product_id",
        "stock_quantity",
        "reorder_level",
        "inventory_status",
        "warehouse_location",
        "last_stock_update",
    )


def fact_sales(lines_df: DataFrame, opportunities_df: DataFrame) -> DataFrame:
    """Left join sale lines to opportunities on the normalized opportunity name.

    The name is a sale's only link to a customer. It is not unique, so a line fans out to one row per
    match. ``lines_df`` may be a streaming DataFrame. Walk-in sales and missing names are hot keys;
    both sides of the join read directly from a shuffle, so adaptive query execution can split the
    skewed partitions.
    """
    return _join_lines_to_deals(lines_df, opportunities_df.selectExpr(*_DEAL_COLUMNS))


def aggregate_matched_revenue(
    lines_df: DataFrame, opportunities_df: DataFrame, *group_by: str
) -> DataFrame:
    """Return ``fact_sales`` aggregated to ``revenue`` per opportunity name and line-level ``group_by`` expressions.

    Pre-aggregating shrinks the join input and reduces even the most skewed name to one row per group.
    """
    totals_df = lines_df.groupBy("opportunity_name", *map(expr, group_by)).agg(
        expr(f"sum({LINE_REVENUE}) AS revenue")
    )
    return join_on_name(
        totals_df,
        opportunities_df.selectExpr(*_DEAL_COLUMNS),
        "opportunity_name",
        "name",
    )


def restatable_fact_sales(
    lines_df: DataFrame, opportunities_df: DataFrame
) -> DataFrame:
    """Build ``fact_sales`` with an ``is_extra_match`` flag.

    The flag is false on exactly one row per sale line. It distinguishes join fan-out from duplicate
    source lines, so the original lines can be recovered from the fact table alone.
    """
    named_df = opportunities_df.where("name IS NOT NULL").selectExpr(
        "*", DEAL_MATCH_NAME
    )
    first_ids_df = named_df.groupBy("match_name").agg(F.min("id").alias("first_id"))
    deals_df = lookup(named_df, first_ids_df, "match_name").selectExpr(
        *_DEAL_COLUMNS, "id <> first_id AS is_extra_match"
    )
    return _join_lines_to_deals(lines_df, deals_df).fillna(False, "is_extra_match")


def _join_lines_to_deals(lines_df: DataFrame, deals_df: DataFrame) -> DataFrame:
    return join_on_name(
        lines_df, hint_hash_join(deals_df), "opportunity_name", "name"
    ).selectExpr(
        "transaction_id",
        "opportunity_name",
        "product_id",
        "store_id",
        "quantity",
        "selling_price",
        "discount_amount",
        "transaction_timestamp",
        f"{SALE_DATE} AS transaction_date",
        "payment_mode",
        "sales_channel",
        *deals_df.columns,
    )


def find_changed_deal_names(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the normalized names whose sales facts differ between two opportunity snapshots."""
    changes_df = compute_changes(
        before_df.selectExpr("id", *_DEAL_COLUMNS),
        after_df.selectExpr("id", *_DEAL_COLUMNS),
        ["id"],
    )
    return changes_df.where("name IS NOT NULL").selectExpr(DEAL_MATCH_NAME).distinct()


def rematch_sales_facts(facts_df: DataFrame, opportunities_df: DataFrame) -> DataFrame:
    """Recover the sale lines from ``restatable_fact_sales`` output and rejoin them to ``opportunities_df``."""
    deal_cols = opportunities_df.selectExpr(*_DEAL_COLUMNS).columns
    lines_df = facts_df.where("NOT is_extra_match").drop(*deal_cols, "is_extra_match")
    return restatable_fact_sales(lines_df, opportunities_df)


def compute_restatement_effect(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return row counts and revenue for each customer and stage where two sales fact snapshots differ."""
    snapshots_df = before_df.withColumn("state", lit("before")).unionByName(
        after_df.withColumn("state", lit("after"))
    )
    totals_df = snapshots_df.groupBy("customer_id", "stage_name").agg(
        *(
            expr(f"count_if(state = '{state}') AS rows_{state}")
            for state in ("before", "after")
        ),
        *(
            expr(
                f"zeroifnull(sum({LINE_REVENUE}) FILTER (WHERE state = '{state}')) AS revenue_{state}"
            )
            for state in ("before", "after")
        ),
    )
    return totals_df.where(
        "rows_before <> rows_after OR revenue_before <> revenue_after"
    )
