"""Account ownership hierarchies and duplicate account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.text import extract_digits
from tillhouse.operators.components import (
    link_by_shared_value,
    with_connected_components,
)
from tillhouse.operators.hierarchy import resolve_roots, compute_subtree_totals
from tillhouse.operators.joins import lookup
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import LINE_REVENUE


def find_root_companies(accounts: DataFrame) -> DataFrame:
    """Return each current account's root company, or null if its ownership chain reaches a cycle."""
    roots = resolve_roots(accounts.select("id", "parent_id"))
    return roots.selectExpr(
        "id AS account_id", "root_id", "depth", "root_id IS NULL AS reaches_loop"
    )


def group_revenue(accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each current account's own revenue and its group revenue, including all subsidiaries."""
    account_revenue = sales.groupBy(col("customer_id").alias("id")).agg(
        expr(f"sum({LINE_REVENUE}) AS revenue")
    )
    nodes = (
        accounts.selectExpr("id", "parent_id", "1L AS size")
        .join(account_revenue, "id", "left")
        .fillna(0, "revenue")
    )
    return compute_subtree_totals(nodes, ["revenue", "size"]).selectExpr(
        "id AS account_id",
        "revenue AS own_revenue",
        "total_size AS group_size",
        "total_revenue AS group_revenue",
    )


def cluster_by_contact(customers: DataFrame) -> DataFrame:
    """Cluster customers connected by a shared normalized phone number or website."""
    phone_key = f"concat('phone:', {extract_digits('phone')})"
    website_key = "concat('website:', nullif(lower(trim(website)), ''))"
    contacts = customers.selectExpr(
        "customer_id", f"explode(array({phone_key}, {website_key})) AS contact"
    )
    edges = link_by_shared_value(contacts, "customer_id", "contact")
    clustered = with_connected_components(
        customers.select("customer_id"), "customer_id", edges, "cluster_id"
    )
    return lookup(
        clustered,
        clustered.groupBy("cluster_id").agg(count("*").alias("cluster_size")),
        "cluster_id",
    )


def account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root company and hierarchy depth, for reporting by corporate group."""
    return find_root_companies(LiveTables.open(spark, data_dir).current_accounts)


def account_group_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll revenue up the ownership hierarchy to get the total for each corporate group."""
    tables = LiveTables.open(spark, data_dir)
    return group_revenue(tables.current_accounts, tables.fact_sales)


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts to identify duplicates, which inflate customer counts."""
    return cluster_by_contact(LiveTables.open(spark, data_dir).dim_customer)
