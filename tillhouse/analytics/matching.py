"""Join audits that detect unmatched keys and double counting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillhouse.operators.joins import lookup
from tillhouse.operators.quality import passes_drop_rules
from tillhouse.operators.typos import join_one_edit_apart
from tillhouse.plans.gold import DEAL_MATCH_NAME, SALE_MATCH_NAME
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import TRANSACTIONS
from tillhouse.scratch import materialize


def _sales_by_name(line_items: DataFrame) -> DataFrame:
    return line_items.groupBy(expr(SALE_MATCH_NAME)).agg(
        expr("count(*) AS sale_rows"), expr("zeroifnull(sum(gross_amount)) AS revenue")
    )


def _deals_by_name(opportunities: DataFrame) -> DataFrame:
    return (
        opportunities.where("name IS NOT NULL")
        .groupBy(expr(DEAL_MATCH_NAME))
        .agg(
            expr("count(*) AS opportunity_count"),
            expr("count(DISTINCT account_id) AS customer_count"),
        )
    )


def find_unmatched_or_ambiguous_names(
    line_items: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Find deal names in sales that match zero or multiple opportunities. ``extra_revenue`` is the overcount."""
    name_matches = (
        _sales_by_name(line_items)
        .join(_deals_by_name(opportunities), "match_name", "left")
        .fillna(0)
    )
    return name_matches.where("opportunity_count <> 1").selectExpr(
        "match_name",
        "IF(opportunity_count = 0, 'unmatched', 'ambiguous') AS status",
        "opportunity_count",
        "customer_count",
        "sale_rows",
        "revenue",
        "revenue * greatest(opportunity_count - 1, 0) AS extra_revenue",
    )


def suggest_name_matches(line_items: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Return all opportunity names at edit distance 1 from each unmatched deal name."""
    deals = materialize(
        _deals_by_name(opportunities).select("match_name", "opportunity_count")
    )
    unmatched = (
        _sales_by_name(line_items)
        .where("match_name IS NOT NULL")
        .join(deals, "match_name", "left_anti")
    )
    unmatched = materialize(
        unmatched.selectExpr("match_name AS sale_name", "sale_rows")
    )
    pairs = join_one_edit_apart(unmatched, deals, "sale_name", "match_name")
    return pairs.selectExpr(
        "sale_name", "match_name AS suggested_name", "sale_rows", "opportunity_count"
    )


def find_orphan_keys(
    sales: DataFrame,
    inventory: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Find fact table foreign keys missing from their dimension. Reports group these rows under null."""
    stack_args = "'sales_customer', customer_id, 'sales_product', product_id, 'sales_calendar', string(transaction_date)"
    sales_keys = sales.selectExpr(f"stack(3, {stack_args}) AS (link_name, missing_key)")
    fact_keys = sales_keys.union(
        inventory.selectExpr("'inventory_product'", "product_id")
    )
    keys_by_dimension = [
        customers.selectExpr(
            "'sales_customer' AS link_name", "customer_id AS missing_key"
        ),
        products.selectExpr(
            "explode(array('sales_product', 'inventory_product'))", "product_id"
        ),
        calendar.selectExpr("'sales_calendar'", "date_string"),
    ]
    key_counts = fact_keys.groupBy("link_name", "missing_key").agg(
        count("*").alias("fact_rows")
    )
    # The optimizer would push an anti-join below the aggregation, shuffling every fact row three times.
    dimension_keys = reduce(DataFrame.union, keys_by_dimension).withColumn(
        "found", lit(True)
    )
    return (
        key_counts.join(dimension_keys, ["link_name", "missing_key"], "left")
        .where("found IS NULL")
        .drop("found")
    )


def reconcile_files(raw_line_items: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Reconcile each sales file's row count and revenue across bronze, silver and the sales fact table.

    A line item produces one fact row per matching opportunity, or a single row if unmatched, so the
    fact totals are derived from match counts without building the table.
    """
    is_valid = passes_drop_rules(TRANSACTIONS.rules)
    line_items = TRANSACTIONS.conform(raw_line_items, "source_file").selectExpr(
        "source_file", SALE_MATCH_NAME, "gross_amount", f"({is_valid}) IS TRUE AS kept"
    )
    match_counts = _deals_by_name(opportunities).selectExpr(
        "match_name", "opportunity_count AS matches"
    )
    return (
        lookup(line_items, match_counts, "match_name")
        .groupBy("source_file")
        .agg(
            expr("count(*) AS bronze_rows"),
            expr("count_if(NOT kept) AS dropped_rows"),
            expr("count_if(kept) AS silver_rows"),
            expr("count_if(kept AND gross_amount IS NULL) AS unpriced_rows"),
            expr("count_if(kept AND matches IS NULL) AS unmatched_rows"),
            expr("sum(coalesce(matches, 1)) FILTER (WHERE kept) AS fact_rows"),
            expr("sum(gross_amount) FILTER (WHERE kept) AS silver_revenue"),
            expr(
                "sum(gross_amount * coalesce(matches, 1)) FILTER (WHERE kept) AS fact_revenue"
            ),
        )
        .fillna(0)
    )


def name_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal names that leave sales without a customer or inflate revenue."""
    tables = LiveTables.open(spark, data_dir)
    return find_unmatched_or_ambiguous_names(
        tables.silver_transactions, tables.silver_opportunity
    )


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely opportunities for sales with a misspelled deal name."""
    tables = LiveTables.open(spark, data_dir)
    return suggest_name_matches(tables.silver_transactions, tables.silver_opportunity)


def orphan_keys_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan customer, product and date keys that reports group under null."""
    tables = LiveTables.open(spark, data_dir)
    dimensions = (tables.dim_customer, tables.dim_product, tables.dim_calendar)
    return find_orphan_keys(tables.fact_sales, tables.fact_inventory, *dimensions)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sales file's row count and revenue from ingestion to the sales fact table."""
    tables = LiveTables.open(spark, data_dir)
    return reconcile_files(tables.source_of(TRANSACTIONS), tables.silver_opportunity)
