"""Customer analytics: RFM scores, cohorts, activity, returns and point-in-time revenue by state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, lag, lead, least, lit, struct

from tillhouse.functions.bands import band
from tillhouse.functions.times import month_label
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import order_within_groups, max_before, sum_before
from tillhouse.operators.ranking import compute_value_ranks
from tillhouse.plans import silver
from tillhouse.plans.calendar import (
    FIRST_DAY,
    LAST_DAY,
    REPORTING_DAY,
    dim_calendar,
    in_calendar,
)
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import LINE_REVENUE
from tillhouse.scratch import materialize, materialize_and_measure
from tillhouse.tuning import bounded_joins, spread

# The metric each score is ranked by; higher is better.
_RFM_SCORE_EXPRS = {
    "recency_score": "bigint(-recency_days)",
    "frequency_score": "transaction_count",
    "revenue_score": "revenue",
}


def build_rfm_profiles(sales: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """Compute recency in days, transaction count and revenue per customer from sales before ``as_of``."""
    purchases = sales.where(
        f"customer_id IS NOT NULL AND transaction_date < DATE '{as_of}'"
    )
    return (
        spread(purchases, "customer_id", "transaction_id")
        .groupBy("customer_id")
        .agg(
            expr(f"datediff(DATE '{as_of}', max(transaction_date)) AS recency_days"),
            expr("count(DISTINCT transaction_id) AS transaction_count"),
            expr(f"zeroifnull(sum({LINE_REVENUE})) AS revenue"),
        )
    )


def rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score each ``build_rfm_profiles`` metric from 1 to 5 by the fraction of customers ranked strictly lower."""
    with bounded_joins(profiles):
        scored, stats = materialize_and_measure(profiles, customers=count("*"))
    stack_args = ", ".join(
        f"'{score_col}', {metric_expr}"
        for score_col, metric_expr in _RFM_SCORE_EXPRS.items()
    )
    ranks = compute_value_ranks(
        scored.selectExpr(
            f"stack({len(_RFM_SCORE_EXPRS)}, {stack_args}) AS (score, merit)"
        ),
        ["score"],
        "merit",
    )
    for score_col, metric_expr in _RFM_SCORE_EXPRS.items():
        quintiles = ranks.where(f"score = '{score_col}'")
        quintiles = quintiles.selectExpr(
            "merit", f"int(1 + 5 * below DIV {stats['customers']}) AS {score_col}"
        )
        scored = lookup(
            scored.withColumn("merit", expr(metric_expr)), quintiles, "merit"
        ).drop("merit")
    return scored


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    active_months = (
        sales.where(f"customer_id IS NOT NULL AND {in_calendar('transaction_date')}")
        .selectExpr("customer_id", "trunc(transaction_date, 'month') AS month")
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    cohort_counts = (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_counts.selectExpr(
        f"{month_label('cohort')} AS cohort_month",
        "int(months_between(month, cohort)) AS months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down month-over-month revenue change into new, reactivation, expansion, contraction and churn.

    All dated sales are included, and changes in sales without a customer are ``unattributed``. Returns a
    row for each month with sales and for an empty month directly after one, up to the month of the last sale.
    """
    monthly_revenue = (
        sales.where("transaction_date IS NOT NULL")
        .groupBy("customer_id", expr("trunc(transaction_date, 'month') AS month"))
        .agg(expr(f"zeroifnull(sum({LINE_REVENUE})) AS revenue"))
    )
    # In both windows, each partition has at most one row per month.
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    lag_lead_cols = {
        "last": lag(struct("month", "revenue")).over(customer_window),
        "next": lead("month").over(customer_window),
    }
    category_conditions = {
        "new": "last IS NULL",
        "returning": "last.month < add_months(month, -1)",
        "grown": "revenue > last.revenue",
    }
    current_month_exprs = (
        "month, kind, revenue - IF(kind IN ('new', 'returning'), 0, last.revenue)"
    )
    next_month_exprs = (
        "add_months(month, 1), 'lost', IF(next = add_months(month, 1), 0, -revenue)"
    )
    categories = (*category_conditions, "shrunk", "lost", "unattributed")
    return (
        monthly_revenue.withColumns(lag_lead_cols)
        .withColumn("kind", expr(band(category_conditions, default="shrunk")))
        .selectExpr(
            "customer_id",
            f"stack(2, {current_month_exprs}, {next_month_exprs}) AS (month, kind, change)",
        )
        .withColumn("kind", expr("IF(customer_id IS NULL, 'unattributed', kind)"))
        .groupBy("month")
        .agg(
            *(
                expr(f"sum(IF(kind = '{category}', change, 0)) AS {category}_revenue")
                for category in categories
            ),
            expr("sum(change) AS revenue_change"),
        )
        .withColumn("after_last_sale", expr("month = max(month) OVER ()"))
        .where("NOT after_last_sale")
        .selectExpr(
            f"{month_label('month')} AS year_month", "* EXCEPT (month, after_last_sale)"
        )
    )


def find_suspicious_returns(sales: DataFrame) -> DataFrame:
    """Find returns that exceed the customer's net units purchased or highest price paid for the product so far.

    Lines are aggregated by customer, product and timestamp. At equal timestamps, purchases precede returns.
    """
    group_keys = ("customer_id", "product_id", "transaction_timestamp")
    event_totals = (
        spread(
            sales.where(" AND ".join(f"{name} IS NOT NULL" for name in group_keys)),
            *group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(greatest(quantity, 0)) AS bought"),
            expr("-sum(least(quantity, 0)) AS returned_units"),
            expr("max(IF(quantity > 0, selling_price, NULL)) AS paid"),
            expr("max(IF(quantity < 0, selling_price, NULL)) AS refund_price"),
        )
    )
    with bounded_joins(sales):
        event_totals = materialize(event_totals)
    balances = order_within_groups(
        event_totals, ["customer_id", "product_id"], ["transaction_timestamp"]
    ).add(kept=sum_before("bought - returned_units"), paid_before=max_before("paid"))
    returns = balances.rows().selectExpr(
        "customer_id",
        "product_id",
        "transaction_timestamp AS returned_at",
        "returned_units",
        "kept + bought AS units_held",
        "refund_price",
        "greatest(paid, paid_before) AS highest_price_paid",
    )
    return returns.where(
        "returned_units > 0 AND (returned_units > units_held OR refund_price > highest_price_paid)"
    )


def active_customers(
    sales: DataFrame,
    window_days: Sequence[int] = (1, 7, 28),
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Compute exact distinct customer counts for rolling windows of ``window_days`` ending on each calendar day.

    Each window counts only a customer's latest visit, so a visit covers the days until that
    customer's next one. This lets visits with the same date and gap be pre-aggregated
    before they are exploded into the days they cover.
    """
    max_window_days = max(window_days)
    date_filter = f"transaction_date BETWEEN DATE '{first - timedelta(max_window_days)}' AND DATE '{last}'"
    visits = (
        sales.where(f"customer_id IS NOT NULL AND {date_filter}")
        .select("customer_id", "transaction_date")
        .distinct()
    )
    # Each customer's window partition has at most one row per calendar day.
    next_visit = lead("transaction_date").over(
        Window.partitionBy("customer_id").orderBy("transaction_date")
    )
    visit_spans = visits.withColumn(
        "span", least(datediff(next_visit, "transaction_date"), lit(max_window_days))
    )
    covered_days = (
        visit_spans.groupBy("transaction_date", "span")
        .count()
        .selectExpr("*", "explode(sequence(0, span - 1)) AS age")
    )
    windows = {
        f"customers_{days}_{'day' if days == 1 else 'days'}": days
        for days in window_days
    }
    counts = covered_days.groupBy(
        expr("date_add(transaction_date, age) AS date_key")
    ).agg(
        *(
            expr(f"sum(count) FILTER (WHERE age < {days}) AS {name}")
            for name, days in windows.items()
        )
    )
    return (
        dim_calendar(sales.sparkSession, first, last)
        .select("date_key")
        .join(counts, "date_key", "left")
        .fillna(0)
    )


def revenue_by_state_then_and_now(
    sales: DataFrame, account_history: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate sales by the customer's billing state at the time of sale and their current state."""
    sale_lines = sales.selectExpr(
        "customer_id",
        "transaction_timestamp",
        "transaction_id",
        f"{LINE_REVENUE} AS revenue",
    )
    versions = account_history.where("NOT isdeleted").selectExpr(
        "id AS customer_id", "start_at", "end_at", "billingstate AS state_at_sale"
    )
    sales_with_state = join_as_of(
        sale_lines, versions, "customer_id", "transaction_timestamp"
    )
    return (
        lookup(
            sales_with_state,
            customers.selectExpr("customer_id", "customer_state AS current_state"),
            "customer_id",
        )
        .groupBy("state_at_sale", "current_state")
        .agg(
            expr("sum(revenue) AS total_revenue"),
            expr("count(DISTINCT transaction_id) AS transaction_count"),
            expr("count(DISTINCT customer_id) AS unique_customers"),
        )
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and revenue scores for each purchasing customer, for targeting."""
    return rfm_scores(build_rfm_profiles(LiveTables.open(spark, data_dir).timed_sales))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of first-time buyers."""
    return cohort_retention(LiveTables.open(spark, data_dir).timed_sales)


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown of month-over-month revenue change."""
    return revenue_bridge(LiveTables.open(spark, data_dir).timed_sales)


def returns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds that are inconsistent with the customer's purchase history."""
    return find_suspicious_returns(LiveTables.open(spark, data_dir).timed_sales)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-, 7- and 28-day active customer counts for each calendar day."""
    return active_customers(LiveTables.open(spark, data_dir).timed_sales)


def revenue_by_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue the dashboard attributes to another state because customers moved after the sale."""
    tables = LiveTables.open(spark, data_dir)
    return revenue_by_state_then_and_now(
        tables.fact_sales, tables.source_of(silver.ACCOUNT), tables.dim_customer
    )
