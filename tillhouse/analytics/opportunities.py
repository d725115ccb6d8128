"""Sales funnel analytics: deal outcomes, stage transitions and realized revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tillhouse.functions.bands import band
from tillhouse.functions.times import days_between
from tillhouse.operators.changes import build_ordered_versions
from tillhouse.operators.joins import join_null_safe, lookup
from tillhouse.operators.ordered import previous_value
from tillhouse.operators.ranking import median_of_ranks, compute_value_ranks
from tillhouse.plans import bronze
from tillhouse.plans.gold import DEAL_MATCH_NAME, SALE_MATCH_NAME
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import materialize
from tillhouse.sources.feeds import Feeds

_OUTCOME = band({"won": "is_closed AND is_won", "lost": "is_closed"}, default="open")


def funnel_by_owner(opportunities: DataFrame) -> DataFrame:
    """Aggregate open, won and lost deals by owner and deal size, using status flags rather than stage."""
    is_valid_open_deal = (
        "outcome = 'open' AND amount > 0 AND probability BETWEEN 0 AND 100"
    )
    return (
        opportunities.where("NOT is_deleted")
        .withColumn("outcome", expr(_OUTCOME))
        .groupBy("owner_id", "deal_size")
        .agg(
            *(
                expr(f"count_if(outcome = '{outcome}') AS {outcome}_count")
                for outcome in ("open", "won", "lost")
            ),
            expr(
                "try_divide(count_if(outcome = 'won'), count_if(outcome <> 'open')) AS win_rate"
            ),
            expr(
                "CAST(zeroifnull(sum(amount) FILTER (WHERE outcome = 'won')) AS DECIMAL(38, 2)) AS won_amount"
            ),
            expr(
                f"zeroifnull(sum(amount * probability / 100) FILTER (WHERE {is_valid_open_deal})) AS expected_open_amount"
            ),
        )
    )


def stage_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions between each pair of stages, with the mean and median days spent in the source stage."""
    stages = changes.where("id IS NOT NULL").select(
        "id", "lastmodifieddate", "delivery_no", "stagename"
    )
    stage_periods = (
        build_ordered_versions(stages, bronze.OPPORTUNITY.keys)
        .add(row_before=previous_value("struct(stagename)"))
        .where("row_before IS NULL OR row_before.stagename IS DISTINCT FROM stagename")
        .add(stay_before=previous_value("struct(stagename, start_at)"))
    )
    transitions = stage_periods.rows().where("stay_before IS NOT NULL")
    transitions = materialize(
        transitions.selectExpr(
            "id",
            "stay_before.stagename AS from_stage",
            "stagename AS to_stage",
            f"{days_between('stay_before.start_at', 'start_at')} AS days",
        )
    )
    group_keys = ["from_stage", "to_stage"]
    totals = transitions.groupBy(*group_keys).agg(
        expr("count(*) AS transition_count"),
        expr("count(DISTINCT id) AS opportunity_count"),
        expr("avg(days) AS mean_days"),
    )
    ranked = join_null_safe(
        compute_value_ranks(transitions, group_keys, "days"),
        totals,
        group_keys,
        "inner",
    )
    return ranked.groupBy(*totals.columns).agg(
        expr(f"{median_of_ranks('days', 'transition_count')} AS median_days")
    )


def compare_booked_to_actual_sales(
    opportunities: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Compare each opportunity's booked amount with the sales recorded under its name.

    Sales are aggregated by name before the join to avoid fan-out, so same-name opportunities share one total.
    """
    deals = opportunities.selectExpr("*", DEAL_MATCH_NAME)
    name_counts = (
        deals.where("match_name IS NOT NULL")
        .groupBy("match_name")
        .agg(count("*").alias("namesakes"))
    )
    sales_totals = line_items.groupBy(expr(SALE_MATCH_NAME)).agg(
        expr("count(DISTINCT transaction_id) AS transactions"),
        expr("sum(gross_amount) AS gross"),
        expr("min(transaction_timestamp) AS first_sale_at"),
        expr("max(transaction_timestamp) AS last_sale_at"),
    )
    return lookup(
        deals, name_counts.join(sales_totals, "match_name", "left"), "match_name"
    ).selectExpr(
        "id AS opportunity_id",
        "stage_name",
        "deal_size",
        "amount",
        "zeroifnull(namesakes) > 1 AS shared_name",
        "zeroifnull(transactions) AS transaction_count",
        "zeroifnull(gross) AS revenue",
        "first_sale_at",
        "last_sale_at",
        "IF(amount > 0, zeroifnull(gross) / double(amount), NULL) AS realized_share",
    )


def opportunity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's win rate and the expected value of their open deals."""
    return funnel_by_owner(LiveTables.open(spark, data_dir).silver_opportunity)


def opportunity_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage transition counts and the time deals spend in each stage."""
    return stage_transitions(Feeds(spark, data_dir).read(bronze.OPPORTUNITY.feed))


def opportunity_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each deal's booked amount realized as point-of-sale revenue."""
    tables = LiveTables.open(spark, data_dir)
    return compare_booked_to_actual_sales(
        tables.silver_opportunity, tables.silver_transactions
    )
