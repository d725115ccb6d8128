"""Forecast four weeks of daily units per product category.

Demand is modelled as overall level x category share x category seasonality x weekday factor:

* The level is that of the same weeks a year ago, scaled by the last quarter's year-over-year
  growth. With insufficient history, it falls back to the level of the last four weeks.
* Category share is computed over the last year, so that seasonal peaks average out.
* Seasonality is the category's deviation from that share in the same weeks a year ago, damped at low volumes.
* The weekday factor is pooled over all categories.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import expr, greatest, least, lit

from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import lookup
from tillhouse.plans.calendar import FIRST_DAY, REPORTING_DAY
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import materialize

HORIZON_DAYS = 28
HOLDOUT_START = REPORTING_DAY - timedelta(HORIZON_DAYS)

_YEAR_DAYS = 52 * 7
_QUARTER_DAYS = 13 * 7
# The expected volume at which a category's seasonal factor is shrunk halfway toward 1.
_SEASON_PRIOR_UNITS = 100

# Training periods, as day offsets from the first forecast day.
_PERIODS = {
    "last_weeks": (-HORIZON_DAYS, 0),
    "last_quarter": (-_QUARTER_DAYS, 0),
    "last_year": (-_YEAR_DAYS, 0),
    "quarter_a_year_ago": (-_YEAR_DAYS - _QUARTER_DAYS, -_YEAR_DAYS),
    "horizon_a_year_ago": (-_YEAR_DAYS, HORIZON_DAYS - _YEAR_DAYS),
}


def forecast_demand(
    lines: DataFrame,
    products: DataFrame,
    train_from: date = FIRST_DAY,
    start: date = HOLDOUT_START,
) -> DataFrame:
    """Forecast the four weeks from ``start``, with actuals and a baseline that repeats the last training week."""
    sales = lines.withColumn(
        "day", expr(f"datediff({utc_date('transaction_timestamp')}, DATE '{start}')")
    )
    categories = products.where("category IS NOT NULL").selectExpr(
        "product_id", "category AS product_category"
    )
    daily = lookup(sales, categories, "product_id", "inner").groupBy(
        "product_category", "day"
    )
    daily = materialize(daily.agg(expr("zeroifnull(sum(quantity)) AS units")))

    profiles = materialize(
        _build_demand_profiles(
            daily.where(f"day BETWEEN {(train_from - start).days} AND -1")
        )
    )
    sum_exprs = (f"zeroifnull(sum({name})) AS {name}" for name in profiles.columns[2:])
    totals = profiles.selectExpr("min(first_day) AS first_day", *sum_exprs).first()
    forecast_days = profiles.selectExpr(
        "*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS day"
    )
    forecast = forecast_days.selectExpr(
        "*",
        "day % 7 - 7 AS baseline_day",
        f"{_forecast_expr(totals)} AS forecast_units",
    )

    actuals = daily.where(f"day BETWEEN 0 AND {HORIZON_DAYS - 1}").withColumnRenamed(
        "units", "actual"
    )
    baseline = daily.where("day BETWEEN -7 AND -1").toDF(
        "product_category", "baseline_day", "baseline"
    )
    return (
        forecast.join(actuals, ["product_category", "day"], "left")
        .join(baseline, ["product_category", "baseline_day"], "left")
        .selectExpr(
            "product_category",
            f"date_add(DATE '{start}', day) AS forecast_date",
            "zeroifnull(actual) AS actual_units",
            "zeroifnull(baseline) AS baseline_units",
            "forecast_units",
        )
    )


def _build_demand_profiles(training: DataFrame) -> DataFrame:
    """Sum each category's units per period and weekday, clipping daily outliers such as mistyped quantities."""
    # Each window partition has at most one row per training day.
    p95_units = expr("percentile_approx(abs(units), 0.95)").over(
        Window.partitionBy("product_category")
    )
    clipped = training.withColumn(
        "units", greatest(least("units", 3 * p95_units), lit(0))
    )
    predicates = {
        name: f"day >= {start} AND day < {end}"
        for name, (start, end) in _PERIODS.items()
    }
    predicates |= {f"weekday_{i}": f"pmod(day, 7) = {i}" for i in range(7)}
    return clipped.groupBy("product_category").agg(
        expr("min(day) AS first_day"),
        *(
            expr(f"sum(IF({predicate}, units, 0)) AS {name}")
            for name, predicate in predicates.items()
        ),
    )


def _forecast_expr(totals: Row) -> str:
    """Build the SQL that forecasts a category's units on ``day`` from its profile and the overall totals."""
    if not totals.last_year:
        return "0D"
    share = f"last_year / {totals.last_year}"
    history = range(totals.first_day, 0)
    if (
        len(history) >= _YEAR_DAYS + _QUARTER_DAYS
        and totals.quarter_a_year_ago
        and totals.horizon_a_year_ago
    ):
        level = (
            totals.horizon_a_year_ago
            / HORIZON_DAYS
            * totals.last_quarter
            / totals.quarter_a_year_ago
        )
        expected_units = f"{share} * {totals.horizon_a_year_ago}"
        seasonal_factor = f"(horizon_a_year_ago + {_SEASON_PRIOR_UNITS}) / ({expected_units} + {_SEASON_PRIOR_UNITS})"
    else:
        level = totals.last_weeks / min(HORIZON_DAYS, len(history))
        seasonal_factor = "1"

    weekday_factor = "1"
    if len(history) >= 14:
        means = [
            totals[f"weekday_{i}"] / sum(day % 7 == i for day in history)
            for i in range(7)
        ]
        weekday_factor = f"array({', '.join(f'{7 * mean / sum(means)}D' for mean in means)})[day % 7]"
    return f"{level}D * ({share}) * ({seasonal_factor}) * {weekday_factor}"


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last four weeks, returning forecast and actual units."""
    tables = LiveTables.open(spark, data_dir)
    return forecast_demand(tables.silver_transactions, tables.dim_product)
