"""The reporting calendar."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import SECONDS_PER_DAY, month_label

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2028, 12, 31)

# Default as-of date for analyses.
REPORTING_DAY = date(2027, 1, 1)
# Default cutoff timestamp for splitting the input of backfills, audits and models.
MIDYEAR = datetime(2026, 7, 1, tzinfo=timezone.utc)


def in_calendar(date_expr: str) -> str:
    """Return a SQL predicate that checks whether a date falls within the reporting calendar."""
    return f"{date_expr} BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'"


def dim_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build one row per day from ``start_date`` to ``end_date`` inclusive. Weeks are ISO weeks, and Sunday is day 1."""
    days_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days_df.selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS date_key"
    ).selectExpr(
        "date_key",
        *(
            f"{unit}(date_key) AS {unit}"
            for unit in ("year", "quarter", "month", "day")
        ),
        "weekofyear(date_key) AS week_of_year",
        "dayofweek(date_key) AS day_of_week",
        "date_format(date_key, 'EEEE') AS day_name",
        "date_format(date_key, 'MMMM') AS month_name",
        f"{month_label('date_key')} AS year_month",
        "format_string('%d-Q%d', year(date_key), quarter(date_key)) AS year_quarter",
        "weekday(date_key) >= 5 AS is_weekend",
        "weekday(date_key) < 5 AS is_weekday",
        "string(date_key) AS date_string",
        f"unix_date(date_key) * {SECONDS_PER_DAY}L AS date_timestamp",
    )
