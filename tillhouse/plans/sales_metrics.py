"""The sales metric model: fifteen dimensions and six measures over the star schema.

Display names and synonyms follow the business terminology for each field.
"""

from __future__ import annotations

from tillhouse.metrics.model import (
    FieldDescription,
    Dimension,
    Lookup,
    Measure,
    MetricModel,
    NumberFormat,
)
from tillhouse.plans.silver import LINE_REVENUE

CALENDAR = Lookup("dim_calendar", key="date_key", fact_key="transaction_date")
PRODUCT = Lookup("dim_product", key="product_id", fact_key="product_id")
CUSTOMER = Lookup("dim_customer", key="customer_id", fact_key="customer_id")

DOLLARS = NumberFormat(2, "USD")
WHOLE_NUMBER = NumberFormat(0)

_MONTH_SYNONYMS = ("month", "transaction month", "period")

DIMENSIONS = (
    Dimension(
        "transaction_date",
        CALENDAR,
        "date_key",
        FieldDescription(
            "Transaction Date",
            "UTC day of the sale, if the calendar has it",
            ("date", "transaction date"),
        ),
    ),
    Dimension(
        "year",
        CALENDAR,
        "year",
        FieldDescription(
            "Year", "Calendar year of the sale", ("year", "transaction year")
        ),
    ),
    Dimension(
        "month",
        CALENDAR,
        "month",
        FieldDescription("Month", "1 to 12, pooled over all years", _MONTH_SYNONYMS),
    ),
    Dimension(
        "year_month",
        CALENDAR,
        "year_month",
        FieldDescription("Year-Month", "Written like 2025-01", _MONTH_SYNONYMS),
    ),
    Dimension(
        "product_category",
        PRODUCT,
        "category",
        FieldDescription(
            "Product Category",
            "The product's current category",
            ("category", "product type"),
        ),
    ),
    Dimension(
        "brand",
        PRODUCT,
        "brand",
        FieldDescription(
            "Brand", "The product's current brand", ("brand", "product brand")
        ),
    ),
    Dimension(
        "customer_type",
        CUSTOMER,
        "customer_type",
        FieldDescription(
            "Customer Type",
            "The kind of account, as kept in the CRM",
            ("customer segment", "account type"),
        ),
    ),
    Dimension(
        "customer_name",
        CUSTOMER,
        "customer_name",
        FieldDescription(
            "Customer Name",
            "The account's current name, in capitals",
            ("customer", "customer name"),
        ),
    ),
    Dimension(
        "billing_city",
        CUSTOMER,
        "customer_city",
        FieldDescription(
            "City", "City of the current billing address", ("city", "customer city")
        ),
    ),
    Dimension(
        "billing_state",
        CUSTOMER,
        "customer_state",
        FieldDescription(
            "State", "State of the current billing address", ("state", "customer state")
        ),
    ),
    Dimension(
        "billing_country",
        CUSTOMER,
        "customer_country",
        FieldDescription(
            "Country",
            "Country of the current billing address",
            ("country", "customer country"),
        ),
    ),
    Dimension(
        "industry",
        CUSTOMER,
        "industry",
        FieldDescription(
            "Industry",
            "The account's line of business, or UNKNOWN",
            ("customer industry", "sector"),
        ),
    ),
    Dimension(
        "payment_mode",
        None,
        "payment_mode",
        FieldDescription(
            "Payment Mode",
            "How the sale was paid, as the till wrote it",
            ("payment method", "payment type"),
        ),
    ),
    Dimension(
        "sales_channel",
        None,
        "sales_channel",
        FieldDescription(
            "Sales Channel",
            "Where the sale took place",
            ("channel", "distribution channel"),
        ),
    ),
    Dimension(
        "opportunity_stage",
        None,
        "stage_name",
        FieldDescription(
            "Opportunity Stage",
            "How far the matched deal has come",
            ("stage", "sales stage"),
        ),
    ),
)

MEASURES = (
    Measure(
        "total_revenue",
        "sum",
        (LINE_REVENUE,),
        DOLLARS,
        FieldDescription(
            "Total Revenue",
            "Price times quantity, before discount",
            ("revenue", "sales", "total sales"),
        ),
    ),
    Measure(
        "total_discount",
        "sum",
        ("discount_amount",),
        DOLLARS,
        FieldDescription(
            "Total Discount",
            "Discounts of all sale lines",
            ("discount", "discounts given"),
        ),
    ),
    Measure(
        "transaction_count",
        "distinct",
        ("transaction_id",),
        WHOLE_NUMBER,
        FieldDescription(
            "Transaction Count",
            "Different receipts",
            ("transactions", "number of sales", "order count"),
        ),
    ),
    Measure(
        "avg_transaction_value",
        "ratio",
        (LINE_REVENUE, "transaction_id"),
        DOLLARS,
        FieldDescription(
            "Average Transaction Value",
            "Revenue per receipt",
            ("average order value", "AOV", "avg sale"),
        ),
    ),
    Measure(
        "total_quantity",
        "sum",
        ("quantity",),
        WHOLE_NUMBER,
        FieldDescription(
            "Total Quantity Sold",
            "Units sold less units returned",
            ("units sold", "quantity", "volume"),
        ),
    ),
    Measure(
        "unique_customers",
        "distinct",
        ("customer_id",),
        WHOLE_NUMBER,
        FieldDescription(
            "Unique Customers",
            "Different buyers",
            ("customers", "unique customers", "number of customers"),
        ),
    ),
)

SALES_METRICS = MetricModel(
    "fact_sales", "What was sold, when, how and to whom", DIMENSIONS, MEASURES
)
ALL_MEASURES = tuple(measure.name for measure in MEASURES)

# Merchandising variant of the dashboard: revenue is net of discounts, and subcategories replace categories.
MERCHANDISING_METRICS = SALES_METRICS.redefined(
    Measure(
        "total_revenue",
        "sum",
        (f"{LINE_REVENUE} - zeroifnull(discount_amount)",),
        DOLLARS,
        FieldDescription(
            "Total Revenue",
            "Price times quantity, less discount",
            ("revenue", "sales", "total sales"),
        ),
    ),
    Dimension(
        "product_category",
        PRODUCT,
        "subcategory",
        FieldDescription(
            "Product Category",
            "The product's current subcategory",
            ("category", "product type"),
        ),
    ),
)
