"""Suggest a category for new and uncategorized products, using a model trained on the established catalog.

The model is naive Bayes over a product's features: name tokens, brand, supplier and price bucket.
It is stored as a table of weights and applied with a join, so neither the vocabulary nor the list
of categories has to fit on one machine.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from tillhouse.operators.joins import lookup
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import materialize_and_measure

# Smooths each feature's counts toward the category priors, so rare features carry little weight.
_PRIOR_PSEUDOCOUNT = 10

_FEATURES_EXPR = r"""array_union(
    regexp_extract_all(lower(coalesce(product_name, '')), r'[\p{L}\p{M}\p{N}]+', 0),
    array(
        concat('brand:', nullif(nullif(brand, 'Unknown'), '')),
        concat('supplier:', nullif(supplier_name, '')),
        concat('price:', floor(log2(unit_price)))))"""


def suggest_categories(
    products: DataFrame, established_before: date = date(2026, 1, 1)
) -> DataFrame:
    """Return a suggested category and confidence for every product that is not both established and categorized.

    Products with no features seen in training fall back to the most common category.
    """
    is_training_expr = f"(launch_date < DATE '{established_before}' AND category <> '') IS TRUE AS teaches"
    products, training_stats = materialize_and_measure(
        products.selectExpr(
            "product_id", "category", f"{_FEATURES_EXPR} AS clues", is_training_expr
        ),
        rows=expr("count_if(teaches)"),
    )
    training = products.where("teaches")
    inference = products.where("NOT teaches")
    priors = training.groupBy("category").agg(
        expr(f"count(*) / {training_stats['rows']} AS prior")
    )
    fallback_category, fallback_prior = priors.orderBy(
        desc("prior"), "category"
    ).first() or (None, None)

    feature_counts = (
        training.selectExpr("category", "explode(clues) AS clue")
        .groupBy("category", "clue")
        .count()
    )
    weights = lookup(feature_counts, priors, "category").selectExpr(
        "clue",
        "category AS candidate",
        "prior",
        f"log1p(count / ({_PRIOR_PSEUDOCOUNT} * prior)) AS weight",
    )
    # Hint a sort-merge join: size estimates ignore the explode fan-out, so Spark might broadcast this side.
    inference_features = inference.selectExpr(
        "product_id", "explode(clues) AS clue"
    ).hint("merge")
    scores = (
        lookup(inference_features, weights, "clue", "inner")
        .groupBy("product_id", "candidate")
        .agg(
            expr("max(prior) AS prior"),
            expr("round(ln(max(prior)) + sum(weight), 9) AS score"),
        )
    )
    # Each window partition has at most one row per category. Categories without a row contribute only their prior.
    scores = scores.withColumn(
        "top", F.max("score").over(Window.partitionBy("product_id"))
    )
    predictions = scores.groupBy("product_id", "top").agg(
        expr("min(candidate) FILTER (WHERE score = top) AS best"),
        expr(
            "1 / (sum(exp(score - top)) + greatest(1 - sum(prior), 0) * exp(-top)) AS probability"
        ),
    )
    return inference.join(predictions, "product_id", "left").select(
        "product_id",
        "category",
        coalesce("best", lit(fallback_category)).alias("suggested_category"),
        coalesce("probability", lit(fallback_prior)).alias("confidence"),
    )


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category suggestions for uncategorized and newly launched products."""
    return suggest_categories(LiveTables.open(spark, data_dir).dim_product)
