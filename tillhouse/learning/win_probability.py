"""Predict win probabilities for open or recent opportunities, using a model trained on older closed ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, ln, when, zeroifnull

from tillhouse.operators.joins import lookup
from tillhouse.plans.calendar import MIDYEAR
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import materialize_and_measure, temporary_path

# Use only features known when a deal is created. Its stage, probability and flags would cause target leakage.
_CATEGORICAL_FEATURES = (
    "type",
    "lead_source",
    "owner_id",
    "customer_type",
    "industry",
    "customer_country",
)
_NUMERIC_FEATURES = ("amount", "annual_revenue", "number_of_employees")

_HASH_BUCKETS = 2**15
# L2 regularization with a prior standard deviation of 0.25 in log-odds, so rare owners get little weight.
_PRIOR_PRECISION = 16.0


def predict_win_probabilities(
    opportunities: DataFrame, customers: DataFrame, train_before: datetime = MIDYEAR
) -> DataFrame:
    """Fit a logistic regression to closed deals created before ``train_before``, and score all others.

    Categorical features are hashed, so unseen values need no vocabulary and carry no weight. Unless
    both classes occur in the training data, every deal gets the Laplace-smoothed win rate.
    """
    is_training = col("is_closed") & (col("created_date") < train_before)
    accounts = customers.withColumnRenamed("customer_id", "account_id")
    deals = lookup(opportunities.where("NOT is_deleted"), accounts, "account_id")
    deals, training_stats = materialize_and_measure(
        deals.select(
            col("id").alias("opportunity_id"),
            when(is_training, col("is_won").cast("double")).alias("label"),
            *_CATEGORICAL_FEATURES,
            *(ln(name).alias(name) for name in _NUMERIC_FEATURES),
        ),
        deals=count("label"),
        wins=expr("count_if(label = 1)"),
        **{
            name: expr(f"zeroifnull(avg(IF(label IS NULL, NULL, {name})))")
            for name in _NUMERIC_FEATURES
        },
    )
    if training_stats["wins"] in (0, training_stats["deals"]):
        win_rate = (training_stats["wins"] + 1) / (training_stats["deals"] + 2)
        return deals.where("label IS NULL").select(
            "opportunity_id", lit(win_rate).alias("win_probability")
        )

    # Without rounding, centring a constant feature would leave floating-point error that stalls the solver.
    centred = deals.withColumns(
        {
            name: zeroifnull(F.round(col(name) - training_stats[name], 3))
            for name in _NUMERIC_FEATURES
        }
    )
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    features = hasher.transform(centred)
    estimator = LogisticRegression(
        regParam=_PRIOR_PRECISION / training_stats["deals"],
        standardization=False,
        maxIter=20,
    )
    # Save and reload: a newly fitted model references its training summary and the session, which can't be sent to tasks.
    model_path = f"{temporary_path(deals.sparkSession, 'model')}/win_probability"
    estimator.fit(features.where("label IS NOT NULL")).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        features.where("label IS NULL")
    )
    return scored.select(
        "opportunity_id", vector_to_array("probability")[1].alias("win_probability")
    )


def opportunity_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win probability of each open or recent deal, for prioritizing sales effort."""
    tables = LiveTables.open(spark, data_dir)
    return predict_win_probabilities(tables.silver_opportunity, tables.dim_customer)
