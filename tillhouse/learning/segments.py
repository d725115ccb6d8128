"""Cluster customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, stddev_pop, when

from tillhouse.analytics.customers import build_rfm_profiles
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import materialize_and_measure
from tillhouse.tuning import bounded_joins

_RFM_FEATURES = ("recency_days", "transaction_count", "revenue")


def segment_customers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``build_rfm_profiles``, numbered by ascending revenue.

    The features span orders of magnitude, so they are log-transformed and standardized before clustering.
    """
    log_features = {name: expr(f"log1p(greatest({name}, 0))") for name in _RFM_FEATURES}
    with bounded_joins(profiles):
        profiles, stats = materialize_and_measure(
            profiles,
            **{f"mean_{name}": avg(col) for name, col in log_features.items()},
            **{
                f"spread_{name}": when(F.min(col) < F.max(col), stddev_pop(col))
                for name, col in log_features.items()
            },
        )
    nonconstant_cols = [name for name in _RFM_FEATURES if stats[f"spread_{name}"]]
    if not nonconstant_cols:
        return profiles.withColumn("segment", lit(0))

    standardized = (
        (log_features[name] - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name in nonconstant_cols
    )
    features = profiles.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(features)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features).select(
        *profiles.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with purchases to one of five RFM segments."""
    return segment_customers(
        build_rfm_profiles(LiveTables.open(spark, data_dir).timed_sales)
    )
