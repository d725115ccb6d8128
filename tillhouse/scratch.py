"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
any executor and tells the optimizer their true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.sources.folders import Folder
from tillhouse.tuning import bounded_joins, exceeds_join_task_size


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a fallback directory for local sessions with no checkpoint directory, leaving their config unchanged."""
    return tempfile.mkdtemp(prefix="tillhouse-")


def new_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Data written there is not cleaned up."""
    return (
        f"{_get_shared_root(spark).rstrip('/')}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    )


def temporary_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    path = new_path(spark, purpose)
    Folder(spark, path).create_temporary()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = temporary_path(spark, "step")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result along with its global aggregates."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .collect()[0]
        .asDict(),
    )


def with_bounded_joins(result_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``result_df``, eagerly materialized under ``bounded_joins`` if its input ``rows`` is large."""
    if not exceeds_join_task_size(rows):
        return result_df
    with bounded_joins(rows):
        return materialize(result_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
