from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples, with timestamps in UTC."""
    return Counter(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def evaluate(
    spark: SparkSession, expression: str, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression with ``values`` as column ``x`` and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return df.selectExpr(expression).toArrow().column(0).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including AQE changes if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_at(table: str, after: bool = False) -> Iterator[None]:
    """Inject a job failure just before or just after ``table`` is published, and assert that the block raises."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        is_target = folder.path.endswith(f"{table}/_versions")
        if after or not is_target:
            original_publish(folder, name, text)
        if is_target:
            raise RuntimeError("stopped by the test")

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
