from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_feeds import write_edge_case_feeds
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tuning import ROWS_PER_SLICE, SMALL_TABLE_BYTES

NO_CODEGEN_CONFIG = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Codegen and the JVM's optimizing JIT compiler cost more than they save on thousands of tiny jobs.
        **NO_CODEGEN_CONFIG,
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={scratch_dir}"
        ),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def compiling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with codegen enabled, as in production."""
    session = spark.newSession()
    for key in NO_CODEGEN_CONFIG:
        session.conf.unset(key)
    return session


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces the plans for large, skewed input, with a non-UTC time zone and ANSI mode off."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.key, "0")
    session.conf.set(ROWS_PER_SLICE.key, "8")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd-feeds"), seed=1)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
