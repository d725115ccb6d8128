"""Operations with per-row state are partitioned by input size, regardless of spark.sql.shuffle.partitions."""

import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.comparison import assert_matches, connect
from tests.helpers import get_physical_plan
from tillhouse.catalog import find_queries
from tillhouse.plans.live import LiveTables
from tillhouse.sql_specs import build_spec_query


def target_task_count(session):
    return 4 * session.sparkContext.defaultParallelism


@pytest.fixture
def sized(spark, odd_feeds):
    """Return a session with auto-broadcast disabled that splits the sales feed into several tasks per core."""
    session = spark.newSession()
    sales_bytes = Path(odd_feeds, "pos_transactions.parquet").stat().st_size
    session.conf.set(
        "spark.tillhouse.taskBytes", str(sales_bytes // target_task_count(spark))
    )
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def divided_by_size(session):
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= target_task_count(
        session
    )


def assert_partitioned_query_matches(session, data_dir, query_name):
    with divided_by_size(session):
        assert_matches(
            find_queries()[query_name](session, data_dir),
            connect(data_dir),
            build_spec_query(query_name),
        )


def test_name_join_uses_sort_merge_only_when_opportunities_exceed_hash_limit(
    sized, odd_feeds
):
    assert "ShuffledHashJoin" in get_physical_plan(
        LiveTables.open(sized, odd_feeds).fact_sales
    )
    sized.conf.set("spark.tillhouse.hashedBytes", "1")
    assert "SortMergeJoin" in get_physical_plan(
        LiveTables.open(sized, odd_feeds).fact_sales
    )


def test_returns_audit_is_partitioned_by_size(sized, odd_feeds):
    assert_partitioned_query_matches(sized, odd_feeds, "returns_audit")


def test_rfm_profiles_are_partitioned_by_size(sized, odd_feeds):
    assert_partitioned_query_matches(sized, odd_feeds, "customer_rfm")


def test_segmentation_profiles_are_partitioned_by_size(sized, odd_feeds):
    expected_sql = f"SELECT customer_id, recency_days, transaction_count, revenue FROM ({build_spec_query('customer_rfm')})"
    with divided_by_size(sized):
        profiles = find_queries()["customer_segments"](sized, odd_feeds).drop("segment")
        assert_matches(profiles, connect(odd_feeds), expected_sql)


def test_kpi_totals_are_partitioned_by_size(sized, odd_feeds):
    assert_partitioned_query_matches(sized, odd_feeds, "kpi_totals")


def test_transaction_values_are_partitioned_by_size(sized, odd_feeds):
    with divided_by_size(sized):
        assert find_queries()["approx_transaction_value_percentiles"](
            sized, odd_feeds
        ).collect()


@pytest.mark.parametrize("has_frequent_lines", [False, True])
def test_deduplication_is_partitioned_by_size(
    sized, odd_feeds, tmp_path, has_frequent_lines
):
    lines = sized.read.parquet(f"{odd_feeds}/pos_transactions.parquet")
    if has_frequent_lines:
        sized.conf.set("spark.tillhouse.smallBytes", "0")
        sized.conf.set("spark.tillhouse.sliceRows", "8")
        lines = lines.union(
            lines.limit(1).crossJoin(sized.range(2000, numPartitions=1)).drop("id")
        )
    sized.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    lines.write.parquet(str(tmp_path / "pos_transactions.parquet"))
    sized.conf.set(
        "spark.tillhouse.taskBytes",
        str(int(sized.conf.get("spark.tillhouse.taskBytes")) // 2),
    )
    assert_partitioned_query_matches(sized, str(tmp_path), "transactions_dedup")
