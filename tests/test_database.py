"""Tests for cursor-based JDBC ingestion, using the in-memory Derby database bundled with Spark."""

from collections import Counter

from tests.helpers import collect_row_counts, stopped_at, utc
from tillhouse.jobs.ingest import pull_changes
from tillhouse.plans.bronze import INVENTORY
from tillhouse.sources.database import Database

JDBC_URL = "jdbc:derby:memory:shop;create=true"


def test_incremental_pull_reads_rows_at_or_after_cursor(spark, warehouse):
    database = Database(
        spark, JDBC_URL, tables={INVENTORY.feed: "STOCK"}, connections=3
    )

    def overwrite_stock(*rows):
        timestamped_rows = [
            (inventory_id, quantity, utc(2026, 1, day))
            for inventory_id, quantity, day in rows
        ]
        stock_df = spark.createDataFrame(
            timestamped_rows,
            "INVENTORY_ID long, STOCK_QUANTITY int, LAST_STOCK_UPDATE timestamp",
        )
        stock_df.coalesce(1).write.jdbc(JDBC_URL, "STOCK", mode="overwrite")

    def pull_and_collect():
        pull_changes(warehouse, INVENTORY, database, "last_stock_update")
        return collect_row_counts(
            warehouse.bronze.read("inventory").select("inventory_id", "stock_quantity")
        )

    overwrite_stock()
    assert not pull_and_collect()
    overwrite_stock((1, 10, 1), (2, 20, 5), (3, 30, 9))
    assert pull_and_collect() == Counter([(1, 10), (2, 20), (3, 30)])

    overwrite_stock((1, 11, 20), (2, 20, 5), (3, 31, 9), (4, 40, 9), (5, 50, 2))
    with stopped_at("inventory"):
        pull_and_collect()
    assert (
        pull_and_collect()
        == pull_and_collect()
        == Counter([(1, 11), (2, 20), (3, 31), (4, 40)])
    )
