from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.helpers import collect_row_counts, stopped_at
from tillhouse.scratch import materialize, new_path
from tillhouse.sources.folders import Folder


@pytest.fixture
def table(warehouse):
    return warehouse.gold.table("numbers")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_can_be_replaced_by_query_over_itself(spark, table):
    table.replace(spark.range(3))
    snapshot = table.read()
    table.replace(snapshot.where("id > 0"))
    assert (ids(snapshot), ids(table.read())) == ([0, 1, 2], [1, 2])


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table):
    table.replace(spark.range(3), {"cursor": 1})
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 7, raise_error('bad row'), id) AS id"),
            {"cursor": 2},
        )
    with stopped_at("numbers"):
        table.replace(spark.range(9), {"cursor": 2})
    assert (ids(table.read()), table.version().notes) == ([0, 1, 2], {"cursor": 1})

    table.replace(spark.range(1), {"cursor": 2})
    assert (ids(table.read()), table.version().notes) == ([0], {"cursor": 2})


def test_put_is_idempotent_and_merges_schemas(spark, table):
    table.put("first", spark.range(1))
    for _ in range(2):
        table.put("second", spark.range(5, 6).selectExpr("'x' AS note", "id"))
    assert collect_row_counts(table.read()) == Counter([(0, None), (5, "x")])
    with pytest.raises(TypeError, match="stored as bigint"):
        table.put("third", spark.range(1).selectExpr("'one' AS id"))


def test_put_each_overwrites_only_partitions_present_in_input(spark, table):
    assert table.put_each("id % 3", spark.range(6)) == ["0", "1", "2"]
    assert table.put_each("id % 3", spark.range(7, 8)) == ["1"]
    assert ids(table.read()) == [0, 2, 3, 5, 7]
    assert [Path(folder).name for folder in table.unused_folders(keep_versions=1)] == [
        "part=1"
    ]


def test_unused_folders_are_unreferenced_by_retained_versions(spark, table):
    for count in (1, 2, 3):
        table.replace(spark.range(count))
    table.put("more", spark.range(1))
    assert [
        Path(folder).name[:2] for folder in table.unused_folders(keep_versions=1)
    ] == ["v1", "v2"]
    assert [
        Path(folder).name[:2] for folder in table.unused_folders(keep_versions=3)
    ] == ["v1"]


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError, match="numbers"):
        table.read()


def test_existing_files_and_folders_are_not_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    with pytest.raises(FileExistsError):
        folder.create_temporary()
    assert folder.read_text("note") == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_path(cluster_session, "step")
