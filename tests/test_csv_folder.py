import gzip
import os
from collections import Counter
from dataclasses import replace

import pytest

from tests.helpers import collect_row_counts, stopped_at
from tillhouse.sources.csv_folder import CsvLoader
from tillhouse.sources.tables import Table


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def make_csv_loader(spark, tmp_path):
    return CsvLoader(
        Table(spark, str(tmp_path / "records")),
        Table(spark, str(tmp_path / "files")),
        ["id"],
    )


def test_loads_each_file_once_using_its_own_header(spark, tmp_path, folder):
    loader = make_csv_loader(spark, tmp_path)
    loader.load(str(folder))
    assert loader.records.read().count() == 0

    (folder / "a.csv").write_text("id,qty\n1,5\n1,5\n")
    loader.load(str(folder))
    (folder / "b b.csv.gz").write_bytes(
        gzip.compress(b'QTY,Coupon,ID\r\n7,"x,y",2\r\n8\r\n')
    )
    os.utime(folder / "b b.csv.gz", (1e9, 1e9))
    for _ in range(2):
        loader.load(str(folder))

    loaded_df = loader.records.read().where("ingestion_timestamp IS NOT NULL")
    assert collect_row_counts(
        loaded_df.select("source_file", "id", "qty", "coupon", "_rescued_data")
    ) == Counter(
        {
            ("a.csv", "1", "5", None, None): 2,
            ("b b.csv.gz", "2", "7", "x,y", None): 1,
            ("b b.csv.gz", None, "8", None, "8"): 1,
        }
    )


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, folder, after
):
    loader = make_csv_loader(spark, tmp_path)
    loader.load(str(folder))
    (folder / "a.csv").write_text("id\n1\n2\n")
    with stopped_at("records", after):
        loader.load(str(folder))
    (folder / "day=2").mkdir()
    (folder / "day=2" / "a.csv").write_text("id\n3\n")
    loader.load(str(folder))
    assert collect_row_counts(loader.records.read().select("id")) == Counter(
        [("1",), ("2",), ("3",)]
    )
    assert loader.files.read().count() == 2


def test_large_file_is_split_across_partitions(spark, tmp_path, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    (folder / "big.csv").write_text(
        "\n" * 5000 + "qty,id\n" + "".join(f"1,{n}\n" for n in range(4000))
    )
    loader = make_csv_loader(session, tmp_path)
    loader.load(str(folder))
    assert len(loader.records.read().inputFiles()) > 4
    assert collect_row_counts(loader.records.read().select("id", "qty")) == Counter(
        (str(n), "1") for n in range(4000)
    )


def test_loads_files_without_column_names(spark, tmp_path, folder):
    (folder / "empty.csv").write_text("")
    (folder / "nameless.csv").write_text(",\n1,2\n")
    loader = make_csv_loader(spark, tmp_path)
    loader.load(str(folder))
    assert collect_row_counts(loader.records.read().select("id")) == Counter([(None,)])
    assert loader.describe_columns().count() == 0


@pytest.mark.parametrize(
    "batches", [{}, {"files_per_batch": 1}, {"bytes_per_core": 1}], ids=str
)
def test_loads_wide_file_without_blocking_other_files(spark, tmp_path, folder, batches):
    loader = replace(make_csv_loader(spark, tmp_path), **batches)
    (folder / "a.csv").write_text("id\n1\n")
    (folder / "wide.csv").write_text(
        "\n".join(",".join(f"{prefix}{n}" for n in range(2001)) for prefix in "cv")
    )
    loader.load(str(folder))
    (folder / "later.csv").write_text("id\n2\n")
    loader.load(str(folder))
    assert collect_row_counts(loader.records.read().select("id", "c2000")) == Counter(
        [("1", None), ("2", None), (None, "v2000")]
    )
    assert len(loader.records.version().parts) == (3 if batches else 2)
