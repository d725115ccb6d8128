"""The warehouse that all jobs write to: a root folder with one subfolder of tables per layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder
from tillhouse.sources.revised import read_current_rows
from tillhouse.sources.streams import StreamTable
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class Layer:
    """A warehouse layer whose tables are accessed by name."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def stream_table(self, name: str) -> StreamTable:
        return StreamTable(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        return read_current_rows(self.table(name))

    def create_views(self, prefix: str) -> None:
        """Register each table's current snapshot as a temporary view named ``<prefix>_<name>``."""
        folder = Folder(self.spark, self.path)
        for name in folder.names("*"):
            if folder.has(f"{name}/_versions"):
                self.read(name).createOrReplaceTempView(f"{prefix}_{name}")
            elif folder.has(f"{name}/rows"):
                self.stream_table(name).read().createOrReplaceTempView(
                    f"{prefix}_{name}"
                )


class Warehouse:
    """Raw copies (bronze), cleaned tables (silver), the star schema (gold) and metrics (semantic)."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        bronze: str = "bronze",
        silver: str = "silver",
        gold: str = "gold",
        semantic: str = "semantic",
    ) -> None:
        if bronze == silver:
            raise ValueError(
                "Bronze and silver hold tables of the same names, so their own names must differ"
            )
        root = target.rstrip("/")
        self.spark = spark
        self.bronze = Layer(spark, f"{root}/{bronze}")
        self.silver = Layer(spark, f"{root}/{silver}")
        self.gold = Layer(spark, f"{root}/{gold}")
        self.semantic = Layer(spark, f"{root}/{semantic}")
