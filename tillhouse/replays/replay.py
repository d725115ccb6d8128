"""Replay recorded feeds to a job in arrival order, one run at a time, as rows or as files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.calendar import MIDYEAR
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import new_path, temporary_path
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.folders import Folder
from tillhouse.sources.streams import watch_folder
from tillhouse.sources.warehouse import Warehouse

# Cutoff timestamps that split a replay into consecutive runs.
TWO_RUN_CUTOFFS = (MIDYEAR,)
THREE_RUN_CUTOFFS = (MIDYEAR.replace(month=1), MIDYEAR)

# Encode file names so that no landed file is treated as hidden or compressed.
_LANDED_FILE_NAME_SQL = (
    "concat('f-', replace(url_encode(file_name), '*', '%2A'), '.csv')"
)


def original_file_name_sql(landed_name: str) -> str:
    """Return a SQL expression that decodes a landed file's name to its original name."""
    return f"url_decode(substr({landed_name}, 3, length({landed_name}) - 6))"


class Replay:
    """Replay context with the feeds in ``data_dir`` and an empty warehouse in the cluster's shared directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        stops: Sequence[datetime] = TWO_RUN_CUTOFFS,
    ) -> None:
        self.spark = spark
        self.stops = stops
        self.feeds = Feeds(spark, data_dir)
        self.live = LiveTables(self.feeds)
        self.warehouse = Warehouse(spark, new_path(spark, "warehouse"))

    @cached_property
    def landing(self) -> str:
        return temporary_path(self.spark, "landing")

    def arrivals(self) -> list[Feeds]:
        """Return the incremental feeds for each run: the rows received since the previous run."""
        return [
            self.feeds.received(since, before)
            for since, before in pairwise([None, *self.stops, None])
        ]

    def states(self) -> list[Feeds]:
        """Return the cumulative feeds for each run: all rows received before its cutoff."""
        return [self.feeds.received(before=before) for before in (*self.stops, None)]

    def stream(self, batch_feeds: Feeds, feed_name: str) -> DataFrame:
        """Append one run's rows from a feed to the landing directory and return a stream over it."""
        df = batch_feeds.read(feed_name)
        df.write.mode("append").parquet(self.landing)
        return watch_folder(self.spark, self.landing, df.schema)

    def land_sales_files(self, batch_feeds: Feeds) -> str:
        """Write one run's recorded CSV files to the landing directory and return its path."""
        landing_uri = Folder(self.spark, self.landing).uri.replace("s3a://", "s3://", 1)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, landing_dir = FileSystem.from_uri(landing_uri)
            for batch in batches:
                for name, content in zip(batch["name"], batch["content"]):
                    # The loader ignores hidden files, so it never reads a partial write from a failed task.
                    temp_path = f"{landing_dir}/.{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(content.as_buffer())
                    fs.move(temp_path, f"{landing_dir}/{name}")
                yield batch.select(["name"])

        files_df = batch_feeds.read("pos_files").selectExpr(
            f"{_LANDED_FILE_NAME_SQL} AS name", "content"
        )
        files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
            "append"
        ).save()
        return self.landing
