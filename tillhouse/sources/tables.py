"""Versioned Parquet tables that can be overwritten or appended to during concurrent reads.

Spark's overwrite mode deletes before it writes, so a failed job would lose the table. Here every
write goes to a new folder and is then committed by a small manifest listing the table's folders.
A job that fails before the commit leaves the table unchanged. Files are never deleted, and each
table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.sources.folders import Folder

# Metadata committed atomically with the data, such as a cursor. A callable is evaluated after the
# data is written, so it can report metrics observed during the write.
CommitMetadata = Mapping[str, Any] | Callable[[], Mapping[str, Any]] | None


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``parts`` maps each partition name to its folder, relative to the table root."""

    number: int
    schema: StructType
    parts: dict[str, str]
    notes: dict[str, Any]

    def parts_unlike(self, other: Version) -> set[str]:
        """Return the partitions added, rewritten or removed between two versions."""
        return {partition for partition, _ in self.parts.items() ^ other.parts.items()}

    def parts_written_after(self, version_number: int) -> set[str]:
        return {
            partition
            for partition, folder in self.parts.items()
            if _parse_folder_version(folder) > version_number
        }


_NO_VERSION = Version(0, StructType(), {}, {})


class Table:
    """A versioned table made of named partitions, such as one per load or month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes to this table."""
        return f"{self.path}/_checkpoint"

    def version(self, version_number: int | None = None) -> Version:
        """Return the requested version (the latest by default), or version 0 if it does not exist."""
        file_name = self._versions.last_name(
            "*.json" if version_number is None else _version_file_name(version_number)
        )
        if file_name is None:
            return _NO_VERSION
        manifest = json.loads(self._versions.read_text(file_name))
        return Version(
            manifest["number"],
            StructType.fromJson(manifest["schema"]),
            manifest["parts"],
            manifest["notes"],
        )

    def read(
        self, version: Version | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version of the table (the latest by default). Later writes do not affect the result."""
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        paths = [
            f"{self.path}/{folder}"
            for partition, folder in version.parts.items()
            if parts is None or partition in parts
        ]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.version().number:
            self._publish(_NO_VERSION, schema, {}, None)

    def replace(self, rows: DataFrame, notes: CommitMetadata = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self.put("all", rows, notes, keep_others=False)

    def put(
        self,
        partition: str,
        rows: DataFrame,
        notes: CommitMetadata = None,
        keep_others: bool = True,
    ) -> None:
        """Add or overwrite a partition, so repeated loads are idempotent.

        New columns are merged into the table schema and read as null in other partitions. If
        ``keep_others`` is false, the new version omits all previous partitions, columns and metadata.
        """
        base_version = self._base(keep_others)
        folder = _new_folder_name(base_version)
        _build_writer(rows).parquet(f"{self.path}/{folder}")
        self._publish(base_version, rows.schema, {partition: folder}, notes)

    def put_each(
        self,
        partition_expr: str,
        rows: DataFrame,
        notes: CommitMetadata = None,
        keep_others: bool = True,
        instead_of: Collection[str] = (),
        sort_column: str = "part",
        gathered: bool = False,
    ) -> list[str]:
        """Atomically write one partition per value of ``partition_expr`` and return the partition names.

        The expression must have low cardinality (months, for example), and its values may contain only
        letters, digits, dashes and underscores. Partitions in ``instead_of`` are dropped in the same
        commit. The number of files per partition scales with its size. Set ``gathered`` to skip the
        shuffle when ``rows`` is already clustered by partition.
        """
        base_version = self._base(keep_others)
        folder = _new_folder_name(base_version)
        output_df = rows.withColumn("part", expr(partition_expr))
        if not gathered:
            output_df = output_df.hint("rebalance", "part")
        _build_writer(output_df.sortWithinPartitions("part", sort_column)).partitionBy(
            "part"
        ).parquet(f"{self.path}/{folder}")
        written_partitions = self._parts_in(folder)
        retained_partitions = {
            partition: path
            for partition, path in base_version.parts.items()
            if partition not in instead_of
        }
        self._publish(
            replace(base_version, parts=retained_partitions),
            rows.schema,
            written_partitions,
            notes,
        )
        return list(written_partitions)

    def note(self, notes: Mapping[str, Any]) -> None:
        """Make a metadata-only commit, unless the table already has these values."""
        version = self.version()
        if any(version.notes.get(key) != value for key, value in notes.items()):
            self._publish(version, version.schema, {}, notes)

    def unused_folders(self, keep_versions: int = 7) -> list[str]:
        """List data folders not referenced by the last ``keep_versions`` versions, for a retention job to delete.

        Folders that a running job may still be writing are excluded.
        """
        latest_number = self.version().number
        retained_versions = (
            self.version(number)
            for number in range(
                max(latest_number - keep_versions, 0) + 1, latest_number + 1
            )
        )
        referenced_folders = {
            folder for version in retained_versions for folder in version.parts.values()
        }
        version_folders = (
            name
            for name in Folder(self.spark, self.path).names("v[0-9]*-*")
            if _parse_folder_version(name) < latest_number
        )
        data_folders = (
            folder
            for name in version_folders
            for folder in self._parts_in(name).values() or [name]
        )
        return [
            f"{self.path}/{folder}"
            for folder in data_folders
            if folder not in referenced_folders
        ]

    def _parts_in(self, folder: str) -> dict[str, str]:
        names = Folder(self.spark, f"{self.path}/{folder}").names("part=*")
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _base(self, keep_others: bool) -> Version:
        current_version = self.version()
        return (
            current_version
            if keep_others
            else replace(_NO_VERSION, number=current_version.number)
        )

    def _publish(
        self,
        base_version: Version,
        schema: StructType,
        parts: Mapping[str, str],
        notes: CommitMetadata,
    ) -> None:
        metadata = notes() if callable(notes) else notes
        manifest = {
            "number": base_version.number + 1,
            "schema": _merge_schemas(base_version.schema, schema).jsonValue(),
            "parts": {**base_version.parts, **parts},
            "notes": {**base_version.notes, **(metadata or {})},
        }
        self._versions.publish_text(
            _version_file_name(base_version.number + 1), json.dumps(manifest)
        )


def _build_writer(rows: DataFrame) -> DataFrameWriter:
    """Build a writer using the session's codec if set, or Zstandard to save space as old versions stay on disk."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _new_folder_name(base_version: Version) -> str:
    """Generate the next version's folder name. A random suffix avoids collisions with failed attempts."""
    return f"v{base_version.number + 1}-{uuid.uuid4().hex[:12]}"


def _parse_folder_version(folder: str) -> int:
    return int(folder[1:].partition("-")[0])


def _merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    existing_types = {
        field.name: field.dataType.simpleString() for field in existing_schema
    }
    for field in incoming_schema:
        incoming_type = field.dataType.simpleString()
        if existing_types.get(field.name, incoming_type) != incoming_type:
            raise TypeError(
                f"Column {field.name} is stored as {existing_types[field.name]}, not {incoming_type}"
            )
    return StructType(
        [
            *existing_schema,
            *(field for field in incoming_schema if field.name not in existing_types),
        ]
    )
