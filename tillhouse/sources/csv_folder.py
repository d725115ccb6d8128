"""Incrementally load CSV files from a directory into a table, each exactly once.

Spark's CSV source maps columns by position to a fixed schema, so a reordered header would
silently swap values and a new column would be lost. The files are therefore streamed as text
lines, which keeps large files splittable, and each record is parsed using its own file's header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.csv import parse_csv_fields
from tillhouse.functions.text import quoted_name, string_literal
from tillhouse.operators.joins import lookup
from tillhouse.scratch import cached
from tillhouse.sources.streams import build_file_stream_reader, for_each_batch
from tillhouse.sources.tables import Table
from tillhouse.tuning import default_settings

# Metadata stored with every record. The raw line is rescued when its field count differs from the header's.
_METADATA_COLUMNS = {
    "source_file": ("string", "file_name"),
    "received_at": ("timestamp", "received_at"),
    "ingestion_timestamp": ("timestamp", "current_timestamp()"),
    "_expected_fields": ("int", "expected_fields"),
    "_found_fields": ("int", "size(fields)"),
    "_rescued_data": ("string", "IF(size(fields) = expected_fields, NULL, line)"),
}
_FILES_SCHEMA = "file_name string, received_at timestamp, header array<string>"


@dataclass(frozen=True)
class CsvLoader:
    """Loads CSV rows into ``records``, with one string column per header name, and file headers into ``files``.

    ``columns`` defines the initial schema. Header names are case-insensitive; empty ones are skipped.
    Each micro-batch is cached while it loads and is limited to ``bytes_per_core`` per cluster core,
    or to ``files_per_batch`` files if set. Neither limit affects the loaded data.
    """

    records: Table
    files: Table
    columns: Sequence[str] = ()
    files_per_batch: int | None = None
    bytes_per_core: int = 128 * 2**20

    def load(self, source_dir: str) -> None:
        """Recursively load the files added to ``source_dir`` since the last call."""
        spark = self.records.spark
        num_cores = spark.sparkContext.defaultParallelism
        reader = build_file_stream_reader(
            spark, self.files_per_batch, self.bytes_per_core * num_cores
        )
        lines_df = reader.text(
            source_dir, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
            "_metadata.file_path",
            "_metadata.file_modification_time",
            "_metadata.file_block_start",
        )
        metadata_schema = StructType.fromDDL(
            ", ".join(
                f"{name} {dtype}" for name, (dtype, _) in _METADATA_COLUMNS.items()
            )
        )
        self.records.create(
            StructType(
                [
                    *(StructField(name, StringType()) for name in self.columns),
                    *metadata_schema,
                ]
            )
        )
        self.files.create(StructType.fromDDL(_FILES_SCHEMA))
        # By default, Spark launches one listing task per file and one read task per 32 files.
        small_file_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
            "spark.sql.files.openCostInBytes": "256k",
        }
        with default_settings(spark, small_file_settings):
            for_each_batch(lines_df, self.records.checkpoint, self._load_batch)

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partition = f"files-{batch_id}"
        # Both passes must see the same line IDs. Caching pins the file splits, so the IDs
        # also stay the same when a lost block is recomputed.
        numbered_df = batch_df.where(r"line RLIKE r'(?U)\S'").withColumn(
            "line_id", monotonically_increasing_id()
        )
        with cached(numbered_df) as lines_df, cached(
            _find_first_line_ids(lines_df)
        ) as header_ids_df:
            # Populate the cache so the optimizer knows whether the IDs are small enough to broadcast.
            header_ids_df.count()
            self.files.put(
                partition,
                _parse_headers(lines_df.join(header_ids_df, "line_id", "left_semi")),
            )
            headers_df = self.files.read(parts=[partition])
            self.records.put(
                partition,
                _parse_records(lines_df, headers_df, _collect_header_names(headers_df)),
            )

    def misfits(self) -> DataFrame:
        """Return the malformed records, whose field count differs from that of their file's header."""
        return self.records.read().where("_rescued_data IS NOT NULL")

    def describe_columns(self, files_df: DataFrame | None = None) -> DataFrame:
        """Profile each header column: first source file, file count, and non-null, null and distinct counts.

        Pass ``files_df`` to override the stored file list when more accurate arrival times are available.
        """
        files_df = self.files.read() if files_df is None else files_df
        file_stats_df = (
            _explode_header_names(files_df)
            .groupBy("column_name")
            .agg(
                F.expr("min(struct(received_at, file_name)).file_name AS first_file"),
                F.expr("count(*) AS file_count"),
            )
        )
        header_names = _collect_header_names(files_df)
        values_array = array(
            *(quoted_name(_header_to_column_name(name)) for name in header_names)
        )
        values_map = map_from_arrays(
            F.expr(_string_array_sql(header_names)), values_array
        ).cast("map<string, string>")
        values_df = self.records.read().select(
            explode(values_map).alias("column_name", "value")
        )
        value_stats_df = values_df.groupBy("column_name").agg(
            F.expr("count(value) AS filled_rows"),
            F.expr("count_if(value IS NULL) AS null_rows"),
            F.expr("count(DISTINCT value) AS distinct_values"),
        )
        return file_stats_df.join(value_stats_df, "column_name", "left").fillna(0)


def _header_to_column_name(header_name: str) -> str:
    """Append an underscore to a header name that would collide with a metadata column."""
    return (
        f"{header_name}_"
        if header_name.rstrip("_") in _METADATA_COLUMNS
        else header_name
    )


def _explode_header_names(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "file_name",
        "received_at",
        "explode(array_except(header, array(''))) AS column_name",
    )


def _collect_header_names(files_df: DataFrame) -> list[str]:
    return sorted(
        name
        for (name,) in _explode_header_names(files_df)
        .select("column_name")
        .distinct()
        .collect()
    )


def _string_array_sql(names: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(string_literal, names))}) AS array<string>)"


def _find_first_line_ids(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line ID, aggregating per split first so no line text is sorted or shuffled."""
    splits_df = lines_df.groupBy("file_path", "file_block_start").agg(
        F.min("line_id").alias("line_id")
    )
    return (
        splits_df.groupBy("file_path")
        .agg(min_by("line_id", "file_block_start").alias("line_id"))
        .select("line_id")
    )


def _parse_headers(header_lines_df: DataFrame) -> DataFrame:
    return header_lines_df.selectExpr(
        "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B')) AS file_name",
        "file_modification_time AS received_at",
        f"{parse_csv_fields('lower(line)')} AS header",
        "file_path",
        "line_id AS header_line_id",
    )


def _parse_records(
    lines_df: DataFrame, headers_df: DataFrame, header_names: Sequence[str]
) -> DataFrame:
    field_indexes_sql = f"transform({_string_array_sql(header_names)}, name -> int(array_position(header, name)) - 1)"
    layouts_df = headers_df.selectExpr(
        "*", "size(header) AS expected_fields", f"{field_indexes_sql} AS slots"
    )
    records_df = lookup(lines_df, layouts_df, "file_path").where(
        "line_id <> header_line_id"
    )
    return records_df.withColumn("fields", F.expr(parse_csv_fields("line"))).select(
        *(
            F.expr(f"nullif(get(fields, slots[{i}]), '')").alias(
                _header_to_column_name(name)
            )
            for i, name in enumerate(header_names)
        ),
        *(F.expr(expr).alias(name) for name, (_, expr) in _METADATA_COLUMNS.items()),
    )
