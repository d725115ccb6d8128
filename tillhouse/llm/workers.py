"""Apply vectorized functions to a text column on the executors, in batches of bounded byte size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.arrays import bounded_slices
from tillhouse.scratch import temporary_path
from tillhouse.sources.folders import Folder

# Round scores to this many decimal places so that their last digits do not depend on other texts in the batch.
SCORE_DECIMALS = 9

# Maps each output field name to an array or list with one value per text.
Fields = Mapping[str, Any]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(tillhouse.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, temporary_path(spark, "code"))
    archive_name = f"tillhouse-{uuid.uuid4().hex}.zip"
    folder.publish(archive_name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
    _contexts_with_library.add(spark.sparkContext)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], Fields],
    schema_ddl: str,
    slice_bytes: int = 2**20,
) -> Column:
    """Apply ``func`` to Arrow arrays of whole texts and return a struct column matching ``schema_ddl``.

    Each array holds about ``slice_bytes`` bytes, or a single longer text. Nulls become empty strings, and
    invalid UTF-8 is replaced with U+FFFD. Each task uses its own copy of ``func``.
    """
    ship_library(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    result_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in bounded_slices(pc.binary_length(batch).to_numpy(), slice_bytes):
                values = func(batch[rows].cast(pa.string()))
                columns = [
                    pa.array(values[field.name], field.type) for field in result_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=result_fields)

    column = col(text) if isinstance(text, str) else text
    return process_batches(make_valid_utf8(coalesce(column.cast("string"), lit(""))))
