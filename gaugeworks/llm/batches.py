"""Run Python functions on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.storage import files
from gaugeworks.storage.scratch import create_session_folder

# Approximate amount of text a Python worker processes at a time. A single longer text is not split.
MAX_SLICE_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and size Arrow batches to fit in a slice, unless a size is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_SLICE_BYTES * 3 // 4)
    _ship_library(spark)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors as a zip file, so they do not need it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_session_folder(spark)
    file_system, path = files.resolve(
        spark, f"{folder}/{folder.rpartition('/')[2]}.zip"
    )
    stream = file_system.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path.toString())


def slice_by_size(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the last item, is at most `limit`."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_column_batches(
    df: DataFrame, column: str, batch_fn: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Apply `batch_fn` to slices of a string or array column, replacing it with the output columns in `schema`."""
    prepare_workers(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name != column]
    derived_schema = StructType.fromDDL(schema)
    output_schema = StructType([*passthrough_fields, *derived_schema])
    arrow_types = to_arrow_schema(derived_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch[column].type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(
                length_fn(batch[column]).fill_null(0).to_numpy(), MAX_SLICE_BYTES
            ):
                chunk = batch[row_slice]
                arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(
                        batch_fn(chunk[column]), arrow_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*(chunk[field.name] for field in passthrough_fields), *arrays],
                    names=output_schema.names,
                )
                # Workers are reused across tasks, and both allocators would otherwise retain their peak memory.
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_batches, output_schema)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
