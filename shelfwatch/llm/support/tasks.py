"""Helpers for running the operators' Python code in Spark tasks, on slices of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import shelfwatch
from shelfwatch.sources.files import Folder
from shelfwatch.sources.workspace import new_folder_path

SLICE_BYTES = 1 << 20

_ARCHIVE = "shelfwatch-tasks.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors once per application, so they don't need it installed."""
    package_dir = Path(shelfwatch.__file__).parent
    with _ship_lock:
        # If the library was imported from an archive, --py-files has already distributed it.
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = new_folder_path(spark)
        Folder(spark, folder).create_file(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{_ARCHIVE}")


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield one or more slices of whole texts, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    split_indices = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:end]
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[str], Column]:
    """Wrap a function that returns one value per text as an Arrow UDF that is called with a column name."""
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_slices(texts, max_bytes))

    udf = arrow_udf(apply, from_arrow_type(return_type))
    return lambda col_name: udf(sanitize_text(col_name))


def with_struct_fields(
    df: DataFrame, struct: Column, struct_type: pa.StructType
) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in struct_type.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply a function to the Arrow record batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: pa.Schema,
) -> DataFrame:
    """Group rows by the integer ``keys`` and apply a function to each group. Group sizes must be bounded.

    Unlike ``applyInArrow``, this sends many groups per batch, which reduces overhead when most groups are small.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _complete_groups(batches, keys):
            if results := [
                result for result in map(func, groups) if result is not None
            ]:
                yield pa.concat_batches(results)

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        df.repartition(n_partitions, *keys).sortWithinPartitions(*keys), apply, schema
    )


def _complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the complete groups after each sorted batch, buffering the last group in case it continues."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1)]
        yield [rows[start:end] for start, end in pairwise(starts)]
        pending = [rows[starts[-1] :]]
    yield pending


def create_broadcast_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    """Create a broadcast DataFrame from rows that are already on the driver and therefore bounded in size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return broadcast(spark.createDataFrame(pa.Table.from_pylist(records, schema)))


def uniform(*cols: Column | str) -> Column:
    """Hash columns to a uniform value in (0, 1). The result is deterministic, so it is stable across retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(1 << 52)
