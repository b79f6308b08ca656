"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size slices of rows."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from vialtrace.runtime import new_scratch_path
from vialtrace.sources.storage import Storage

SLICE_BYTES = 1024 * 1024
SLICE_ROWS = 1024
# Executors hold several off-heap copies of each batch, so Spark's default of 64 MB uses too much memory.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8_000_000

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Prepare a session for Python tasks: ship the library and cap the Arrow batch size if not already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it doesn't have to be installed on them."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    storage = Storage(spark, new_scratch_path(spark, "library"))
    zip_name = f"{storage.root.rpartition('/')[2]}.zip"
    storage.create(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualified(zip_name))
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``, making this library available on the executors first."""
    prepare_session(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: work(_iter_with_memory_release(batches)), schema
    )


def make_arrow_udf(
    spark: SparkSession,
    work: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    returns: str,
) -> Callable[[Column], Column]:
    """Wrap ``work`` as an iterator Arrow UDF. It must yield one result per input value."""
    prepare_session(spark)

    @arrow_udf(returns)
    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return work(_iter_with_memory_release(arrays))

    return apply


def _iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield batches, releasing unused memory before each one.

    Python workers are reused across tasks, and the Arrow and NumPy allocators would otherwise each retain their
    peak allocation.
    """
    for batch in batches:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        yield batch


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def slice_bounds(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a string or list array with at most ``SLICE_ROWS`` rows and total length ``SLICE_BYTES``.

    A value that exceeds the length limit gets its own slice.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def sliced(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split each array into the slices given by :func:`slice_bounds`."""
    return (values[bounds] for values in arrays for bounds in slice_bounds(values))


def chunk_by_key(batches: Batches, key: str, min_rows: int) -> Iterator[pa.Table]:
    """Combine batches sorted by ``key`` into chunks of about ``min_rows`` rows, never splitting a key across chunks."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            table = pa.Table.from_batches(buffered)
            keys = table[key].to_numpy()
            if last_key_start := int(np.searchsorted(keys, keys[-1])):
                yield table[:last_key_start]
                buffered = table[last_key_start:].to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each value, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, along with their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. Inverse of :func:`to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
