"""Apply Python functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelkpi.llm.rows import text_or_empty

CHUNK_BYTES = 1 << 22

# Spark's defaults suit short rows: they decode 4,096 rows per batch and send up to 64 MB to Python.
TEXT_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# Maps an array of texts to output columns, each with one value per text.
TextFunction = Callable[[pa.Array], Sequence]


def configure_text_batches(spark: SparkSession) -> list[str]:
    """Apply any `TEXT_BATCH_SETTINGS` not already set on the session, and return their keys.

    A batch is held on the JVM heap, in Arrow buffers and in the Python worker, and each retains
    the memory of its largest batch. Individual texts are never split. Spark reads the settings at
    execution time, so they must stay set until the DataFrame is evaluated.
    """
    unset_keys = [
        key for key in TEXT_BATCH_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, TEXT_BATCH_SETTINGS[key])
    return unset_keys


def map_texts(
    frame: DataFrame,
    func: TextFunction,
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns returned by ``func``, as declared in ``output_ddl``.

    ``func`` receives whole texts, about ``chunk_bytes`` at a time. Nulls are passed as empty
    strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    schema = StructType([*frame.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            columns = [*chunk.drop_columns("text").columns, *func(chunk["text"])]
            yield pa.record_batch(columns, schema=arrow_schema)

    return with_valid_text(frame).mapInArrow(map_batches, schema)


def with_valid_text(frame: DataFrame) -> DataFrame:
    """Sanitize ``text`` so that it is non-null, valid UTF-8."""
    return frame.withColumn("text", F.make_valid_utf8(text_or_empty()))


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``chunk_bytes`` of text, or a single oversized row."""
    for batch in batches:
        release_memory()
        for start, stop in iter_bounded_ranges(
            flatten_to_bytes(batch["text"])[1], chunk_bytes
        ):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, so a reused worker does not retain each allocator's peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_bounded_ranges(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` item ranges spanning at most ``max_size``, or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = max(max_stop, start + 1)
        yield start, stop
        start = stop


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array at ``offsets`` into an Arrow binary array without copying the data."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
