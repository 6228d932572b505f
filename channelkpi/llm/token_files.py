"""Read and write a corpus as flat token id files that a trainer can memory-map.

The corpus is split into parts of consecutive documents. All numbers are little-endian.

- ``parts/<name>.bin``: unsigned token ids, 16-bit if they all fit and 32-bit otherwise.
- ``parts/<name>.idx``: unsigned 64-bit offsets of each document's first id, plus the end offset.
- ``parts/<name>.ids``: the signed 64-bit ``doc_id`` of each document whose id is not null.
- ``manifest``: Parquet, with each part's ``name``, ``id_bytes``, ``n_documents`` and ``n_tokens``,
  and its ``first_document`` and ``first_token`` offsets within the corpus.

Each task attempt writes under a unique name, and only attempts that Spark accepted are recorded in
the manifest. Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.llm.batches import (
    to_binary_array,
    iter_bounded_ranges,
    iter_text_chunks,
    with_valid_text,
)
from channelkpi.llm.prefix_sums import with_prefix_sums
from channelkpi.llm.tokens import ENCODER_CHUNK_BYTES, TOKEN_ID_DTYPE, Encoder
from channelkpi.session import resolve_output_dir, write_parquet
from channelkpi.sources.files import Folder

OFFSET_DTYPE = np.dtype("<u8")
DOC_ID_DTYPE = np.dtype("<i8")

_PART_SCHEMA = (
    "part bigint, name string, id_bytes bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame, encoder: Encoder, eos_id: int, output_dir: str | None = None
) -> str:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) sorted by id; return the output path.

    Each text is encoded without truncation and followed by ``eos_id``; a null or empty text yields
    only that id. Duplicate rows are all written. Rows with the same id are sorted by a hash of their
    text, and null ids sort last. Empty input gives an empty manifest. Raises `FileExistsError` if
    the directory already contains a manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, resolve_output_dir(spark, output_dir))
    if folder.holds("manifest"):
        raise FileExistsError(f"{folder.path} already holds token files")
    parts_uri = f"{folder.uri}/parts"
    fits_16_bits = max(encoder.vocabulary_size - 1, eos_id) < 1 << 16
    id_dtype = np.dtype("<u2" if fits_16_bits else "<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, ENCODER_CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is not None:
            part = _write_part(
                chain([first_chunk], chunks), parts_uri, encoder, eos_id, id_dtype
            )
            yield pa.RecordBatch.from_pylist(
                [{"part": TaskContext.get().partitionId(), **part}]
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange(*sort_keys)
    parts = with_valid_text(partitioned.sortWithinPartitions(*sort_keys)).mapInArrow(
        write_partition, _PART_SCHEMA
    )
    manifest = with_prefix_sums(
        write_parquet(parts),
        ["part"],
        first_document=F.col("n_documents"),
        first_token=F.col("n_tokens"),
    )
    manifest.write.parquet(f"{folder.path}/manifest")
    return folder.path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``.

    Files on a mounted file system are memory-mapped; others are read with range requests.
    """
    parts_uri = f"{Folder(spark, path).uri}/parts"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(part, parts_uri)

    manifest = spark.read.parquet(f"{path}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _write_part(
    chunks: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    eos_id: int,
    id_dtype: np.dtype,
) -> dict:
    fs, parts_dir = FileSystem.from_uri(uri)
    fs.create_dir(parts_dir)
    name = uuid.uuid4().hex
    n_documents = 0
    n_tokens = 0
    with (
        fs.open_output_stream(f"{parts_dir}/{name}.bin") as token_file,
        fs.open_output_stream(f"{parts_dir}/{name}.idx") as offset_file,
        fs.open_output_stream(f"{parts_dir}/{name}.ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, OFFSET_DTYPE))
        for chunk in chunks:
            ids, offsets = encoder.encode(chunk["text"], eos_id)
            token_file.write(ids.astype(id_dtype))
            offset_file.write((n_tokens + offsets[1:]).astype(OFFSET_DTYPE))
            doc_id_file.write(
                chunk["doc_id"].drop_null().to_numpy().astype(DOC_ID_DTYPE)
            )
            n_documents += len(chunk)
            n_tokens += len(ids)
    return {
        "name": name,
        "id_bytes": id_dtype.itemsize,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def _read_part(part: dict, uri: str) -> Iterator[pa.RecordBatch]:
    fs, parts_dir = FileSystem.from_uri(uri)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    stem = f"{parts_dir}/{part['name']}"
    itemsize = part["id_bytes"]
    with (
        open_file(f"{stem}.bin") as token_file,
        open_file(f"{stem}.idx") as offset_file,
        open_file(f"{stem}.ids") as doc_id_file,
    ):
        offsets = np.frombuffer(offset_file.read(), OFFSET_DTYPE).astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(doc_id_file.read(), DOC_ID_DTYPE))
        doc_ids = pa.concat_arrays(
            [
                non_null_ids,
                pa.nulls(part["n_documents"] - len(non_null_ids), pa.int64()),
            ]
        )
        for start, stop in iter_bounded_ranges(offsets, _TOKENS_PER_READ):
            bounds = offsets[start : stop + 1]
            token_file.seek(bounds[0] * itemsize)
            ids = np.frombuffer(
                token_file.read_buffer((bounds[-1] - bounds[0]) * itemsize),
                f"<u{itemsize}",
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": part["first_token"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": to_binary_array(
                        ids.astype(TOKEN_ID_DTYPE), bounds - bounds[0]
                    ),
                }
            )
