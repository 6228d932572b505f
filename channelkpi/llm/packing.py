"""Packing documents into training sequences with bulk-synchronous best-fit bin packing.

Each pass globally sorts the pending pieces and the gaps (free space in open sequences) by
descending size. A gap counts +1 and a piece -1, so the running total is the height of a stack of
gaps with the smallest on top. Each piece is matched to the gap it would pop, which is the preceding
event at the same height. Pieces competing for a gap are therefore assigned in rank order, each to
the smallest remaining gap that fits. The gap sizes are then updated for the next pass.

Only size histograms, with at most twice the capacity in rows, are collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelkpi.functions.columns import quoted
from channelkpi.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    iter_text_chunks,
    with_valid_text,
)
from channelkpi.llm.prefix_sums import with_prefix_sums
from channelkpi.llm.rows import numbered
from channelkpi.llm.tokens import ENCODER_CHUNK_BYTES, Encoder
from channelkpi.operators.joins import union_all
from channelkpi.session import write_parquet

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)


def tokenize_and_split(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), splitting only those over ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (within the document), ``length`` and
    ``token_ids``. The first piece of a split document holds the remainder, and all others are full.
    Every text is encoded in full and terminated by ``end_id``; null and empty texts yield only that
    token. Every row is a separate document, including duplicates and rows with null ids.
    If given, the integer ``position`` is propagated to each piece as a column of the same name.
    """
    passthrough_cols = [] if position is None else ["position"]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, ENCODER_CHUNK_BYTES):
            token_ids, offsets = encoder.encode(chunk["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            ends = (
                offsets[doc_indices + 1]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            piece_offsets = np.append(0, ends)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_offsets[:-1] - offsets[doc_indices],
                    "length": np.diff(piece_offsets),
                    "token_ids": to_binary_array(token_ids, piece_offsets),
                    **{
                        name: chunk[name].take(doc_indices) for name in passthrough_cols
                    },
                }
            )

    position_cols = [position.cast("bigint").alias(name) for name in passthrough_cols]
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", *position_cols)
    schema = ", ".join(
        [_PIECE_SCHEMA, *[f"{name} bigint" for name in passthrough_cols]]
    )
    return with_valid_text(texts).mapInArrow(split_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Every ``length`` must be between 1 and ``capacity``. All input columns are preserved, except
    that ``sequence_id`` and ``offset`` are overwritten. Ties in length are broken by a content
    hash, so the result does not depend on input partitioning. Duplicate rows are packed separately.
    Empty input produces an empty result.

    Sequences are numbered in creation order or, if ``order_by`` is given, by the values of those
    columns in their first piece.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        quoted(name)
        for name, dtype in pieces.dtypes
        if not re.search("map<|variant", dtype)
    ]
    size = F.col("length").cast("bigint").alias("size")
    rank = F.xxhash64(*hashable_cols).alias("rank")
    rows = numbered(pieces.select(F.struct("*").alias("content"), size, rank))
    assignments = _assign_sequences(
        rows.selectExpr("row_no AS id", "size", "rank"), capacity
    )

    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("size"), "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum("size").over(preceding_window)).alias("offset")
    assignments = assignments.select(F.col("id").alias("row_no"), "sequence_id", offset)
    if order_by:
        assignments = _renumber_sequences(write_parquet(assignments), rows, order_by)
    return rows.join(assignments, "row_no").select("content.*", "sequence_id", "offset")


def _renumber_sequences(
    assignments: DataFrame, rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Renumber the sequences by the ``order_by`` columns of their first piece."""
    sort_key = F.struct(*[F.col("content")[name] for name in order_by]).alias("first")
    first_pieces = (
        assignments.filter("offset = 0")
        .join(rows, "row_no")
        .select("sequence_id", sort_key)
    )
    id_mapping = with_prefix_sums(
        write_parquet(first_pieces), ["first", "sequence_id"], new_id=F.lit(1)
    )
    return assignments.join(id_mapping, "sequence_id").selectExpr(
        "row_no", "new_id AS sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's ``token_ids``, with the pieces' ``starts``."""
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, token_ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.offset AS starts",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        )
    )


def _assign_sequences(pending: DataFrame, capacity: int) -> DataFrame:
    """Run best-fit passes until every row (``id``, ``size``, ``rank``) has a ``sequence_id``."""
    spark = pending.sparkSession

    def create_empty_sequences(first_id: int, count: int) -> DataFrame:
        return spark.range(first_id, first_id + count).selectExpr(
            "id", f"{capacity:d}L AS size"
        )

    gaps = create_empty_sequences(0, 0)
    n_sequences = 0
    assigned_dfs = [pending.limit(0).withColumn("sequence_id", F.col("id"))]
    while True:
        piece_counts, gap_counts = _compute_size_histograms(pending, gaps, capacity)
        sizes = np.flatnonzero(piece_counts)
        if not len(sizes):
            return union_all(assigned_dfs)
        n_new_sequences = _min_new_sequences(piece_counts, gap_counts)
        gaps = gaps.filter(f"size >= {sizes[0]}").unionByName(
            create_empty_sequences(n_sequences, n_new_sequences)
        )
        n_sequences += n_new_sequences

        matched = write_parquet(_match_pieces_to_gaps(pending, gaps, longest=sizes[-1]))
        assigned_dfs.append(matched.filter("sequence_id IS NOT NULL"))
        pending = matched.filter("sequence_id IS NULL").drop("sequence_id")
        gaps = write_parquet(
            gaps.unionByName(
                assigned_dfs[-1].selectExpr("sequence_id AS id", "-size AS size")
            )
            .groupBy("id")
            .agg(F.sum("size").alias("size"))
            .filter("size > 0")
        )


def _compute_size_histograms(
    pending: DataFrame, gaps: DataFrame, capacity: int
) -> np.ndarray:
    """Return the number of pieces and the number of gaps of each size up to ``capacity``."""
    combined = pending.selectExpr("0 AS kind", "size").union(
        gaps.selectExpr("1 AS kind", "size")
    )
    valid_size = F.expr(f"IF(size BETWEEN 1 AND {capacity:d}, size, 0)")
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in combined.groupBy("kind", valid_size).count().collect():
        counts[kind, size] = count
    if counts[0, 0]:
        raise ValueError(
            f"{counts[0, 0]} pieces have no length between 1 and {capacity}"
        )
    return counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pending pieces.

    For every size, the pieces of at least that size must fit both by volume and by count.
    """
    capacity, lower_bound = len(piece_counts) - 1, 0
    for min_size in np.flatnonzero(piece_counts):
        sizes = np.arange(min_size, capacity + 1)
        pieces = piece_counts[min_size:]
        gaps = gap_counts[min_size:]
        volume_bound = -((gaps - pieces) @ sizes // capacity)
        count_bound = -(
            (gaps @ (sizes // min_size) - pieces.sum()) // (capacity // min_size)
        )
        lower_bound = max(lower_bound, volume_bound, count_bound)
    return int(lower_bound)


def _match_pieces_to_gaps(
    pending: DataFrame, gaps: DataFrame, longest: int
) -> DataFrame:
    """Match pieces to gaps; unmatched pieces get a null ``sequence_id``.

    A gap that fits several of the ``longest`` pieces is exploded into that many events, so that
    short documents need few passes. Each stack height is crossed at most twice per size, which
    bounds the size of its window partition.
    """
    gap_events = gaps.selectExpr(
        "id",
        f"explode(sequence(size, least(size, {longest}), -{longest})) AS size",
        "id AS rank",
        "1 AS step",
    )
    events = gap_events.unionByName(pending.withColumn("step", F.lit(-1)))
    sort_keys = [F.desc("size"), F.desc("step"), "rank", "id"]
    height_window = Window.partitionBy(F.expr("height + greatest(step, 0)")).orderBy(
        *sort_keys
    )
    return (
        with_prefix_sums(events, sort_keys, height=F.col("step"))
        .withColumn("sequence_id", F.lag("id").over(height_window))
        .filter("step < 0")
        .select("id", "size", "rank", "sequence_id")
    )
