"""Prune similarity join candidates without pairwise comparisons or false negatives.

Implements the prefix and positional filters from Xiao et al., "Efficient similarity joins for near
duplicate detection" (2008). With shingles sorted by ascending document frequency, the overlap of
two sets is bounded by the number of shingles remaining in either set at their first shared shingle.
This prunes texts that only have a passage in common.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.batches import lengths_to_offsets
from channelkpi.llm.rows import stored
from channelkpi.llm.set_links import SimilarityConfig
from channelkpi.llm.shingles import build_inverted_index, build_shingle_sets

# Approximate shingles per task for extraction (chunks) and for count aggregation (slices).
_SHINGLES_PER_CHUNK = 1_000_000
_SHINGLES_PER_SLICE = 2_000_000

_COUNTS_SCHEMA = (
    "chunk bigint, slice bigint, shingles array<bigint>, counts array<bigint>"
)
_PREFIX_SCHEMA = "node bigint, n_shingles bigint, shingle bigint, remaining bigint"


def find_prefix_filter_edges(
    sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate edges (``a``, ``b``) that connect all similar sets, and possibly others.

    For each prefix ``shingle``, every set ``a`` that could match another set with that shingle gets
    an edge to the smallest such set, ``b``. ``holders`` counts the prefixes containing the shingle.
    """
    threshold_pct = similarity.percent
    max_match_size_sql = (
        f"{100 + threshold_pct:d} * remaining div {threshold_pct:d} - n_shingles"
    )
    prefixes_df = stored(
        _compute_prefixes(sets_df, similarity).withColumn(
            "largest_partner", F.expr(max_match_size_sql)
        )
    )
    size_bounds_df = stored(
        prefixes_df.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min(F.struct("n_shingles", "node")).alias("smallest"),
            F.max("largest_partner").alias("largest"),
        )
        .filter("holders > 1")
    )
    return (
        prefixes_df.join(size_bounds_df, "shingle")
        .filter("smallest.n_shingles <= largest_partner AND n_shingles <= largest")
        .selectExpr("shingle", "holders", "node AS a", "smallest.node AS b")
    )


def _compute_prefixes(sets_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: its shared shingles with enough ``remaining`` to allow a match.

    Shingle counts are pre-aggregated per chunk of texts, then shuffled as arrays to hash partitions
    (slices) and summed. Only the totals for shared shingles are sent back to the chunks. Even a
    shingle that occurs in every text is therefore shuffled once per chunk rather than per text.
    """
    total_shingles = sets_df.select(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    parallelism = sets_df.sparkSession.sparkContext.defaultParallelism
    num_chunks, num_slices = (
        max(math.ceil(total_shingles / n), parallelism)
        for n in (_SHINGLES_PER_CHUNK, _SHINGLES_PER_SLICE)
    )

    def count_shingles(texts: pa.Table) -> pa.Table:
        return _count_chunk_shingles(texts, similarity, num_slices)

    def extract_prefixes(texts: pa.Table, totals: pa.Table) -> pa.Table:
        return _extract_prefixes(texts, totals, similarity)

    chunk_sql = f"pmod(xxhash64(node), {num_chunks}) AS chunk"
    texts_by_chunk = sets_df.selectExpr(
        chunk_sql, "node", "n_shingles", "text"
    ).groupBy("chunk")
    shared_counts_df = (
        texts_by_chunk.applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("slice")
        .applyInArrow(_sum_shingle_counts, _COUNTS_SCHEMA)
    )
    return texts_by_chunk.cogroup(shared_counts_df.groupBy("chunk")).applyInArrow(
        extract_prefixes, _PREFIX_SCHEMA
    )


def _build_shingle_index(
    texts: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingle_sets = build_shingle_sets(texts["text"].combine_chunks(), similarity.width)
    return build_inverted_index([shingles.view(np.int64) for shingles in shingle_sets])


def _flatten_counts(rows: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(rows[name]).to_numpy() for name in ("shingles", "counts")]


def _count_chunk_shingles(
    texts: pa.Table, similarity: SimilarityConfig, num_slices: int
) -> pa.Table:
    shingles, counts, _ = _build_shingle_index(texts, similarity)
    order = np.argsort(shingles % num_slices)
    slice_ids, lengths = np.unique_counts(shingles % num_slices)
    return pa.table(
        {
            "chunk": pa.repeat(texts["chunk"][0], len(slice_ids)),
            "slice": slice_ids,
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), shingles[order]
            ),
            "counts": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), counts[order]
            ),
        }
    )


def _sum_shingle_counts(rows: pa.Table) -> pa.Table:
    """Replace per-chunk counts with global totals and drop shingles that occur in only one set."""
    shingles, counts = _flatten_counts(rows)
    inverse_indices = np.unique_inverse(shingles).inverse_indices
    totals = np.bincount(inverse_indices, counts).astype(np.int64)[inverse_indices]
    lengths = pc.list_value_length(rows["shingles"]).to_numpy()
    offsets = lengths_to_offsets(totals > 1)[lengths_to_offsets(lengths)]
    return pa.table(
        {
            "chunk": rows["chunk"],
            "slice": rows["slice"],
            "shingles": pa.ListArray.from_arrays(offsets, shingles[totals > 1]),
            "counts": pa.ListArray.from_arrays(offsets, totals[totals > 1]),
        }
    )


def _extract_prefixes(
    texts: pa.Table, totals: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    shared_shingles, global_counts = _flatten_counts(totals)
    shingles_by_freq_desc = shared_shingles[
        np.lexsort((shared_shingles, -global_counts))
    ]
    shingles, chunk_counts, set_indices = _build_shingle_index(texts, similarity)
    ranks = (
        pc.index_in(shingles, pa.array(shingles_by_freq_desc))
        .fill_null(-1)
        .to_numpy()
        .repeat(chunk_counts)
    )
    ranks, set_indices = ranks[ranks >= 0], set_indices[ranks >= 0]
    order = np.lexsort((ranks, set_indices))
    ranks = ranks[order]
    set_indices = set_indices[order]

    remaining = (
        1 + np.arange(len(set_indices)) - np.searchsorted(set_indices, set_indices)
    )
    set_sizes = texts["n_shingles"].to_numpy()[set_indices]
    columns = {
        "node": texts["node"].take(set_indices),
        "n_shingles": set_sizes,
        "shingle": shingles_by_freq_desc[ranks],
        "remaining": remaining,
    }
    return pa.table(columns).filter(100 * remaining >= similarity.percent * set_sizes)
