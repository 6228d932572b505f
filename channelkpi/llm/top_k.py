"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is scored with a
matrix product. The score matrix is never stored or shuffled. Each pass aggregates a per-query
histogram over all blocks and narrows the range containing the k-th score until it is a single
value. A final pass keeps the scores above that threshold, plus as many ties as are needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelkpi.llm.rows import numbered
from channelkpi.operators.ranking import top_per_group
from channelkpi.session import write_parquet

_SCORES_PER_BATCH = 1 << 20
_MAX_EXACT_DOUBLE_INT = 1 << 53
_MAX_SCORE = 1 << 61

# Takes a batch of queries, the candidate ids in ascending order, and their score matrix.
Reducer = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` of ``floor(scale * x)``, by ``vec_id``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    return embeddings.filter(is_finite).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale:d} * double(x))) AS vector"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8192,
    bin_bits: int = 7,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs have ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Ties go to the smaller id. Histograms have ``2 ** bin_bits`` bins.

    Rows with a null id, vector or component are ignored. Shorter vectors, including empty ones, are
    zero-padded. A query never matches its own id. Duplicate candidates each take a rank, and
    duplicate queries each get a ranking. If either input is empty, so is the result. Raises
    ``ValueError`` if the vector norms are large enough that a score could overflow 64 bits.
    """
    queries, n_queries, query_norm = _prepare_vectors(queries)
    candidates, n_candidates, candidate_norm = _prepare_vectors(candidates)
    score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    if score_bound >= _MAX_SCORE:
        raise ValueError("Scores of these vectors might not fit into 64 bits")
    block_counts = [
        max(math.ceil(n_rows / block_rows), 1) for n_rows in (n_queries, n_candidates)
    ]
    grid = _BlockGrid(candidates, *block_counts, score_bound)

    # Invariant: a query's k-th score is the `wanted`-th highest score in [low, low + 2^bits).
    search_state = queries.selectExpr(
        "*", f"{-score_bound}L AS low", f"{k:d}L AS wanted"
    )
    bits = (2 * score_bound).bit_length()
    while bits:
        shift = max(bits - bin_bits, 0)
        histogram_fn = partial(
            _build_score_histograms, bins=1 << (bits - shift), shift=shift
        )
        histograms = grid.reduce(
            search_state, histogram_fn, "row_no long, wanted long, low long, count long"
        )
        search_state = queries.join(
            write_parquet(_select_kth_score_bin(histograms)), "row_no"
        )
        bits = shift

    hits = grid.reduce(
        search_state,
        _select_top_hits,
        "row_no long, query_id long, vec_id long, score long",
    )
    ranked = top_per_group(hits, ["row_no"], ["-score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _BlockGrid:
    """Cross product of query blocks and candidate blocks. ``reach`` bounds the absolute score."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    reach: int

    def reduce(
        self, search_state: DataFrame, reducer: Reducer, schema: str
    ) -> DataFrame:
        """Score every pair of blocks and apply ``reducer`` to each batch of scores."""
        score_bound = self.reach

        def score_block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _score_tile(queries, candidates, score_bound, reducer)

        query_axis = ("across", self.query_blocks)
        candidate_axis = ("down", self.candidate_blocks)
        left = _replicate_blocks(search_state, *query_axis, *candidate_axis).groupBy(
            "across", "down"
        )
        right = _replicate_blocks(
            self.candidates, *candidate_axis, *query_axis
        ).groupBy("across", "down")
        return left.cogroup(right).applyInArrow(score_block_pair, schema)


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Materialize the valid rows and return them with their count and maximum L2 norm."""
    valid_rows = numbered(
        vectors.selectExpr(
            "CAST(vec_id AS bigint)", "CAST(vector AS array<bigint>)"
        ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return (
        valid_rows,
        *valid_rows.selectExpr(
            "count(*)", f"sqrt(nvl(max({squared_norm}), 0))"
        ).first(),
    )


def _replicate_blocks(
    rows: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash rows into ``n_blocks`` blocks and replicate them once per block of the other side."""
    return rows.selectExpr(
        "*",
        f"pmod(xxhash64(row_no), {n_blocks}) AS {block_col}",
        f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
    )


def _select_kth_score_bin(histograms: DataFrame) -> DataFrame:
    """Merge the per-block histograms and select the bin containing each query's k-th score."""
    descending_bins = Window.partitionBy("row_no").orderBy(F.desc("low"))
    count_above = F.sum("count").over(descending_bins) - F.col("count")
    return (
        histograms.groupBy("row_no", "wanted", "low")
        .agg(F.sum("count").alias("count"))
        .withColumn("wanted", F.col("wanted") - count_above)
        .filter("wanted > 0")
        .groupBy("row_no")
        .agg(F.min("low").alias("low"), F.min("wanted").alias("wanted"))
    )


def _score_tile(
    queries: pa.Table, candidates: pa.Table, score_bound: int, reducer: Reducer
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64
    left = _to_matrix(queries["vector"], dtype)
    right = _to_matrix(candidates["vector"], dtype)
    width = min(left.shape[1], right.shape[1])
    batch_size = max(_SCORES_PER_BATCH // max(len(ids), 1), 1)
    results = []
    for start in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(start, batch_size)
        scores = (left[start : start + batch_size, :width] @ right[:, :width].T).astype(
            np.int64
        )
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = -score_bound - 1
        results.append(reducer(batch, ids, scores))
    return pa.concat_tables(results)


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_score_histograms(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, bins: int, shift: int
) -> pa.Table:
    """Count scores per bin, pruning bins below this block's ``wanted``-th score as irrelevant."""
    low = queries["low"].to_numpy()
    target_rank = queries["wanted"].to_numpy()
    # Out-of-range scores go into an extra underflow or overflow bin.
    bin_ids = np.clip((scores - low[:, None]) >> shift, -1, bins)
    bin_ids += 1 + (bins + 2) * np.arange(len(low))[:, None]
    counts = np.bincount(bin_ids.ravel(), minlength=len(low) * (bins + 2))
    counts = counts.reshape(-1, bins + 2)[:, 1:-1]
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (count_above < target_rank[:, None]))
    return pa.table(
        {
            "row_no": queries["row_no"].take(query_idx),
            "wanted": target_rank[query_idx],
            "low": low[query_idx] + (bin_idx << shift),
            "count": counts[query_idx, bin_idx],
        }
    )


def _select_top_hits(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Keep the scores above the k-th, plus this block's first ``wanted`` ties in id order."""
    kth_score = queries["low"].to_numpy()[:, None]
    max_ties = queries["wanted"].to_numpy()[:, None]
    ties = scores == kth_score
    query_idx, candidate_idx = np.nonzero(
        (scores > kth_score) | ties & (ties.cumsum(axis=1) <= max_ties)
    )
    return pa.table(
        {
            "row_no": queries["row_no"].take(query_idx),
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": ids[candidate_idx],
            "score": scores[query_idx, candidate_idx],
        }
    )
