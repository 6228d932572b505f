"""Tests for histogram-based top-k selection against a brute-force sort of all scores."""

import math
import random

import pyarrow as pa
import pytest

from channelkpi.definitions import load_definition
from channelkpi.llm.queries import nearest_vectors
from channelkpi.llm.top_k import quantize, top_k
from tests.support.compare import assert_matches_sql, collect_by_key


def vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "'a' AS row_no", "'b' AS low", "0 AS score"
    )


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (n, v) for n, v in rows if n is not None and v is not None and None not in v
        ]

    results = []
    for query_id, query in filter_valid(queries):
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


def make_random_rows(count, max_abs):
    rng = random.Random(max_abs)
    return [
        (n, [rng.randint(-max_abs, max_abs) for _ in range(4)]) for n in range(count)
    ]


def check(spark, queries, candidates, k, **options):
    result_df = top_k(vectors(spark, queries), vectors(spark, candidates), k, **options)
    assert sorted(result_df.collect()) == brute_force_top_k(queries, candidates, k)


def test_handles_ties_and_edge_cases_across_many_blocks(scattered):
    tied_rows = [(500 - n, [2, 2, 1, 0]) for n in range(80)]
    edge_cases = [
        (None, [9] * 4),
        (601, None),
        (602, [9, None]),
        (603, []),
        (604, [1] * 9),
        (-3, [0] * 4),
    ]
    rows = [
        *make_random_rows(150, 3),
        *tied_rows,
        *edge_cases,
        (700, [3] * 4),
        (700, [3] * 4),
        (700, [-3]),
    ]
    check(scattered, rows[::5] + rows[-9:], rows, 7, block_rows=30, bin_bits=3)


def test_handles_fewer_than_k_candidates_and_empty_blocks(spark):
    check(spark, make_random_rows(5, 9), make_random_rows(3, 9), 20, block_rows=1)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [2**29 + 1, 2**29 - 1, n % 5, 1]) for n in range(12)]
    check(spark, rows[:3], rows, 4, bin_bits=16)


@pytest.mark.parametrize("candidates", [[], [(1, [1])], [(1, [0]), (3, [0]), (2, [0])]])
def test_handles_empty_self_only_and_all_zero_candidates(spark, candidates):
    check(spark, [(1, [1])], candidates, 1)


def test_raises_when_scores_could_overflow(spark):
    large_values_df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k(large_values_df, large_values_df, 1)


def test_quantize_floors_values_and_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    column = pa.array(embeddings, pa.list_(pa.float32()))
    table = pa.table({"vec_id": range(6), "embedding": column})
    quantized_df = quantize(spark.createDataFrame(table), 64)
    assert collect_by_key(quantized_df, "vec_id", "vector") == {0: [32, -1], 5: []}


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    result_df = nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, load_definition("nearest_vectors"))
