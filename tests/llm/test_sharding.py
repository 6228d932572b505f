"""Tests for sharding: balanced bytes, tokens and rows, co-located duplicates and contiguous slots."""

import zlib
from collections import defaultdict

import numpy as np

from channelkpi.llm.queries import balanced_shards
from channelkpi.llm.sharding import assign_shards, fill_shards, write_shards
from channelkpi.session import write_parquet
from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    make_edge_case_docs,
    count_by_columns,
)
from tests.llm.plain import ids_of
from tests.support.compare import collect_by_key


def check_shard_sizes(rows):
    """Assert that each shard's slots are contiguous; return its byte, token and row counts."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return np.array(
        [
            np.sum([(r.size, r.n_tokens, 1) for r in s], axis=0)
            for s in rows_by_shard.values()
        ]
    )


def test_assigns_group_to_highest_dot_product_shard_with_byte_capacity():
    capacity = np.array([[5.0, 1, 9], [5, 9, 1], [1, 20, 20]])
    assert fill_shards(np.array([[2.0, 6, 1], [2, 1, 5]]), capacity).tolist() == [1, 0]


def test_small_corpus_matches_sequential_greedy_assignment(scattered, encoder):
    # Six groups for each of two text patterns, all large enough to be assigned largest first.
    texts = [unit * (300 + 37 * n) for unit in ("aaaa", " 1") for n in range(6)]
    rows = [make_doc(n, text) for n, text in enumerate(texts + texts[::3])]
    demands = {
        text: np.array([len(text) + 16, len(ids_of(text)), 1]) * copies
        for (text,), copies in count_by_columns(rows, "text").items()
    }
    total = sum(demands.values())
    residuals = np.full((3, 3), 1 / 3)
    expected = {}
    for text in sorted(demands, key=lambda text: -(demands[text] / total).sum()):
        demand = demands[text] / total
        candidates = [n for n in range(3) if residuals[n, 0] >= demand[0]] or [
            residuals[:, 0].argmax()
        ]
        expected[text] = candidates[(residuals[candidates] @ demand).argmax()]
        residuals[expected[text]] -= demand
    actual = collect_by_key(
        assign_shards(make_docs_df(scattered, rows), 3, encoder), "doc_id", "shard"
    )
    assert actual == {row["doc_id"]: expected[row["text"]] for row in rows}


def test_parallel_multi_round_assignment_balances_bytes_tokens_and_rows(
    scattered, encoder
):
    # Runs of one letter have few tokens per byte; space-separated digits have many.
    text_expr = "concat(id, repeat(IF(id % 3 = 0, ' 1', 'aaaa'), int(IF(id % 499 = 0, 900, id % 17))))"
    docs = scattered.range(20_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    shard_sizes = check_shard_sizes(
        assign_shards(docs, 8, encoder, lane_groups=300).collect()
    )
    assert shard_sizes.shape == (8, 3)
    assert (
        np.ptp(shard_sizes, axis=0) / shard_sizes.mean(axis=0) < [0.005, 0.02, 0.02]
    ).all()


def test_skewed_duplicate_group_is_colocated_and_bytes_stay_balanced(spark, encoder):
    text_expr = "IF(id % 3 = 0, 'the same', concat(id, repeat(' word', int(id % 200))))"
    docs = spark.range(3000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    rows = assign_shards(docs, 5, encoder).collect()
    assert len({row.shard for row in rows if row.doc_id % 3 == 0}) == 1
    shard_bytes = check_shard_sizes(rows)[:, 0]
    assert np.ptp(shard_bytes) < 0.01 * shard_bytes.mean()
    assert sorted(assign_shards(docs.repartition(3), 5, encoder).collect()) == sorted(
        rows
    )


def test_edge_case_rows_are_sized_assigned_and_written(spark, encoder, out):
    rows = make_edge_case_docs()
    for row in rows:
        row["size"] = len((row["text"] or "").encode()) + 16
        row["n_tokens"] = len(ids_of(row["text"]))
    docs = make_docs_df(spark, rows)
    assignment_df = write_parquet(assign_shards(docs, 3, encoder))
    assigned = assignment_df.collect()
    assert count_by_columns(assigned, "doc_id", "size", "n_tokens") == count_by_columns(
        rows, "doc_id", "size", "n_tokens"
    )
    assert len(check_shard_sizes(assigned)) == 3
    assert len(count_by_columns(assigned, "text_crc32")) == len(
        count_by_columns(assigned, "text_crc32", "shard")
    )

    write_shards(docs, assignment_df, out)
    written = (
        spark.read.parquet(out).select("shard", "slot", "document.doc_id").collect()
    )
    assert count_by_columns(written, "shard", "slot", "doc_id") == count_by_columns(
        assigned, "shard", "slot", "doc_id"
    )


def test_balanced_shards_returns_forty_shards_of_near_equal_size(
    spark, sample_dir, sample_docs
):
    actual = balanced_shards(spark, sample_dir).collect()
    texts = {row["doc_id"]: row["text"].encode() for row in sample_docs}
    assert sorted(row[:4] for row in actual) == [
        (n, len(text) + 16, zlib.crc32(text), "bytes")
        for n, text in sorted(texts.items())
    ]
    shard_bytes = check_shard_sizes(actual)[:, 0]
    assert len(shard_bytes) == 40 and np.ptp(shard_bytes) < 0.02 * shard_bytes.mean()
