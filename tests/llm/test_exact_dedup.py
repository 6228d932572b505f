"""Tests for DigestIndex deduplication within a batch, across batches and after a restart."""

import hashlib
import random

from channelkpi.definitions import load_definition
from channelkpi.llm.exact_dedup import DigestIndex, text_digest
from channelkpi.llm.queries import exact_duplicates
from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    make_edge_case_docs,
    count_by_columns,
)
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.events import recorded


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(scattered):
    rows = [
        make_doc(1, "ab"),
        make_doc(3, "a\x0bb"),
        make_doc(2, "a b"),
        make_doc(None, " ab"),
        make_doc(4, "a\xa0b"),
    ]
    result_df = DigestIndex(scattered).add(
        make_docs_df(scattered, [*rows, make_doc(5, "AB")])
    )
    assert collect_by_key(result_df, "doc_id", "keep_id", "group_size", "kept") == {
        1: (2, 4, False),
        2: (2, 4, True),
        3: (2, 4, False),
        None: (2, 4, False),
        4: (4, 1, True),
        5: (5, 1, True),
    }
    assert (
        collect_by_key(result_df, "doc_id", "digest")[3]
        == hashlib.sha256(b"ab").digest()
    )


def test_deduplicates_edge_case_rows(spark):
    actual = (
        DigestIndex(spark).add(make_docs_df(spark, make_edge_case_docs(0))).collect()
    )
    assert count_by_columns(actual, "doc_id", "keep_id", "group_size", "kept") == {
        (0, 2, 4, False): 1,
        (1, 2, 4, False): 1,
        (2, 2, 4, True): 1,
        (None, 2, 4, False): 1,
        (3, 3, 1, True): 1,
        (4, 4, 1, True): 1,
        (5, 5, 2, True): 1,
        (5, 5, 2, False): 1,
        (6, 6, 1, True): 2,
        (None, None, 1, True): 1,
    }


def test_reopened_index_retains_entries_and_batch_replay_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "an index's folder")
    DigestIndex(spark, path, buckets=3).add(
        make_docs_df(spark, [make_doc(7, "old")]), "monday"
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    batch_df = make_docs_df(
        spark, [make_doc(1, "o l d"), make_doc(2, "new"), make_doc(3, "new")]
    )
    for _ in range(2):
        index = DigestIndex(spark, path, buckets=5)
        decisions = collect_by_key(
            index.add(batch_df, "tuesday"), "doc_id", "keep_id", "kept"
        )
        assert decisions == {1: (7, False), 2: (2, True), 3: (2, False)}
        assert collect_by_key(index.entries(), "keep_id", "batch") == {
            7: "monday",
            2: "tuesday",
        }
    assert index.buckets == 3


def test_incremental_batches_match_reference_and_scan_large_index_once(spark, out):
    rng = random.Random(0)
    index = DigestIndex(spark, out, buckets=4)
    keep_id_by_text = {}
    for first_id, count in ((0, 60_000), (60_000, 3000)):
        texts = [
            f"text {rng.randrange(90_000)}" + " " * rng.randrange(3)
            for _ in range(count)
        ]
        rows, indexed_count = [
            make_doc(n, text) for n, text in enumerate(texts, first_id)
        ], len(keep_id_by_text)
        for row in sorted(rows, key=lambda row: -len(row["text"])):
            keep_id_by_text.setdefault(row["text"].strip(), row["doc_id"])
        with recorded(spark) as metrics:
            actual = collect_by_key(
                index.add(make_docs_df(spark, rows)), "doc_id", "keep_id", "kept"
            )
        expected_keep_ids = {
            row["doc_id"]: keep_id_by_text[row["text"].strip()] for row in rows
        }
        assert actual == {
            n: (keep_id, n == keep_id) for n, keep_id in expected_keep_ids.items()
        }
        assert metrics.rows_read(
            out
        ) == indexed_count and index.entries().count() == len(keep_id_by_text)
    assert len(index.entries().inputFiles()) == 2 * index.buckets


def test_anti_join_does_not_shuffle_bucketed_index(spark):
    index = DigestIndex(spark, buckets=4)
    index.add(make_docs_df(spark, [make_doc(1, "old")]))
    unseen_df = index.unseen(
        make_docs_df(spark, [make_doc(2, "new")]).select(text_digest().alias("digest"))
    )
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_exact_duplicates_matches_reference_sql(spark, sample_dir):
    result_df = exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, load_definition("exact_duplicates"))
