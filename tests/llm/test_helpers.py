"""Tests for batching, prefix sums, and joining filter decisions back to documents."""

from itertools import accumulate

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from channelkpi.llm import key_filter
from channelkpi.llm.batches import iter_bounded_ranges, map_texts, lengths_to_offsets
from channelkpi.llm.prefix_sums import with_prefix_sums
from channelkpi.llm.rows import (
    filter_kept_documents,
    row_key,
    row_write_order,
    select_documents,
)
from tests.llm.corpus import make_doc, make_docs_df, generate_text
from tests.support.compare import collect_by_key
from tests.support.events import recorded


def test_ranges_stay_within_limit_unless_single_item_exceeds_it():
    assert list(iter_bounded_ranges(lengths_to_offsets([3, 0, 4, 20, 1, 6]), 7)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_map_texts_sanitizes_null_and_invalid_utf8(spark):
    # The last text is deliberately invalid UTF-8.
    texts_df = spark.sql(
        "VALUES (1, 'ab'), (2, NULL), (3, string(X'61FF')) AS t (id, text)"
    )
    uppercased_df = map_texts(
        texts_df, lambda chunk: [pc.utf8_upper(chunk)], "loud string", chunk_bytes=1
    )
    assert collect_by_key(uppercased_df, "id", "loud") == {
        1: "AB",
        2: "",
        3: "A\N{REPLACEMENT CHARACTER}",
    }


def test_prefix_sums_carry_across_partitions(scattered):
    amounts = {"count": F.lit(1), "total": F.expr("id % 7 - 3")}
    result_df = with_prefix_sums(scattered.range(100), [F.desc("id")], **amounts)
    order = range(99, -1, -1)
    totals = accumulate((n % 7 - 3 for n in order[:-1]), initial=0)
    expected = dict(zip(order, enumerate(totals), strict=True))
    assert collect_by_key(result_df, "id", "count", "total") == expected


def test_select_documents_emits_one_row_per_selection_despite_duplicate_input(spark):
    docs = make_docs_df(
        spark,
        [
            make_doc(1, "a"),
            make_doc(1, "a"),
            make_doc(1, "b"),
            make_doc(None, "c"),
            make_doc(2, "d"),
        ],
    )
    copies = F.expr(
        "explode(array_repeat(0, map('a', 1, 'b', 70000, 'c', 2, 'd', 0)[text]))"
    )
    selected_df = select_documents(
        docs, docs.distinct().select(row_key(), copies), row_key()
    )
    assert selected_df.columns == docs.columns
    assert collect_by_key(selected_df.groupBy("text").count(), "text", "count") == {
        "a": 1,
        "b": 70000,
        "c": 2,
    }


@pytest.mark.parametrize(("max_words", "share_moved"), [(1000, 0.2), (1, 0.5), (0, 1)])
def test_filter_shuffles_only_candidates_for_removal(
    scattered, monkeypatch, max_words, share_moved
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    rows = [make_doc(n, generate_text(2000, n)) for n in range(100)]
    docs = make_docs_df(scattered, rows)
    decisions_df = docs.select(row_key(), F.expr("doc_id % 10 > 0 AS kept"))
    with recorded(scattered) as metrics:
        kept_rows = filter_kept_documents(docs, decisions_df, row_key()).collect()
    assert sorted(kept_rows) == sorted(docs.filter("doc_id % 10 > 0").collect())
    assert metrics.shuffled_bytes < share_moved * sum(len(row["text"]) for row in rows)


def test_row_write_order_restores_original_order(spark, out):
    source_df = spark.range(0, 1000, 1, 12).selectExpr("id", "'extra' AS _metadata")
    source_df.write.option("maxRecordsPerFile", 30).parquet(out)
    stored_df = spark.read.parquet(out)
    ordered_df = stored_df.select(
        "id", row_write_order(stored_df).alias("position")
    ).orderBy("position")
    assert [row.id for row in ordered_df.collect()] == list(range(1000))
    assert source_df.select(row_write_order(source_df)).distinct().collect() == [
        (None,)
    ]
