"""Tests for incremental ingestion: file manifests, processed-id tracking and the change feed."""

import os
from datetime import date

from pyspark.sql import functions as F

from channelkpi import Inputs, Store
from channelkpi.sources.change_feed import ChangeFeed
from channelkpi.sources.intake import Delivery, IncrementalLogReader
from tests.support.rows import make_sales_line, save, write_rows


def ingest_delivery(spark, input_dir, output_dir, commit=True):
    store = Store(spark, output_dir)
    batch = Delivery(store, Inputs(spark, str(input_dir)), "sellout_lines")
    dealer_codes = sorted(row.dealer_code for row in batch.rows.collect())
    batch.record()
    if commit:
        store.commit()
    return dealer_codes, bool(batch.withdrawn)


def test_file_is_reprocessed_until_committed_then_skipped(spark, tmp_path, out):
    landing_dir = tmp_path / "sellout_lines.parquet"
    write_rows(
        landing_dir / "first [a] {b} 5%.parquet",
        "sellout_lines",
        [make_sales_line("D1")],
    )
    assert ingest_delivery(spark, tmp_path, out, commit=False) == (["D1"], False)
    assert ingest_delivery(spark, tmp_path, out) == (["D1"], False)
    assert ingest_delivery(spark, tmp_path, out) == ([], False)

    write_rows(
        landing_dir / "backfill.parquet", "sellout_lines", [make_sales_line("D2")]
    )
    os.utime(landing_dir / "backfill.parquet", (0, 86_400))
    assert ingest_delivery(spark, tmp_path, out) == (["D2"], False)

    write_rows(
        landing_dir / "backfill.parquet", "sellout_lines", [make_sales_line("D3")]
    )
    assert ingest_delivery(spark, tmp_path, out) == (["D3"], True)


def test_file_arriving_mid_job_is_deferred_to_next_run(spark, tmp_path, out):
    landing_dir = tmp_path / "sellout_lines.parquet"
    store = Store(spark, out)
    write_rows(landing_dir / "1.parquet", "sellout_lines", [make_sales_line("D1")])
    batch = Delivery(store, Inputs(spark, str(tmp_path)), "sellout_lines")
    write_rows(landing_dir / "2.parquet", "sellout_lines", [make_sales_line("D2")])
    assert batch.rows.count() == 1
    batch.record()
    store.commit()
    assert ingest_delivery(spark, tmp_path, out) == (["D2"], False)


def test_incremental_read_preserves_partition_columns(spark, tables, tmp_path, out):
    partitioned_inputs = Inputs(spark, str(tmp_path))
    lines_df = Inputs(spark, tables(sellout_lines=[make_sales_line(day="2026-06-10")]))[
        "sellout_lines"
    ]
    lines_df.write.parquet(
        partitioned_inputs.path("sellout_lines"), partitionBy="invoice_date"
    )
    ingested_df = Delivery(Store(spark, out), partitioned_inputs, "sellout_lines").rows
    assert ingested_df.first().invoice_date == date(2026, 6, 10)


def test_log_reader_returns_each_id_once_across_files_rewrites_and_filters(
    spark, tmp_path, out
):
    inputs = Inputs(spark, str(tmp_path))
    landing_dir = tmp_path / "visit_saves.parquet"

    def ingest(batch_inputs):
        store = Store(spark, out)
        reader = IncrementalLogReader(store, batch_inputs, "visit_saves", "save_seq")
        reader.record(reader.rows)
        store.commit()
        return sorted(row.save_seq for row in reader.rows.collect()), reader.is_empty

    write_rows(
        landing_dir / "1.parquet", "visit_saves", [save(n, {}) for n in (2, 4, 6)]
    )
    assert ingest(inputs.restricted(visit_saves=F.col("save_seq") < 5)) == (
        [2, 4],
        False,
    )
    assert ingest(inputs) == ([6], False)
    write_rows(
        landing_dir / "1.parquet", "visit_saves", [save(n, {}) for n in (2, 4, 6, 7)]
    )
    write_rows(landing_dir / "2.parquet", "visit_saves", [save(n, {}) for n in (1, 4)])
    assert ingest(inputs) == ([1, 7], False)
    assert ingest(inputs) == ([], True)


def test_each_change_feed_consumer_resumes_from_its_committed_offset(spark, tmp_path):
    source_store = Store(spark, str(tmp_path / "source"), max_layers=2)
    feed = ChangeFeed(source_store, "changes", "key")

    def publish(**values):
        feed.publish(
            spark.createDataFrame(list(values.items()), "key string, value int")
        )

    def consume(consumer_name, commit=True):
        consumer_store = Store(spark, str(tmp_path / consumer_name))
        unread_df = feed.unread(consumer_store)
        feed.mark_read(consumer_store)
        if commit:
            consumer_store.commit()
        return unread_df and sorted(unread_df.collect())

    assert consume("quick", commit=False) is None
    publish(a=1, b=1)
    assert consume("quick") == consume("slow", commit=False) == [("a", 1), ("b", 1)]
    assert consume("quick") is None
    publish(a=2)
    assert consume("quick") == [("a", 2)]
    publish(c=3)
    assert len(source_store.folders("changes")) == 1
    assert consume("quick") == [("c", 3)]
    assert consume("slow") == [("a", 2), ("b", 1), ("c", 3)]
