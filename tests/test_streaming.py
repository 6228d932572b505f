"""Tests that streaming results match batch results despite out-of-order input and restarts."""

import os
import time
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from channelkpi import Inputs, Store
from channelkpi.briefs.cache import INSIGHTS_TABLE
from channelkpi.briefs.insights import HEADLINE_COLUMNS
from channelkpi.config import DEFAULT_RUN
from channelkpi.definitions import load_definition
from channelkpi.streaming.customers import CUSTOMER_COUNTS, start_customer_counts
from channelkpi.streaming.insights import start_insight_updates
from channelkpi.streaming.runner import read_landing_stream, start_updates
from channelkpi.streaming.sales import (
    TARGET_PROGRESS,
    decline_watchlist,
    start_kpi_refresh,
    start_target_progress,
)
from channelkpi.streaming.visits import (
    OPEN_DRAFTS,
    start_open_drafts,
    start_record_upserts,
)
from channelkpi.visits.saves import CAPTURE, RECORD_KEYS, VISIT
from channelkpi.visits.upserts import read_stored_records
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.rows import make_sales_line, reply, save, write_rows


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    """Lower max_layers so that the third micro-batch compacts the layers from the first two."""
    monkeypatch.setattr(
        "channelkpi.streaming.runner.Store", partial(Store, max_layers=2)
    )


class StreamHarness:
    """Writes files to landing directories and restarts a streaming query over them on each run."""

    def __init__(self, spark, folder, start, *tables):
        self.spark = spark
        self.folder = Path(folder)
        self.start = start
        self.tables = tables
        self.files = 0

    def _next_file(self, table):
        self.files += 1
        (self.folder / table).mkdir(parents=True, exist_ok=True)
        return self.folder / table / f"{self.files}.parquet"

    def run(self):
        streams = [
            read_landing_stream(self.spark, t, str(self.folder / t), 1)
            for t in self.tables
        ]
        self.start(*streams, store_dir=str(self.folder / "store")).awaitTermination()
        return Store(self.spark, str(self.folder / "store"))

    def deliver(self, *rows):
        write_rows(self._next_file(self.tables[0]), self.tables[0], rows)
        return self.run()

    def replay(self, input_dir):
        """Stream the full input tables in three micro-batches, restarting after the first.

        Files in the last two batches are backdated 30 days to simulate a backfill moved into place.
        """
        for batch_ids, age_days in (([0], 0), ([1, 2], 30)):
            for table in self.tables:
                arrow_table = pq.read_table(f"{input_dir}/{table}.parquet")
                for batch_id in batch_ids:
                    path = self._next_file(table)
                    pq.write_table(arrow_table[batch_id::3], path)
                    os.utime(path, (time.time(), time.time() - age_days * 86_400))
            store = self.run()
        assert store.notes["last_batch"] == 2
        return store


def test_records_and_rejected_saves_match_batch(spark, awkward_dir, out):
    start = partial(start_record_upserts, form=CAPTURE)
    store = StreamHarness(spark, out, start, CAPTURE.log).replay(awkward_dir)
    records_df = read_stored_records(store, CAPTURE.table).selectExpr(
        "'capture' AS source",
        *RECORD_KEYS,
        "save_seq",
        *VISIT.members,
        "recommendation_id",
    )
    capture_filter = " WHERE source = 'capture'"
    assert_matches_sql(
        records_df, awkward_dir, load_definition("record_headlines") + capture_filter
    )
    assert_matches_sql(
        store.read("rejected_capture_saves").select("save_seq", "reason"),
        awkward_dir,
        f"SELECT save_seq, outcome AS reason FROM ({load_definition('save_validation')}) "
        f"{capture_filter} AND outcome <> 'accepted'",
    )


def test_open_drafts_match_batch(spark, awkward_dir, out):
    store = StreamHarness(spark, out, start_open_drafts, CAPTURE.log).replay(
        awkward_dir
    )
    assert_matches_sql(
        store.read(OPEN_DRAFTS), awkward_dir, load_definition("open_drafts")
    )


def test_submitting_draft_falls_back_to_older_draft_until_none_remain(spark, out):
    harness = StreamHarness(spark, out, start_open_drafts, CAPTURE.log)

    def get_drafts_after(*saves):
        return collect_by_key(
            harness.deliver(*saves).read(OPEN_DRAFTS), "visit_id", "open_drafts"
        )

    drafts = [
        save(n, {"status": "draft", "updated_at": str(n)}, visit=f"V{n}")
        for n in (1, 2)
    ]
    assert get_drafts_after(*drafts) == {"V2": 2}
    assert get_drafts_after(save(3, {"status": "submitted"}, visit="V2")) == {"V1": 1}
    assert get_drafts_after(save(4, {"status": "submitted"}, visit="V1"), *drafts) == {}


def test_insights_and_rejected_replies_match_batch(spark, awkward_dir, out):
    harness = StreamHarness(
        spark, out, start_insight_updates, "model_replies", CAPTURE.log
    )
    store = harness.replay(awkward_dir)
    insights_df = store.read(INSIGHTS_TABLE).select(*HEADLINE_COLUMNS)
    assert_matches_sql(insights_df, awkward_dir, load_definition("invalidate_insights"))
    assert_matches_sql(
        store.read("rejected_replies").select("reply_id"),
        awkward_dir,
        f"SELECT reply_id FROM ({load_definition('reply_validation')}) WHERE status <> 'accepted'",
    )


def test_single_row_batch_writes_incrementally_and_lists_staging_dirs_as_unused(
    spark, tmp_path
):
    def get_max_row_count(files):
        return max(pq.read_metadata(file).num_rows for file in files)

    drafts = [save(n, {"status": "draft"}, f"D{n}") for n in range(40)]
    submissions = [save(n, {"status": "submitted"}, f"D{n}") for n in range(40)]
    streams = {
        "records": (
            partial(start_record_upserts, form=CAPTURE),
            [CAPTURE.log],
            submissions,
        ),
        "drafts": (start_open_drafts, [CAPTURE.log], drafts),
        "insights": (
            start_insight_updates,
            [CAPTURE.log, "model_replies"],
            submissions,
        ),
    }
    replies = [reply(50 + n, {}, f"D{n}") for n in range(40)]
    write_rows(
        tmp_path / "insights" / "model_replies" / "0.parquet", "model_replies", replies
    )
    for name, (start, tables, saves) in streams.items():
        harness = StreamHarness(spark, tmp_path / name, start, *tables)
        files_before = set(Path(harness.deliver(*saves).path).rglob("*.parquet"))
        store = harness.deliver(save(99, {"status": "submitted"}, "D7"))
        assert (
            get_max_row_count(set(Path(store.path).rglob("*.parquet")) - files_before)
            == 1
            < get_max_row_count(files_before)
        )
        assert set(store.unused_folders()) == {
            str(f) for f in Path(store.path, "staged").iterdir()
        }


def test_refreshed_kpis_match_batch(spark, awkward_dir, out):
    categories = Inputs(spark, awkward_dir).categories
    start = partial(start_kpi_refresh, categories=categories, run=DEFAULT_RUN)
    store = StreamHarness(spark, out, start, "sellout_lines").replay(awkward_dir)
    for kpi in ("mom_decline", "customer_trend"):
        assert_matches_sql(store.read(kpi), awkward_dir, load_definition(kpi))
    assert_matches_sql(
        decline_watchlist(store), awkward_dir, load_definition("decline_watchlist")
    )


def test_kpi_refresh_prunes_old_partitions_but_retains_their_locations(
    spark, tables, out, monkeypatch
):
    lines = [
        make_sales_line(day="2025-01-10", dealer_city="Former"),
        make_sales_line(day="2026-06-10"),
    ]
    input_dir = tables(sellout_lines=lines)
    start = partial(
        start_kpi_refresh,
        categories=Inputs(spark, input_dir).categories,
        run=DEFAULT_RUN,
    )
    harness = StreamHarness(spark, out, start, "sellout_lines")
    harness.deliver(lines[0])
    original_read, files_read = Store.read, []

    def spy_read(store, *args):
        df = original_read(store, *args)
        files_read.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Store, "read", spy_read)
    trend_df = harness.deliver(lines[1]).read("customer_trend")
    assert files_read and not [file for file in files_read if "2025-01-01" in file]
    assert trend_df.count() == 2
    assert_matches_sql(trend_df, input_dir, load_definition("customer_trend"))


def test_target_progress_matches_batch(spark, awkward_dir, out):
    targets_df = Inputs(spark, awkward_dir)["dealer_months"]
    start = partial(start_target_progress, dealer_months=targets_df)
    store = StreamHarness(spark, out, start, "sellout_lines").replay(awkward_dir)
    assert_matches_sql(
        store.read(TARGET_PROGRESS), awkward_dir, load_definition("target_progress")
    )


def test_customer_counts_match_batch(spark, awkward_dir, out):
    store = StreamHarness(spark, out, start_customer_counts, "sellout_lines").replay(
        awkward_dir
    )
    expected_sql = load_definition("monthly_customer_counts")
    assert_matches_sql(store.read(CUSTOMER_COUNTS), awkward_dir, expected_sql)


def test_late_arriving_line_moves_new_customer_to_earlier_month(spark, out):
    harness = StreamHarness(spark, out, start_customer_counts, "sellout_lines")
    harness.deliver(make_sales_line(day="2026-06-10"))
    counts_df = harness.deliver(make_sales_line(day="2026-02-10")).read(CUSTOMER_COUNTS)
    counts_by_month = collect_by_key(
        counts_df, "sales_month", "customer_count", "new_customers"
    )
    assert counts_by_month == {date(2026, 2, 1): (1, 1), date(2026, 6, 1): (1, 0)}


def test_single_dealer_and_null_dealer_batches_use_compacted_history(spark, out):
    harness = StreamHarness(spark, out, start_customer_counts, "sellout_lines")
    for dealer_code in ("D3", "D1", "D2", None):
        store = harness.deliver(make_sales_line(dealer_code, "2026-05-10"))
    compacted_table = pq.read_table(Path(store.path, store.folders("first_months")[0]))
    assert compacted_table["dealer_code"].to_pylist() == ["D1", "D2", "D3"]

    store = harness.deliver(
        make_sales_line("D2", "2026-05-11"), make_sales_line("D2", "2026-06-10")
    )
    totals_df = store.read(CUSTOMER_COUNTS).groupBy("dealer_code").sum()
    actual = collect_by_key(
        totals_df, "dealer_code", "sum(customer_count)", "sum(new_customers)"
    )
    assert actual == {"D1": (1, 1), "D2": (2, 1), "D3": (1, 1)}


@pytest.mark.parametrize("committed", [False, True])
def test_batch_interrupted_by_crash_is_applied_exactly_once(
    spark, out, monkeypatch, committed
):
    original_commit = Store.commit

    def crash_on_commit(store, **metadata):
        if committed:
            original_commit(store, **metadata)
        raise OSError("the machine is gone")

    start = partial(
        start_updates, apply=lambda store, batch_df: store.append("lines", batch_df)
    )
    harness = StreamHarness(spark, out, start, "sellout_lines")
    harness.deliver(make_sales_line("D1"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", crash_on_commit)
        harness.deliver(make_sales_line("D2"))
    lines_df = harness.deliver(make_sales_line("D3")).read("lines")
    assert sorted(row.dealer_code for row in lines_df.collect()) == ["D1", "D2", "D3"]
