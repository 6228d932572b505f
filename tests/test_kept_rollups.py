"""Tests that incremental rollups match a full recompute while scanning little data."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from channelkpi import Inputs, Run, Store
from channelkpi.config import DEFAULT_RUN
from channelkpi.kpis import kept_rollups
from channelkpi.kpis.kept_baskets import INVOICES_TABLE
from channelkpi.kpis.kept_rollups import (
    CUSTOMERS_TABLE,
    ROLLUPS_DIR,
    SALES_TABLE,
    IncrementalRollups,
)
from channelkpi.kpis.rollups import Rollups
from channelkpi.sources.inputs import summed_by_month
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.events import recorded
from tests.support.rows import category_list, make_sales_line, write_rows

MONTH_END_RUN = Run(date(2026, 6, 30), DEFAULT_RUN.regions)


class RollupHarness:
    """Write sales files to a landing directory and open incremental rollups over it."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, Path(folder)
        self.landing = self.folder / "sellout_lines.parquet"
        write_rows(
            self.folder / "category_list.parquet", "category_list", category_list()
        )

    def land(self, name, *lines):
        write_rows(self.landing / f"{name}.parquet", "sellout_lines", lines)
        return self.open()

    def open(self, **options):
        inputs = Inputs(self.spark, str(self.folder), **options)
        return IncrementalRollups(inputs, str(self.folder / ROLLUPS_DIR))


@pytest.fixture
def feed(spark, tmp_path):
    return RollupHarness(spark, tmp_path)


def get_rollup_total(rollups):
    total = rollups.monthly_sales().groupBy().sum("amount").first()[0]
    rollups.keep()
    return total


def get_distinct_counts(rollups):
    customers_df = rollups.monthly_customers(DEFAULT_RUN).selectExpr("sum(customers)")
    invoices_df = rollups.monthly_invoices(DEFAULT_RUN, date(2026, 6, 1)).selectExpr(
        "sum(invoices)"
    )
    return customers_df.first()[0], invoices_df.first()[0]


def test_incremental_run_reads_only_new_files_and_affected_months(spark, feed):
    days = [f"2026-{month:02d}-10" for month in range(1, 8)]
    first_rollups = feed.land(
        "history", *[make_sales_line(day=day, invoice_number=day) for day in days]
    )
    first_rollups.basket_pairs(DEFAULT_RUN)
    first_rollups.keep()
    with recorded(spark) as metrics:
        second_rollups = feed.land(
            "today", make_sales_line(day="2026-07-15", customer_code="C2")
        )
        second_rollups.basket_pairs(Run(date(2026, 7, 16), DEFAULT_RUN.regions))
        second_rollups.keep()
    assert (
        metrics.rows_read("today.parquet") > 0 == metrics.rows_read("history.parquet")
    )
    assert metrics.rows_read("month=2026-07") == metrics.rows_read("month=") > 0
    for table in (SALES_TABLE, CUSTOMERS_TABLE, INVOICES_TABLE):
        changed_dirs = set(first_rollups.store.folders(table)) ^ set(
            second_rollups.store.folders(table)
        )
        assert {folder.partition("=")[2] for folder in changed_dirs} == {"2026-07-01"}


def test_pair_counts_handle_split_invoices_and_sliding_window(feed):
    def make_invoice(number, day, *categories, **overrides):
        return [
            make_sales_line(day=day, category=c, invoice_number=number, **overrides)
            for c in categories
        ]

    all_regions_run = Run(DEFAULT_RUN.run_date)
    next_april_run = Run(date(2027, 4, 1), ("UK IR",))
    initial_lines = make_invoice(
        "old", "2025-06-20", "Filters", "Paint"
    ) + make_invoice("old", "2025-07-02", "Rims")
    initial_lines += make_invoice("split", "2026-05-10", "Filters") + make_invoice(
        "new", "2026-06-05", "Lamps"
    )
    initial_lines += make_invoice("split", "2026-05-10", "Cooling", region="DELTA")
    late_lines = make_invoice("split", "2026-02-01", "Tyres", "Filters", "unlisted")
    late_lines += make_invoice(None, "2026-05-10", "Exhaust") + make_invoice(
        "new", "2026-07-01", "Tyres"
    )
    batches = [
        (initial_lines, MONTH_END_RUN),
        (late_lines, all_regions_run),
        ([], DEFAULT_RUN),
        ([], next_april_run),
    ]
    for batch_id, (lines, run) in enumerate([*batches, (late_lines, MONTH_END_RUN)]):
        rollups = feed.land(batch_id, *lines) if lines else feed.open()
        actual = collect_rows(rollups.basket_pairs(run))
        rollups.keep()
        assert_same_rows(
            actual, collect_rows(Rollups(rollups.inputs).basket_pairs(run))
        )


def test_interrupted_and_repeated_runs_are_idempotent(feed):
    assert get_rollup_total(feed.land("first", make_sales_line(amount=1))) == 1
    feed.land(
        "second", make_sales_line(amount=10), make_sales_line(amount=10)
    ).monthly_sales()
    assert get_rollup_total(feed.open()) == 21
    files_before = set(feed.folder.rglob("*"))
    rerun_rollups = feed.open()
    assert (
        get_rollup_total(rerun_rollups) == 21
        and set(feed.folder.rglob("*")) == files_before
    )
    assert get_distinct_counts(rerun_rollups) == (1, 1)


def test_aggregates_are_correct_after_failed_and_retried_compaction(feed, monkeypatch):
    monkeypatch.setattr(kept_rollups, "Store", partial(Store, max_layers=1))
    get_rollup_total(
        feed.land(
            "first",
            make_sales_line(amount=1),
            make_sales_line(amount=2, customer_code=None),
        )
    )
    rollups = feed.land(
        "second",
        make_sales_line(amount=10),
        make_sales_line(customer_code="C2", invoice_number="I2"),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "_piled", lambda *_: 1 / 0)
        rollups.monthly_sales()
    assert get_rollup_total(rollups) == 113 and get_distinct_counts(rollups) == (2, 2)
    assert (
        len(rollups.store.folders(SALES_TABLE))
        == len(rollups.store.folders(INVOICES_TABLE))
        == 1
    )


def test_corrected_file_rebuilds_only_affected_months(feed):
    other_lines = [
        make_sales_line(day="2026-01-10", amount=1),
        make_sales_line(day="2026-05-10", amount=10),
        make_sales_line(day=None),
    ]
    feed.land("others", *other_lines)
    incorrect_lines = [make_sales_line("gone", day) for day in ("2026-02-10", None)]
    incorrect_lines.append(make_sales_line(day="2026-05-11", category="Rims"))
    initial_rollups = feed.land("sent 2%", *incorrect_lines)
    initial_rollups.basket_pairs(DEFAULT_RUN)
    initial_rollups.keep()
    january_files = initial_rollups.store.read(
        SALES_TABLE, [date(2026, 1, 1)]
    ).inputFiles()

    corrected_lines = [
        make_sales_line(day="2026-05-11", amount=1000, category="Tyres"),
        make_sales_line(amount=10_000),
    ]
    corrected_rollups = feed.land("sent 2%", *corrected_lines)
    assert get_rollup_total(corrected_rollups) == 11_111
    assert (
        corrected_rollups.store.read(SALES_TABLE, [date(2026, 1, 1)]).inputFiles()
        == january_files
    )
    full_rollups = Rollups(corrected_rollups.inputs)
    month = DEFAULT_RUN.month(1)
    for query in (
        lambda rollups: rollups.geographies(),
        lambda rollups: rollups.basket_pairs(DEFAULT_RUN),
        lambda rollups: rollups.monthly_customers(DEFAULT_RUN),
        lambda rollups: rollups.monthly_invoices(DEFAULT_RUN, month),
    ):
        assert_same_rows(
            collect_rows(query(corrected_rollups)), collect_rows(query(full_rollups))
        )
    assert feed.open().delivery.is_empty


def test_removed_source_file_is_excluded_from_rollups(feed):
    feed.land("stays", make_sales_line(day="2026-05-10", amount=1))
    assert get_rollup_total(feed.land("goes", make_sales_line(amount=10))) == 11
    rollups = feed.open(paths={"sellout_lines": str(feed.landing / "stays.parquet")})
    assert get_rollup_total(rollups) == 1 and rollups.reporting_month(
        DEFAULT_RUN
    ) == date(2026, 4, 1)


def test_compacted_source_files_are_read_once_without_rebuilding_months(spark, feed):
    spring_lines = [
        make_sales_line(day="2026-04-10", amount=1),
        make_sales_line(day="2026-05-10", amount=10),
        make_sales_line(day=None),
    ]
    summer_lines = [
        make_sales_line(day="2026-05-10", amount=10),
        make_sales_line(amount=1000, customer_code="C2"),
    ]
    feed.land("spring", *spring_lines)
    first_rollups = feed.land("summer", *summer_lines)
    assert get_rollup_total(first_rollups) == 1121

    merged_path = feed.folder / "merged.parquet"
    write_rows(merged_path, "sellout_lines", summer_lines + spring_lines)
    with recorded(spark) as metrics:
        second_rollups = feed.open(paths={"sellout_lines": str(merged_path)})
        assert get_rollup_total(second_rollups) == 1121
    assert metrics.rows_read("merged.parquet") == 5
    for table in (SALES_TABLE, CUSTOMERS_TABLE, INVOICES_TABLE):
        assert second_rollups.store.folders(table) == first_rollups.store.folders(table)


def test_redelivered_file_rebuilds_only_changed_months(feed):
    def load_and_get_january_files(*lines):
        rollups = feed.land("all", make_sales_line(day="2026-01-10", amount=1), *lines)
        actual_df = rollups.monthly_sales()
        expected_df = summed_by_month(rollups.inputs.sales)
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
        rollups.keep()
        return rollups.store.read(SALES_TABLE, [date(2026, 1, 1)]).inputFiles()

    def make_line_with_amount_in(column):
        amount_columns = (
            "net_amount",
            "sales_actual",
            "dealer_landing_price",
            "purchase_actual",
        )
        return (
            make_sales_line()
            | dict.fromkeys(amount_columns)
            | {column: make_sales_line()["net_amount"]}
        )

    sale = make_line_with_amount_in("sales_actual")
    purchase = make_line_with_amount_in("dealer_landing_price")
    january_files = load_and_get_january_files(sale, sale)
    assert (
        load_and_get_january_files(
            purchase, purchase, make_sales_line(day="2026-07-01")
        )
        == january_files
    )
    assert (
        load_and_get_january_files(
            sale, sale, make_sales_line(day="2026-07-01"), make_sales_line(day=None)
        )
        == january_files
    )


def test_new_synonyms_trigger_full_rebuild(feed):
    get_rollup_total(feed.land("only", make_sales_line(amount=5, category="Tires")))
    sales_df = feed.open(synonyms={"Tires": "Tyres"}).monthly_sales()
    assert sales_df.select("aftersales_category", "amount").collect() == [("Tyres", 5)]
