"""Tests that a run does not re-read or recompute intermediate results."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from channelkpi import Inputs, Store
from channelkpi.config import DEFAULT_RUN
from channelkpi.kpis.catalog import KPIS
from channelkpi.profiles.build import PROFILES_TABLE, build_profiles, upsert_profiles
from channelkpi.profiles.entries import compute_entries
from channelkpi.session import write_parquet
from channelkpi.summaries.counts import compute_headline_counts
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.events import recorded
from tests.support.rows import make_sales_line

# Synthetic data: duplicate lines, null and empty codes, and invoices that span customers.
EDGE_CASE_LINES = [
    make_sales_line(),
    make_sales_line(),
    make_sales_line(customer_code="C2", category="Tyres"),
    make_sales_line(customer_code=None, category="Rims"),
    make_sales_line(customer_code="", invoice_number=None),
    make_sales_line(customer_code="C3", category=None, country=None, region=None),
    make_sales_line(day=None, customer_code="C4"),
    make_sales_line(day="2026-05-10", invoice_number="I2"),
    make_sales_line("D2", customer_code=None),
    make_sales_line(None),
    make_sales_line(""),
]

# Together, these KPIs depend on every rollup.
LINE_BASED_KPIS = {
    name: KPIS[name] for name in ("customer_trend", "turnover_activity", "basket_gaps")
}


class SimulatedCrash(BaseException):
    """Aborts a run without being caught as a step failure."""


def simulate_crash(*_):
    raise SimulatedCrash


def test_upsert_computes_new_profiles_once(spark, tables, out):
    inputs = Inputs(spark, tables(sellout_lines=EDGE_CASE_LINES))
    store = Store(spark, out)
    entries = compute_entries(inputs, DEFAULT_RUN, ["customer_trend"])
    upsert_profiles(store, build_profiles(entries, DEFAULT_RUN))
    with recorded(spark) as metrics:
        upsert_profiles(store, build_profiles(entries, DEFAULT_RUN))
    trends_df = entries["customer_trend"]
    assert (
        metrics.rows_read(Path(trends_df.inputFiles()[0]).parent.name)
        == trends_df.count()
        > 0
    )


@pytest.mark.parametrize("stage", [True, False])
def test_upsert_handles_nulls_duplicates_and_empty_input(spark, out, stage):
    def make_profiles(*rows):
        dated_rows = [
            (code, day and date(2026, 7, day), name) for code, day, name in rows
        ]
        schema = "dealer_code string, run_date date, dealer_name string"
        return write_parquet(spark.createDataFrame(dated_rows, schema))

    retained = [("absent", 14, "old"), ("ahead", 16, "old")]
    replaced = [
        (None, 16, "old"),
        ("", 15, "old"),
        ("twice", 14, "old"),
        ("undated", 14, "old"),
    ]
    incoming = [(None, 15, "new"), ("", 15, "new"), ("undated", None, "new")]
    incoming += [("twice", 15, "new")] * 2
    store = Store(spark, out)
    for rows in (retained + replaced, [*incoming, ("ahead", 15, "new")], []):
        upsert_profiles(store, make_profiles(*rows), stage)
    assert_same_rows(
        collect_rows(store.read(PROFILES_TABLE)),
        collect_rows(make_profiles(*retained, *incoming)),
    )


def write_trends(spark, *rows):
    schema = "dealer_code string, customer_count_trend string"
    return write_parquet(spark.createDataFrame(list(rows), schema))


def test_headline_counts_use_one_shuffle_for_all_sections(spark):
    trends_df = write_trends(spark, ("D1", "Stable"))
    sections = dict.fromkeys(
        ("customer_trend", "category_mix", "category_yoy"), trends_df
    )
    plan = (
        compute_headline_counts(sections)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
