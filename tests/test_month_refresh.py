"""Tests for refreshing monthly totals with late-arriving data, reruns and interrupted runs."""

from datetime import date, datetime

import pytest

from channelkpi import Store
from channelkpi.definitions import load_definition
from channelkpi.plans.month_refresh import (
    TOTALS_TABLE,
    incremental_month_refresh,
    monthly_totals,
)
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.rows import START, make_sales_line


def test_incremental_refresh_matches_full_build_and_is_idempotent(
    spark, awkward_dir, out
):
    incremental_month_refresh(spark, awkward_dir, out)
    assert incremental_month_refresh(spark, awkward_dir, out).collect() == []
    assert_matches_sql(
        Store(spark, out).read(TOTALS_TABLE),
        awkward_dir,
        load_definition("monthly_totals"),
    )


def test_retried_refresh_rewrites_only_month_with_late_data(
    spark, tables, out, monkeypatch
):
    may_partition = [date(2026, 5, 1)]
    initial_lines = [
        make_sales_line(day="2026-01-05"),
        make_sales_line(day="2026-05-05"),
    ]
    monthly_totals(spark, tables(sellout_lines=initial_lines), out)
    may_files = Store(spark, out).read(TOTALS_TABLE, may_partition).inputFiles()
    updated_dir = tables(
        sellout_lines=[
            *initial_lines,
            make_sales_line(day="2026-01-05", loaded_at=datetime(2026, 8, 1)),
        ]
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "commit", lambda *_, **__: 1 / 0)
        incremental_month_refresh(spark, updated_dir, out)
    (change,) = incremental_month_refresh(spark, updated_dir, out).collect()

    assert change[1:] == (date(2026, 1, 1), "Filters", "restated", 1, 100, 200, 1, 1)
    assert Store(spark, out).read(TOTALS_TABLE, may_partition).inputFiles() == may_files
    assert_matches_sql(
        Store(spark, out).read(TOTALS_TABLE),
        updated_dir,
        load_definition("monthly_totals"),
    )


def test_detects_new_lines_regardless_of_load_timestamp(spark, tables, out):
    far_future = datetime(2062, 1, 1)
    may_partition = [date(2026, 5, 1)]
    lines = [
        make_sales_line(day="2026-05-05", loaded_at=START),
        make_sales_line("future", loaded_at=far_future),
    ]
    monthly_totals(
        spark,
        tables(sellout_lines=[*lines, make_sales_line("withdrawn", "2026-02-05")]),
        out,
    )
    may_files = Store(spark, out).read(TOTALS_TABLE, may_partition).inputFiles()
    timestamps = {
        "equal": far_future,
        "older": datetime(2020, 1, 1),
        "normal": datetime(2026, 7, 2),
    }
    updated_dir = tables(
        sellout_lines=lines
        + [make_sales_line(code, loaded_at=ts) for code, ts in timestamps.items()]
    )

    changes_df = incremental_month_refresh(spark, updated_dir, out)

    assert collect_by_key(changes_df, "dealer_code", "lines_added") == dict.fromkeys(
        timestamps, 1
    )
    assert_matches_sql(
        Store(spark, out).read(TOTALS_TABLE),
        updated_dir,
        load_definition("monthly_totals"),
    )
    assert Store(spark, out).read(TOTALS_TABLE, may_partition).inputFiles() == may_files
    assert incremental_month_refresh(spark, updated_dir, out).collect() == []


def test_full_build_drops_months_missing_from_source(spark, tables, out):
    monthly_totals(
        spark, tables(sellout_lines=[make_sales_line(day="2026-01-05")]), out
    )
    rebuilt_df = monthly_totals(
        spark, tables(sellout_lines=[make_sales_line(day="2026-02-05")]), out
    )
    assert [row.sales_month for row in rebuilt_df.collect()] == [date(2026, 2, 1)]


def test_min_and_max_sentinel_dates_are_treated_as_regular_months(spark, tables):
    days = ("0001-01-01", "9999-12-31", None)
    input_dir = tables(
        sellout_lines=[
            make_sales_line(day=day, loaded_at=datetime(2026, 7, 2)) for day in days
        ]
    )
    changes_df = incremental_month_refresh(spark, input_dir)
    assert_matches_sql(
        changes_df, input_dir, load_definition("incremental_month_refresh")
    )
