"""Hand-calculated KPI tests. Monthly series cover March to June; None means no sales lines."""

import csv
from datetime import date
from pathlib import Path

import pytest

from channelkpi import Inputs, Period, Run, Store
from channelkpi.kpis.baskets import basket_gaps
from channelkpi.kpis.customers import customer_count_yoy, customer_trend
from channelkpi.kpis.decline import mom_decline
from channelkpi.kpis.mix import category_mix
from channelkpi.kpis.targets import purchase_vs_target, qtd_achievement, sales_vs_target
from channelkpi.kpis.tiers import abc_segmentation
from channelkpi.kpis.turnover import turnover_activity
from channelkpi.kpis.weekly import weekly_growth_abc, build_weekly_report
from channelkpi.kpis.year_over_year import category_yoy, revenue_yoy
from tests.support.compare import collect_by_key
from tests.support.rows import make_booking, dealer, make_sales_line


def make_monthly_series(dealer_code, amounts):
    monthly_amounts = enumerate(amounts, 3)
    return [
        make_sales_line(dealer_code, f"2026-0{m}-10", amount)
        for m, amount in monthly_amounts
        if amount is not None
    ]


def test_abc_segmentation_uses_max_ytd_and_assigns_remainder_to_top_tier(
    scattered, tables, out
):
    codes = [f"D{number}" for number in range(1, 8)]
    bookings = [
        make_booking(code, sales_actual_ytd=80 - 10 * int(code[1])) for code in codes
    ]
    bookings += [
        make_booking("D1", month=7, sales_actual_ytd=1),
        make_booking("far", sales_actual_ytd=1000),
    ]
    dealers = [*map(dealer, codes), dealer("far", region="DELTA")]
    result_df = abc_segmentation(
        scattered, tables(dealer_months=bookings, dealer_master=dealers), out
    )
    assert collect_by_key(result_df, "dealer_code", "segment") == dict(
        zip(codes, "AAABBCC", strict=True)
    )
    csv_files = [
        path.read_text().splitlines() for path in sorted(Path(out).glob("*.csv"))
    ]
    assert [
        row["dealer_code"] for file in csv_files for row in csv.DictReader(file)
    ] == codes


def test_mom_decline_requires_two_decreases_not_necessarily_consecutive(spark, tables):
    cases = {
        "apart": ([100, 80, 90, 45], "80.00, 90.00, 45.00", "Filters: 35.00%"),
        "stops": ([100, 50, None, None], "50.00, 0.00, 0.00", "Filters: 75.00%"),
        "returns": (
            [100, 50, -100, -200],
            "50.00, -100.00, -200.00",
            "Filters: 175.00%",
        ),
        "half": ([3, 1, 48, 47], "1.00, 48.00, 47.00", "Filters: 34.38%"),
        "once": ([100, 100, 100, -0.001], "100.00, 100.00, 0.00", "None"),
    }
    lines = [
        row
        for code, case in cases.items()
        for row in make_monthly_series(code, case[0])
    ]
    result_df = mom_decline(
        spark, tables(sellout_lines=lines + make_monthly_series("gone", [100]))
    )
    actual = collect_by_key(
        result_df, "dealer_code", "filters", "categories_with_decline_pct"
    )
    assert actual == {code: case[1:] for code, case in cases.items()}


def test_dealer_in_two_cities_reports_total_sales_in_both(spark, tables):
    input_dir = tables(
        sellout_lines=[
            make_sales_line(amount=10, dealer_city=city) for city in ("York", None)
        ]
    )
    sales_by_city = collect_by_key(
        mom_decline(spark, input_dir), "dealer_city", "filters"
    )
    assert sales_by_city == {"York": "0.00, 0.00, 20.00", None: "0.00, 0.00, 20.00"}


def test_category_yoy_keeps_inactive_dealers_and_flips_sign_on_negative_base(
    spark, tables
):
    yearly_sales = {"up": (150, 100), "new": (150, 0), "returns": (50, -100)}
    lines = [
        make_sales_line(code, "2026-06-30", current)
        for code, (current, _) in yearly_sales.items()
    ]
    lines += [
        make_sales_line(code, "2025-06-01", prior)
        for code, (_, prior) in yearly_sales.items()
    ]
    result_df = category_yoy(
        spark, tables(sellout_lines=[*lines, make_sales_line("idle", "2025-01-01")])
    )
    yoy_by_dealer = collect_by_key(result_df, "dealer_code", "filters_yoy_pct")
    assert yoy_by_dealer == {"up": 50, "new": None, "returns": -150, "idle": None}


@pytest.mark.parametrize("region_of_first", ["UK IR", "DELTA"])
def test_revenue_health_is_computed_before_region_filter(
    spark, tables, region_of_first
):
    yearly_sales = {"D1": (100, 0), "D2": (50, 100), "D3": (120, 100)}
    bookings = [
        make_booking(code, year, sales_actual_mtd=sales)
        for code, amounts in yearly_sales.items()
        for year, sales in zip((2026, 2025), amounts, strict=True)
    ]
    dealers = [dealer("D1", region=region_of_first), dealer("D2"), dealer("D3")]
    result_df = revenue_yoy(
        spark, tables(dealer_months=bookings, dealer_master=dealers)
    )
    expected = {"D2": ("Decline", "Needs Monitoring"), "D3": ("Growth", "Stable")}
    if region_of_first == "UK IR":
        expected["D1"] = ("Growth", "Critical")
    assert (
        collect_by_key(
            result_df, "dealer_code", "sales_performance_tag", "dealer_health_tag"
        )
        == expected
    )


def test_customer_counts(spark, tables):
    monthly_counts = enumerate([10, 8, 8, 4], 3)
    lines = [
        make_sales_line(day=f"2026-0{m}-01", customer_code=f"C{n}")
        for m, count in monthly_counts
        for n in range(count)
    ]
    input_dir = tables(
        sellout_lines=[*lines, *lines, make_sales_line(customer_code=None)]
    )
    assert customer_trend(spark, input_dir).first()[1:3] == (
        "8, 8, 4",
        "Declining: 35.00%",
    )
    assert customer_count_yoy(spark, input_dir).first()[-4:] == (4, 0, None, "Critical")


def make_activity_lines(dealer_code, months, sales=100, purchases=100, num_invoices=10):
    """Build sales lines that sum to the given totals in each of the given months of 2026."""
    return [
        make_sales_line(
            dealer_code,
            f"2026-0{month}-05",
            amount=sales if number == 0 else 0,
            purchase=purchases if number == 0 else 0,
            invoice_number=str(number),
        )
        for month in months
        for number in range(num_invoices)
    ]


def test_turnover_classification_at_threshold_boundaries(spark, tables):
    lines = [make_sales_line("anchor", "2026-07-01", region="DELTA")]
    lines += make_activity_lines("flagged", range(1, 6)) + make_activity_lines(
        "flagged", [6], 120, 60, 11
    )
    lines += make_activity_lines("edge", [1, 2, 4, 5]) + make_activity_lines(
        "edge", [6], 108.75, 85, 9
    )
    lines += make_activity_lines("young", range(3, 7))
    lines += make_activity_lines("unpriced", range(1, 7), purchases=0)
    result_df = turnover_activity(spark, tables(sellout_lines=lines))
    columns = ["turnover_score", "dealer_segment", "purchase_risk_level", "priority"]
    assert collect_by_key(result_df, "dealer_code", *columns) == {
        "flagged": (18, "High Turnover, Low Activity", "Critical", 1),
        "edge": (5, "Low Turnover, High Activity", "Normal", 4),
        "young": (0, "Data <= 3 Months Available", "Cannot Comment", 5),
        "unpriced": (
            0,
            "Cannot Comment - Historical Average Is Zero",
            "Cannot Comment",
            4,
        ),
    }
    edge_row = result_df.filter("dealer_code = 'edge'").first()
    assert edge_row.historical_sales_values == "100.0, 100.0, 0.0, 100.0, 100.0"
    assert edge_row.dealer_avg_monthly_sales_revenue == 100
    assert edge_row.invoice_momentum_tag == "Stable Invoice Momentum"


def test_targets_keep_missing_months_null(spark, tables):
    bookings = [
        make_booking(month=4, sales_actual_mtd=90, sales_target_mtd=100),
        make_booking(month=4, sales_actual_mtd=10, sales_target_mtd=120),
        make_booking(month=5, sales_actual_mtd=90, sales_target_mtd=0),
    ]
    input_dir = tables(dealer_months=bookings, dealer_master=[dealer()])
    (row,) = sales_vs_target(spark, input_dir).collect()
    assert row.country is None
    assert row[7:] == (90, 120, -30, 75, 90, 0, 90, None, None, None, None, None)
    assert purchase_vs_target(spark, input_dir).collect() == []


@pytest.mark.parametrize(
    ("run_date", "actual"),
    [(date(2026, 1, 5), 33), (date(2026, 2, 5), 1), (date(2026, 3, 5), 3)],
)
def test_qtd_uses_quarter_of_last_complete_month(spark, tables, run_date, actual):
    year_months = [
        (2025, 9),
        (2025, 10),
        (2025, 11),
        (2025, 12),
        (2026, 1),
        (2026, 2),
        (2026, 3),
    ]
    bookings = [
        make_booking("D1", year, month, sales_actual_mtd=month)
        for year, month in year_months
    ]
    input_dir = tables(dealer_months=bookings, dealer_master=[dealer(region=None)])
    assert qtd_achievement(spark, input_dir, Run(run_date)).first().qtd_actual == actual


def test_basket_gap_is_country_confidence_minus_dealer_confidence(spark, tables, out):
    def make_invoices(code, category, count):
        return [
            make_sales_line(code, "2020-01-31", 1, category, invoice_number=str(n))
            for n in range(count)
        ]

    lines = make_invoices("D1", "Rims", 10) * 2 + make_invoices("D1", "Tyres", 2)
    lines += make_invoices("D2", "Rims", 10) + make_invoices("D2", "Tyres", 8)
    basket_gaps(
        spark,
        tables(sellout_lines=lines),
        out,
        period=Period.of_month(date(2020, 1, 1)),
    )
    (gap,) = Store(spark, out).read("basket_gaps").collect()
    assert gap.dealer_code == "D1"
    assert gap[6:15] == ("Rims", "Tyres", 50, 20, 30, 20, 10, 10, 2)


def test_category_mix_compares_to_country_aggregate_and_writes_wide_table(
    spark, tables, out
):
    sales = [
        ("D1", 80, "Rims"),
        ("D1", 20, "Tyres"),
        ("D2", 120, "Rims"),
        ("D2", 180, "Tyres"),
    ]
    lines = [
        make_sales_line(code, amount=amount, category=category)
        for code, amount, category in sales
    ]
    category_mix(spark, tables(sellout_lines=lines), out)
    wide_df = Store(spark, out).read("category_mix_wide")
    assert collect_by_key(wide_df, "dealer_code", "rims", "tyres", "lamps") == {
        "D1": ((80, 50, -30), (20, 50, 30), (0, 0, 0)),
        "D2": ((40, 50, 10), (60, 50, -10), (0, 0, 0)),
    }


def test_fixed_tier_thresholds_are_exclusive(spark, tables):
    totals = {"D1": 260000.01, "D2": 260000.004, "D3": 60000, "D4": None}
    input_dir = tables(
        sellout_lines=[
            make_sales_line(code, amount=total) for code, total in totals.items()
        ]
    )
    tiers = collect_by_key(
        weekly_growth_abc(spark, input_dir), "dealer_code", "dealer_abc_seg"
    )
    assert tiers == {"D1": "A", "D2": "B", "D3": "C", "D4": "C"}


def test_weekly_report_filters_weeks_by_iso_year(spark, tables):
    sales_by_day = {"2025-12-30": 10, "2026-01-06": 15, "2025-01-07": 1000}
    input_dir = tables(
        sellout_lines=[
            make_sales_line(day=day, amount=amount)
            for day, amount in sales_by_day.items()
        ]
    )
    report_df = build_weekly_report(
        Inputs(spark, input_dir)["sellout_lines"], weeks=(1, 2), year=2026
    )
    assert report_df.first()[1:5] == (10, 15, 50, 1025)


def test_category_limit_applies_only_to_basket_jobs(spark, tables):
    categories = [
        {"aftersales_category": f"C{n}", "category_order": n, "category_alias": f"c{n}"}
        for n in range(100)
    ]
    lines = [
        make_sales_line(day=f"2026-0{m}-10", amount=70 - 10 * m, category="C99")
        for m in (4, 5, 6)
    ]
    input_dir = tables(category_list=categories, sellout_lines=lines)
    assert mom_decline(spark, input_dir).first()[-2:] == (
        "30.00, 20.00, 10.00",
        "C99: 41.67%",
    )
    shares = collect_by_key(
        category_mix(spark, input_dir), "category_alias", "dealer_mix_pct"
    )
    assert shares == {f"c{n}": 100 * (n == 99) for n in range(100)}
    with pytest.raises(ValueError, match="1 to 63"):
        basket_gaps(spark, input_dir)
