"""Registry of the eleven KPIs in a scheduled run, each bound to its inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from channelkpi.config import Run
from channelkpi.kpis import (
    baskets,
    customers,
    decline,
    mix,
    targets,
    tiers,
    turnover,
    year_over_year,
)
from channelkpi.kpis.rollups import Rollups
from channelkpi.sources.layouts import BucketSpec
from channelkpi.sources.store import Store


@dataclass(frozen=True)
class Kpi:
    """A KPI's compute function and the sort order of its CSV output.

    A result with hundreds of rows per dealer is left unsorted and keeps its ``buckets`` instead.
    """

    compute: Callable[[Rollups, Run], DataFrame]
    csv_order: Sequence[str] = ()
    buckets: Callable[[Rollups], BucketSpec] | None = None


def _compute_from_feed(
    compute: Callable[..., DataFrame], rollups: Rollups, run: Run
) -> DataFrame:
    return compute(rollups.inputs["dealer_months"], rollups.register(), run)


def _compute_from_sales(
    compute: Callable[..., DataFrame], rollups: Rollups, run: Run
) -> DataFrame:
    return compute(rollups.monthly_sales(), rollups.inputs.categories, run)


def _compute_category_yoy(rollups: Rollups, run: Run) -> DataFrame:
    sales = rollups.monthly_sales()
    geographies = rollups.geographies()
    return year_over_year.compare_categories(
        sales, geographies, rollups.inputs.categories, run
    )


def _compute_from_customers(
    judge: Callable[..., DataFrame], rollups: Rollups, run: Run
) -> DataFrame:
    return judge(rollups.monthly_customers(run), rollups.geographies(), run)


def _compute_turnover_activity(rollups: Rollups, run: Run) -> DataFrame:
    return turnover.build_turnover_kpi(rollups.measured_turnover(run))


def _compute_from_targets(
    compare: Callable[..., DataFrame], rollups: Rollups, run: Run
) -> DataFrame:
    dealer_months = rollups.inputs["dealer_months"]
    dealer_master = rollups.inputs["dealer_master"]
    return compare(dealer_months, dealer_master, rollups.geographies(), run)


def _get_gap_buckets(rollups: Rollups) -> BucketSpec:
    max_gap_rows = rollups.geographies().count() * len(rollups.inputs.categories) ** 2
    return BucketSpec.for_rows(rollups.inputs.spark, "dealer_code", max_gap_rows)


def _compute_basket_gaps(rollups: Rollups, run: Run) -> DataFrame:
    categories = rollups.inputs.categories
    period = run.last_months(baskets.LOOKBACK_MONTHS)
    pairs = rollups.basket_pairs(run)
    monthly_sales = rollups.monthly_sales()
    dealers = rollups.register()
    details = baskets.get_dealer_details(
        monthly_sales, dealers, categories, run, period
    )
    return baskets.find_basket_gaps(
        pairs, categories, period, details, _get_gap_buckets(rollups)
    )


KPIS = {
    "abc_segmentation": Kpi(
        partial(_compute_from_feed, tiers.segment_dealers), tiers.CSV_ORDER
    ),
    "mom_decline": Kpi(
        partial(_compute_from_sales, decline.decline_matrix), decline.CSV_ORDER
    ),
    "category_yoy": Kpi(_compute_category_yoy),
    "revenue_yoy": Kpi(
        partial(_compute_from_feed, year_over_year.compare_revenue),
        year_over_year.REVENUE_CSV_ORDER,
    ),
    "customer_trend": Kpi(
        partial(_compute_from_customers, customers.judge_customer_trend),
        customers.TREND_CSV_ORDER,
    ),
    "customer_count_yoy": Kpi(
        partial(_compute_from_customers, customers.compare_customer_counts),
        customers.YOY_CSV_ORDER,
    ),
    "turnover_activity": Kpi(_compute_turnover_activity, turnover.CSV_ORDER),
    "sales_vs_target": Kpi(partial(_compute_from_targets, targets.sales_achievement)),
    "purchase_vs_target": Kpi(
        partial(_compute_from_targets, targets.purchase_achievement)
    ),
    "basket_gaps": Kpi(_compute_basket_gaps, buckets=_get_gap_buckets),
    "category_mix": Kpi(partial(_compute_from_sales, mix.compare_mix)),
}

# Not a separate report section, but computed with the KPIs because the report opens with it.
QTD_KPI = Kpi(partial(_compute_from_feed, targets.quarter_achievement))


def get_precomputed_kpis(tables_dir: str) -> dict[str, Kpi]:
    """Return basket and mix KPIs that read their standalone jobs' output, whatever period it covers."""

    def read_basket_gaps(rollups: Rollups, run: Run) -> DataFrame:
        return Store(rollups.inputs.spark, tables_dir).read(baskets.TABLE)

    def get_bucket_spec(rollups: Rollups) -> BucketSpec:
        store = Store(rollups.inputs.spark, tables_dir)
        if num_buckets := store.layout(baskets.TABLE).buckets:
            return BucketSpec("dealer_code", num_buckets)
        return BucketSpec.for_rows(
            store.spark, "dealer_code", store.read(baskets.TABLE).count()
        )

    def read_mix(rollups: Rollups, run: Run) -> DataFrame:
        wide_mix = Store(rollups.inputs.spark, tables_dir).read(mix.WIDE_TABLE)
        return mix.unpivot_mix(wide_mix, rollups.inputs.categories)

    return {
        "basket_gaps": Kpi(read_basket_gaps, buckets=get_bucket_spec),
        "category_mix": Kpi(read_mix),
    }
