"""Headline counts for each KPI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.kpis.decline import NO_DECLINE
from channelkpi.kpis.tiers import SEGMENTS
from channelkpi.kpis.turnover import FLAGGED_SEGMENT
from channelkpi.operators.joins import union_all

# SQL expressions for one entry's contribution to each count of its KPI. A boolean expression
# contributes 1 when true. total_dealers counts all entries unless it is overridden here.
_COUNT_EXPRESSIONS = {
    "abc_segmentation": {f"segment_{s.lower()}": f"segment = '{s}'" for s in SEGMENTS},
    "mom_decline": {
        "dealers_with_declines": f"categories_with_decline_pct != '{NO_DECLINE}'",
        "dealers_no_decline": f"categories_with_decline_pct = '{NO_DECLINE}'",
    },
    "customer_trend": {
        "declining_count": "startswith(customer_count_trend, 'Declining')",
        "stable_count": "customer_count_trend = 'Stable'",
    },
    "customer_count_yoy": {
        "critical_count": "customer_growth_health_tag = 'Critical'",
        "monitoring_count": "customer_growth_health_tag = 'Needs Monitoring'",
        "stable_count": "customer_growth_health_tag = 'Stable'",
    },
    "turnover_activity": {"flagged_count": f"dealer_segment = '{FLAGGED_SEGMENT}'"},
    "basket_gaps": {
        "total_dealers": "dealer_code != ''",
        "total_opportunities": "IF(dealer_code != '', size(opportunities), 0)",
    },
    "category_mix": {"total_dealers": "dealer_code != ''"},
}


def compute_section_counts(kpi: str, entries_df: DataFrame) -> DataFrame:
    """Return each entry's contribution to its KPI's counts, in columns named ``<kpi>:<metric>``."""
    count_exprs = {"total_dealers": "1", **_COUNT_EXPRESSIONS.get(kpi, {})}
    return entries_df.selectExpr(
        *[
            f"coalesce(bigint({expr}), 0) AS `{kpi}:{metric}`"
            for metric, expr in count_exprs.items()
        ]
    )


def compute_headline_counts(entries_by_kpi: Mapping[str, DataFrame]) -> DataFrame:
    """Return the KPI counts as (section, metric, value) rows, omitting KPIs with no entries.

    The `compute_section_counts` results of all KPIs are summed in one aggregation, so they share a
    single shuffle.
    """
    counts_df = union_all(
        compute_section_counts(kpi, df) for kpi, df in entries_by_kpi.items()
    )
    return (
        counts_df.agg(*[F.sum(name).alias(name) for name in counts_df.columns])
        .unpivot([], counts_df.columns, "name", "metric_value")
        .filter("metric_value IS NOT NULL")
        .selectExpr(
            "split_part(name, ':', 1) AS section",
            "split_part(name, ':', 2) AS metric",
            "metric_value",
        )
    )
