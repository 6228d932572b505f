"""Turnover KPI: dealers with rising sales and falling purchases relative to their own baseline.

The reporting month is derived from the data rather than the run date. It is the month before the
latest invoice month, so a stale feed is still evaluated on a complete month.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run, shift_month_start
from channelkpi.functions.columns import first_match
from channelkpi.functions.numbers import (
    as_percent,
    format_fixed_point,
    money_sum,
    safe_divide,
    round_ratio_sum,
)
from channelkpi.operators.ranking import first_per_group
from channelkpi.sources.csv_results import publish_csv
from channelkpi.sources.inputs import Inputs, aggregate_dealer_geographies
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS

HISTORY_MONTHS = 5
MIN_HISTORY_MONTHS = 4
FLAGGED_SEGMENT = "High Turnover, Low Activity"
LATEST_GEOGRAPHY_ORDER = ("-last_date", *[f"-{name}" for name in GEOGRAPHY_COLUMNS])
CSV_ORDER = (
    "priority",
    "-turnover_score",
    "-sales_growth_pct",
    "country",
    "dealer_code",
)

# Output column suffixes for each measure: (monthly history, value).
_MEASURES = {
    "purchase": ("purchase_values", "purchase_value"),
    "sales": ("sales_values", "sales_revenue"),
    "invoice": ("invoice_counts", "sales_invoice_count"),
}

# Growth rates and the score are unrounded fractions here: 0.05 means 5%.
_SCORE_EXPR = "0.8 * sales_growth + 0.2 * invoice_growth"
_IS_HIGH_TURNOVER = "score > 0.05"
_IS_LOW_ACTIVITY = "purchase_growth < -0.15"
_HAS_SHORT_HISTORY = f"historical_months_available < {MIN_HISTORY_MONTHS}"


@dataclass(frozen=True)
class _TagSpec:
    """Rules for one tag column, where the first match in ``rules`` sets the label.

    The rules apply only if there is enough history and every column in ``needs`` is non-null.
    """

    needs: Sequence[str]
    rules: Sequence[tuple[str, str]]
    otherwise: str
    when_short: str = "Data <= 3 Months Available"
    when_unknown: str = "Cannot Comment"

    def column(self) -> Column:
        has_null_input = " OR ".join(f"{name} IS NULL" for name in self.needs)
        guards = [
            (_HAS_SHORT_HISTORY, self.when_short),
            (has_null_input, self.when_unknown),
        ]
        return first_match([*guards, *self.rules], self.otherwise)


# Thresholds and labels for the six tag columns.
TAGS = {
    "turnover_tag": _TagSpec(
        ["score"], [(_IS_HIGH_TURNOVER, "High Turnover")], "Low Turnover"
    ),
    "activity_tag": _TagSpec(
        ["purchase_growth"],
        [
            (_IS_LOW_ACTIVITY, "Low Activity"),
            ("purchase_growth > 0.15", "High Activity"),
        ],
        "Stable Activity",
    ),
    "invoice_momentum_tag": _TagSpec(
        ["invoice_growth"],
        [
            ("invoice_growth > 0.1", "High Invoice Momentum"),
            ("invoice_growth < -0.1", "Low Invoice Momentum"),
        ],
        "Stable Invoice Momentum",
    ),
    "dealer_segment": _TagSpec(
        ["score", "purchase_growth"],
        [
            ("priority = 1", FLAGGED_SEGMENT),
            ("priority = 2", "High Turnover, High Activity"),
            ("priority = 3", "Low Turnover, Low Activity"),
        ],
        "Low Turnover, High Activity",
        when_unknown="Cannot Comment - Historical Average Is Zero",
    ),
    "ai_opportunity_tag": _TagSpec(
        ["score", "purchase_growth"],
        [
            ("priority = 1", "Replenishment Opportunity"),
            ("priority = 2", "Growth Opportunity"),
            ("priority = 3", "Dealer At Risk"),
        ],
        "Sell-Out Improvement Opportunity",
    ),
    "purchase_risk_level": _TagSpec(
        ["purchase_growth"],
        [
            ("purchase_growth <= -0.4", "Critical"),
            ("purchase_growth <= -0.25", "High"),
            (_IS_LOW_ACTIVITY, "Medium"),
        ],
        "Normal",
        when_short="Cannot Comment",
    ),
}

# Sales call priority: the first matching rule applies, and the default is 4.
_PRIORITY_RULES = [
    (_HAS_SHORT_HISTORY, 5),
    (f"{_IS_HIGH_TURNOVER} AND {_IS_LOW_ACTIVITY}", 1),
    (_IS_HIGH_TURNOVER, 2),
    (_IS_LOW_ACTIVITY, 3),
]


def reporting_month(sales: DataFrame, run: Run) -> date:
    """Return the month before the latest invoice month, scanning only ``invoice_date``."""
    latest_date = sales.agg(F.max("invoice_date")).first()[0]
    return shift_month_start(latest_date or run.run_date, -1)


def get_measurement_period(month: date) -> Period:
    """Return the period covering the reporting month and its baseline months."""
    return Period(
        shift_month_start(month, -HISTORY_MONTHS), shift_month_start(month, 1)
    )


def aggregate_monthly_activity(
    sales: DataFrame, month: date, invoice_count: Column
) -> DataFrame:
    """Aggregate purchases, sales and invoices per country, dealer and month.

    ``invoice_count`` is the aggregate expression used to count invoices.
    """
    return (
        sales.filter(get_measurement_period(month).holds())
        .groupBy("country", "dealer_code", "sales_month")
        .agg(
            money_sum("purchase").alias("purchase"),
            money_sum("amount").alias("sales"),
            invoice_count.alias("invoice"),
        )
    )


def compute_turnover_metrics(sales: DataFrame, run: Run) -> DataFrame:
    """Aggregate six months of invoice lines and apply `compare_with_baselines`."""
    month = reporting_month(sales, run)
    activity = aggregate_monthly_activity(
        sales, month, F.count_distinct("invoice_number")
    )
    return compare_with_baselines(activity, sales, month, run)


def compare_with_baselines(
    activity: DataFrame, sales: DataFrame, month: date, run: Run
) -> DataFrame:
    """Return unrounded measures, baselines, growth rates and ``score`` per country and dealer.

    The geography comes from the dealer's latest row in ``sales``. That row is never earlier than
    ``month``, because only dealers with sales in that month are returned.
    """
    keys = ["country", "dealer_code"]
    geographies = aggregate_dealer_geographies(
        sales.filter(F.col("invoice_date") >= month)
    )
    latest_geos = first_per_group(geographies, keys, LATEST_GEOGRAPHY_ORDER).filter(
        run.in_regions()
    )
    derived_cols = {"current_reporting_month": F.lit(month)}
    for measure in _MEASURES:
        history_col = f"{measure}_history"
        delta_expr = f"{measure}_0 * historical_months_available - {history_col}"
        derived_cols[f"{measure}_baseline"] = safe_divide(
            history_col, "historical_months_available"
        )
        derived_cols[f"{measure}_growth"] = F.when(
            F.col(history_col) > 0, safe_divide(delta_expr, history_col)
        )
    return (
        _pivot_monthly_measures(activity, month)
        .filter("sales_0 IS NOT NULL")
        .join(latest_geos.select("dealer_code", *GEOGRAPHY_COLUMNS), keys)
        .withColumns(derived_cols)
        .withColumn("score", round_ratio_sum(_SCORE_EXPR))
    )


def _pivot_monthly_measures(activity: DataFrame, month: date) -> DataFrame:
    """Pivot each measure to a column per monthly lag (0 is ``month``), plus a history total."""
    aggregations = [
        F.expr("CAST(count_if(age > 0) AS int) AS historical_months_available")
    ]
    for measure in _MEASURES:
        aggregations.append(
            money_sum(f"IF(age > 0, {measure}, 0)").alias(f"{measure}_history")
        )
        aggregations += [
            F.expr(f"max(IF(age = {lag}, {measure}, NULL)) AS {measure}_{lag}")
            for lag in range(HISTORY_MONTHS + 1)
        ]
    return (
        activity.withColumn(
            "age", F.months_between(F.lit(month), "sales_month").cast("int")
        )
        .groupBy("country", "dealer_code")
        .agg(*aggregations)
    )


def tag_turnover(metrics: DataFrame) -> DataFrame:
    """Add the call ``priority`` and the six tag columns to `compute_turnover_metrics` output."""
    return metrics.withColumn("priority", first_match(_PRIORITY_RULES, 4)).withColumns(
        {name: tag.column() for name, tag in TAGS.items()}
    )


def format_turnover(metrics: DataFrame, *extra_cols: str) -> DataFrame:
    """Round and rename `compute_turnover_metrics` columns for output, and append ``extra_cols``."""
    lags = range(HISTORY_MONTHS, 0, -1)

    def format_month(lag: int) -> Column:
        return F.expr(
            f"date_format(add_months(current_reporting_month, -{lag}), 'MMM-yyyy')"
        )

    metric_cols = []
    for measure, (history_suffix, value_suffix) in _MEASURES.items():
        monthly_values = [
            format_fixed_point(f"coalesce({measure}_{lag}, 0)", 1) for lag in lags
        ]
        metric_cols += [
            F.concat_ws(", ", *monthly_values).alias(f"historical_{history_suffix}"),
            F.expr(
                f"double(round({measure}_baseline, 1)) AS dealer_avg_monthly_{value_suffix}"
            ),
            F.expr(f"double(round({measure}_0, 1)) AS current_month_{value_suffix}"),
            as_percent(f"{measure}_growth", 1).alias(f"{measure}_growth_pct"),
        ]
    return metrics.select(
        "country",
        "dealer_code",
        *GEOGRAPHY_COLUMNS[1:],
        "current_reporting_month",
        format_month(0).alias("current_month_name"),
        F.concat_ws(", ", *map(format_month, lags)).alias("historical_month_sequence"),
        *metric_cols,
        as_percent("score", 1).alias("turnover_score"),
        "historical_months_available",
        *extra_cols,
    )


def build_turnover_kpi(metrics: DataFrame) -> DataFrame:
    """Tag and format `compute_turnover_metrics` output to produce the final KPI."""
    return format_turnover(tag_turnover(metrics), *TAGS, "priority")


def turnover_baselines(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare each dealer's latest purchases, sales and invoices with its five-month baseline."""
    return format_turnover(
        compute_turnover_metrics(Inputs(spark, input_dir).sales, run)
    )


def turnover_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Tag each dealer's turnover, purchase activity and risk, and write the result as CSV."""
    metrics = compute_turnover_metrics(Inputs(spark, input_dir).sales, run)
    return publish_csv(build_turnover_kpi(metrics), output_dir, CSV_ORDER)
