"""Distinct customer counts per dealer: month-over-month trend and year-over-year growth."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.functions.columns import any_of
from channelkpi.functions.numbers import percent_change
from channelkpi.kpis.health import MISSING_GROWTH_SENTINEL, with_health_rating
from channelkpi.kpis.year_over_year import LAST_YEAR, THIS_YEAR
from channelkpi.operators.declines import NUM_STEPS, format_mean_drop, with_decline
from channelkpi.operators.joins import join_null_safe
from channelkpi.sources.csv_results import publish_csv
from channelkpi.sources.inputs import Inputs, aggregate_dealer_geographies
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS

TREND_CSV_ORDER = ("dealer_code", *GEOGRAPHY_COLUMNS)
YOY_CSV_ORDER = ("country", "growth_degrowth_pct", "dealer_code")

# Column names keyed by month offset (months before the run).
TREND_MONTHS = {
    offset: f"m{offset}_customers" for offset in range(NUM_STEPS + 1, 0, -1)
}
YOY_MONTHS = {
    THIS_YEAR: "current_month_customer_count",
    LAST_YEAR: "last_year_same_month_customer_count",
}


def monthly_customers(
    sales: DataFrame, run: Run, month_offsets: Iterable[int]
) -> DataFrame:
    """Return rows whose ``customers`` sum to the distinct count per dealer and ``sales_month``.

    Only the months at ``month_offsets`` before the run are read. The shuffle key includes the
    customer, which avoids skew by spreading large dealers across all tasks.
    """
    return (
        sales.filter(any_of(run.in_month(offset) for offset in month_offsets))
        .select("dealer_code", "sales_month", "customer_code")
        .distinct()
        .selectExpr(
            "dealer_code", "sales_month", "int(customer_code IS NOT NULL) AS customers"
        )
    )


def _pivot_monthly_counts(
    customers: DataFrame, run: Run, month_columns: Mapping[int, str]
) -> DataFrame:
    """Pivot customer counts to one column per month, for dealers with sales in any of the months."""
    month_filters = {
        name: F.col("sales_month") == run.month(offset)
        for offset, name in month_columns.items()
    }
    count_exprs = [
        F.sum(F.when(condition, F.col("customers")).otherwise(0)).alias(name)
        for name, condition in month_filters.items()
    ]
    return (
        customers.filter(any_of(month_filters.values()))
        .groupBy("dealer_code")
        .agg(*count_exprs)
    )


def judge_customer_trend(
    customers: DataFrame, geographies: DataFrame, run: Run
) -> DataFrame:
    """Classify each recently active dealer's `monthly_customers` trend as declining or stable."""
    count_columns = list(TREND_MONTHS.values())
    return (
        with_decline(_pivot_monthly_counts(customers, run, TREND_MONTHS), count_columns)
        .join(geographies.filter(run.in_regions()), "dealer_code")
        .select(
            "dealer_code",
            F.concat_ws(", ", *count_columns[-NUM_STEPS:]).alias(
                "customer_count_last_3_months"
            ),
            F.coalesce(format_mean_drop(F.lit("Declining")), F.lit("Stable")).alias(
                "customer_count_trend"
            ),
            *GEOGRAPHY_COLUMNS,
        )
    )


def compare_customer_counts(
    customers: DataFrame, geographies: DataFrame, run: Run
) -> DataFrame:
    """Compute year-over-year growth in `monthly_customers` and rate it within each country.

    Each of a dealer's geographies is ranked as a separate row. Sales lines with a null dealer
    are ranked as a single row with a null geography.
    """
    current_col, prior_year_col = YOY_MONTHS.values()
    dealer_geographies = geographies.selectExpr(
        "dealer_code",
        *[
            f"IF(dealer_code IS NULL, NULL, {name}) AS {name}"
            for name in GEOGRAPHY_COLUMNS
        ],
    ).distinct()
    counts = _pivot_monthly_counts(customers, run, YOY_MONTHS)
    growth_df = (
        join_null_safe(dealer_geographies, counts, ["dealer_code"], "left")
        .fillna(0, [current_col, prior_year_col])
        .withColumn(
            "growth_degrowth_pct", percent_change(current_col, prior_year_col, 2)
        )
    )
    rated_df = with_health_rating(
        growth_df,
        "growth_degrowth_pct",
        MISSING_GROWTH_SENTINEL,
        ties=["dealer_code", *GEOGRAPHY_COLUMNS[1:]],
        tag="customer_growth_health_tag",
    )
    return rated_df.filter(run.in_regions()).drop("health_tile")


def customer_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Flag dealers with a sustained decline in customer count and write the result as CSV."""
    sales = Inputs(spark, input_dir).sales
    customers = monthly_customers(sales, run, TREND_MONTHS)
    result = judge_customer_trend(customers, aggregate_dealer_geographies(sales), run)
    return publish_csv(result, output_dir, TREND_CSV_ORDER)


def customer_count_yoy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compare each dealer's customer count year over year and write the result as CSV."""
    sales = Inputs(spark, input_dir).sales
    customers = monthly_customers(sales, run, YOY_MONTHS)
    result = compare_customer_counts(
        customers, aggregate_dealer_geographies(sales), run
    )
    return publish_csv(result, output_dir, YOY_CSV_ORDER)
