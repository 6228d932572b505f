"""Year-over-year sales comparison for the last full month, in total and per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.functions.columns import first_match
from channelkpi.functions.numbers import money_sum, percent_change, round_to_euros
from channelkpi.kpis.health import MISSING_GROWTH_SENTINEL, with_health_rating
from channelkpi.operators.joins import union_all
from channelkpi.operators.reshape import collect_map, spread
from channelkpi.sources.categories import UNKNOWN_CATEGORY, Categories
from channelkpi.sources.csv_results import publish_csv
from channelkpi.sources.inputs import Inputs, aggregate_dealer_geographies
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS

# Offsets of the two compared months, in months before the run date.
THIS_YEAR, LAST_YEAR = 1, 13

REVENUE_CSV_ORDER = ("country", "-sales_growth_decline_pct", "dealer_code")


def compare_revenue(
    dealer_months: DataFrame, dealers: DataFrame, run: Run
) -> DataFrame:
    """Compare the finance feed's sales year over year, and rate each dealer's growth."""
    sales = F.col("sales_actual_mtd")
    yoy_sales = (
        dealer_months.groupBy("dealer_code")
        .agg(
            money_sum(F.when(run.in_feed_month(THIS_YEAR), sales)).alias("cy"),
            money_sum(F.when(run.in_feed_month(LAST_YEAR), sales)).alias("ly"),
        )
        .join(dealers, "dealer_code", "left")
        .withColumn("sales_growth_decline_pct", percent_change("cy", "ly", 1))
    )
    rated = with_health_rating(
        yoy_sales,
        "sales_growth_decline_pct",
        MISSING_GROWTH_SENTINEL,
        ["dealer_code"],
        "dealer_health_tag",
    )
    performance_tag = first_match(
        [("cy > ly", "Growth"), ("cy < ly", "Decline")], "Flat"
    )
    return rated.filter(run.in_regions()).select(
        "dealer_code",
        "dealer_name",
        "country",
        "region",
        "dealer_city",
        round_to_euros("cy").alias("current_year_sales_eur"),
        round_to_euros("ly").alias("last_year_sales_eur"),
        round_to_euros("cy - ly").alias("sales_gap_eur"),
        "sales_growth_decline_pct",
        performance_tag.alias("sales_performance_tag"),
        F.lit(run.month(THIS_YEAR).month).alias("comparison_month"),
        "dealer_health_tag",
    )


def compute_category_yoy(
    sales: DataFrame, categories: Categories, run: Run
) -> DataFrame:
    """Return ``cy``, ``ly`` and ``yoy_pct`` per dealer, geography and category sold in either month.

    In this KPI the unknown category tracks missing labels: it includes lines with a blank category
    and excludes those that a dealer explicitly labelled ``Unknown``.
    """
    amount = F.col("amount")
    is_this_year = run.in_month(THIS_YEAR)
    is_last_year = run.in_month(LAST_YEAR)
    return (
        sales.filter(
            (is_this_year | is_last_year) & run.in_regions() & categories.lists()
        )
        .filter(f"blank_category OR aftersales_category != '{UNKNOWN_CATEGORY}'")
        .groupBy("dealer_code", *GEOGRAPHY_COLUMNS, "aftersales_category")
        .agg(
            money_sum(F.when(is_this_year, amount)).alias("cy"),
            money_sum(F.when(is_last_year, amount)).alias("ly"),
        )
        .withColumn("yoy_pct", percent_change("cy", "ly", 2))
    )


def compare_categories(
    sales: DataFrame, geographies: DataFrame, categories: Categories, run: Run
) -> DataFrame:
    """Pivot `compute_category_yoy` output to ``<alias>``, ``<alias>_ly`` and ``<alias>_yoy_pct``.

    Every dealer and geography ever seen in the run's regions gets a row, with zeros if inactive.
    """
    keys = ["dealer_code", *GEOGRAPHY_COLUMNS]
    dealer_geos = geographies.filter(run.in_regions()).select(*keys)
    default_metrics = F.expr(
        "named_struct('cy', 0, 'ly', 0, 'yoy_pct', CAST(NULL AS double))"
    )
    return (
        union_all([compute_category_yoy(sales, categories, run), dealer_geos])
        .groupBy(*keys)
        .agg(
            collect_map("aftersales_category", "struct(cy, ly, yoy_pct)").alias(
                "_cells"
            )
        )
        .withColumn("_cells", categories.in_order("_cells", default_metrics))
        .transform(spread, "_cells", categories.aliases, "cy")
        .transform(spread, "_cells", [f"{a}_ly" for a in categories.aliases], "ly")
        .transform(
            spread, "_cells", [f"{a}_yoy_pct" for a in categories.aliases], "yoy_pct"
        )
        .drop("_cells")
    )


def revenue_yoy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compare each dealer's monthly revenue year over year, and write the result as CSV."""
    inputs = Inputs(spark, input_dir)
    result = compare_revenue(inputs["dealer_months"], inputs.dealers, run)
    return publish_csv(result, output_dir, REVENUE_CSV_ORDER)


def category_yoy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compare each dealer's sales per category year over year, and write the result as CSV."""
    inputs = Inputs(spark, input_dir)
    geographies = aggregate_dealer_geographies(inputs.sales)
    result = compare_categories(inputs.sales, geographies, inputs.categories, run)
    return publish_csv(result, output_dir)
