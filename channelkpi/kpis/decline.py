"""Detect categories with a sustained month-over-month decline in sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.functions.numbers import format_fixed_point, money_sum
from channelkpi.operators.declines import NUM_STEPS, format_mean_drop, with_decline
from channelkpi.operators.reshape import collect_map, collect_ordered, spread
from channelkpi.session import materialize
from channelkpi.sources.categories import Categories
from channelkpi.sources.csv_results import publish_csv
from channelkpi.sources.inputs import Inputs, summed_by_month
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS

# Column names keyed by month offset (months before the run), oldest first.
MONTH_COLUMNS = {offset: f"m{offset}_sales" for offset in range(NUM_STEPS + 1, 0, -1)}
NO_DECLINE = "None"
CSV_ORDER = ("dealer_code", *GEOGRAPHY_COLUMNS)


def compute_category_declines(
    sales: DataFrame, categories: Categories, run: Run
) -> DataFrame:
    """Compute four monthly totals per dealer and configured category, then apply `with_decline`."""
    amount = F.col("amount")
    sum_exprs = [
        money_sum(F.when(run.in_month(offset), amount)).alias(c)
        for offset, c in MONTH_COLUMNS.items()
    ]
    return (
        sales.filter(run.last_months(len(MONTH_COLUMNS)).holds() & categories.lists())
        .groupBy("dealer_code", "aftersales_category")
        .agg(*sum_exprs)
        .transform(with_decline, list(MONTH_COLUMNS.values()))
    )


def get_active_geographies(sales: DataFrame, run: Run) -> DataFrame:
    """Return the dealer geographies with sales in the run's regions in the last three months."""
    recent_sales = sales.filter(run.last_months(NUM_STEPS).holds() & run.in_regions())
    return (
        recent_sales.filter("dealer_code IS NOT NULL")
        .select("dealer_code", *GEOGRAPHY_COLUMNS)
        .distinct()
    )


def declining_categories(
    sales: DataFrame, categories: Categories, run: Run
) -> DataFrame:
    """Return the declining rows of `compute_category_declines` for the run's active dealers."""
    active_dealers = get_active_geographies(sales, run).select("dealer_code").distinct()
    declines = compute_category_declines(sales, categories, run).filter(
        "mean_drop IS NOT NULL"
    )
    return declines.join(active_dealers, "dealer_code")


def decline_matrix(
    sales: DataFrame, categories: Categories, run: Run, places: DataFrame | None = None
) -> DataFrame:
    """Pivot three months of sales to one column per category and list the declining categories.

    Returns one row per row of ``places``, which defaults to `get_active_geographies`. Each row shows
    the dealer's sales across all geographies, so that a relocation is not mistaken for a decline.
    """
    places = get_active_geographies(sales, run) if places is None else places
    display_columns = list(MONTH_COLUMNS.values())[-NUM_STEPS:]
    formatted_sales = F.concat_ws(
        ", ", *[format_fixed_point(month, 2) for month in display_columns]
    )
    category = F.col("aftersales_category")
    dealer_summary = (
        compute_category_declines(sales, categories, run)
        .select(
            "dealer_code",
            category,
            categories.index().alias("place"),
            formatted_sales.alias("cell"),
            format_mean_drop(category).alias("decline"),
        )
        .groupBy("dealer_code")
        .agg(
            collect_map(category, "cell").alias("_cells"),
            F.array_join(collect_ordered("decline", "place"), ", ").alias("_declines"),
        )
    )
    zero_sales = F.lit(", ".join("0.00" for _ in display_columns))
    return (
        places.join(dealer_summary, "dealer_code", "left")
        .withColumn("_cells", categories.in_order("_cells", zero_sales))
        .transform(spread, "_cells", categories.aliases)
        .withColumn(
            "categories_with_decline_pct",
            F.expr(f"coalesce(nullif(_declines, ''), '{NO_DECLINE}')"),
        )
        .drop("_cells", "_declines")
    )


def mom_decline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Summarize recent sales per category, flag sustained declines and write the result as CSV."""
    inputs = Inputs(spark, input_dir)
    recent_sales = summed_by_month(
        inputs.sales.filter(run.last_months(len(MONTH_COLUMNS)).holds())
    )
    monthly_sales = materialize(recent_sales.drop("purchase", "has_invoice"))
    return publish_csv(
        decline_matrix(monthly_sales, inputs.categories, run), output_dir, CSV_ORDER
    )
