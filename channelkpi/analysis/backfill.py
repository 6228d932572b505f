"""Backfill the tier and decline KPIs for all historical months at once.

Windows are partitioned by dealer over monthly aggregates, so partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelkpi.kpis.tiers import with_segment
from channelkpi.operators.declines import MIN_DECLINING_STEPS, NUM_STEPS, is_decline
from channelkpi.operators.joins import prepare_skew_join_lookup, global_aggregate
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs


def compute_tier_history(dealer_months: DataFrame, dealers: DataFrame) -> DataFrame:
    """Compute dealer tiers per region for each month with actuals, plus the prior month's tier."""
    month_keys = ["cal_year", "cal_month"]
    actuals = dealer_months.dropna(
        subset=["dealer_code", "cal_year", "sales_actual_ytd"]
    ).filter("cal_month BETWEEN 1 AND 12")
    max_ytd_sql = ", ".join(
        f"max(IF(cal_month <= {m}, sales_actual_ytd, NULL))" for m in range(1, 13)
    )
    ytd_sales = (
        actuals.groupBy("dealer_code", "cal_year")
        .agg(F.expr(f"array({max_ytd_sql}) AS peaks"))
        .join(dealers.filter("region IS NOT NULL"), "dealer_code")
        .selectExpr("*", "posexplode(peaks) AS (place, ytd_sales)")
        .filter("ytd_sales IS NOT NULL")
        .selectExpr(
            "dealer_code", "cal_year", "place + 1 AS cal_month", "region", "ytd_sales"
        )
        .join(
            prepare_skew_join_lookup(actuals.select(*month_keys).distinct()),
            month_keys,
            "left_semi",
        )
    )
    month_index = F.expr("12L * cal_year + cal_month")
    prev_month_window = (
        Window.partitionBy("dealer_code").orderBy(month_index).rangeBetween(-1, -1)
    )
    return with_segment(ytd_sales, [*month_keys, "region"]).select(
        "dealer_code",
        *month_keys,
        "region",
        "ytd_sales",
        "segment",
        F.max("segment").over(prev_month_window).alias("previous_segment"),
    )


def compute_decline_history(sales: DataFrame, categories: Categories) -> DataFrame:
    """Return every dealer, category and full month that meets the decline rule.

    A month-over-month decline can only start from a month with sales, so missing months are not
    filled in. Each decline is exploded to the three report months whose lookback includes it.
    """
    keys = ["dealer_code", "aftersales_category"]
    series_window = Window.partitionBy(*keys).orderBy("sales_month")
    is_consecutive = F.lead("sales_month").over(series_window) == F.add_months(
        "sales_month", 1
    )
    next_sales = F.when(is_consecutive, F.lead("sales").over(series_window)).otherwise(
        0
    )
    flagged = (
        sales.filter("dealer_code IS NOT NULL AND invoice_date IS NOT NULL")
        .filter(categories.lists())
        .groupBy(*keys, "sales_month")
        .agg(F.sum("amount").alias("sales"))
        .withColumn("next_sales", next_sales)
        .filter(is_decline("sales", "next_sales"))
        .withColumn(
            "drop_pct", F.expr("100 * double(sales - next_sales) / double(sales)")
        )
        .withColumn("ahead", F.expr(f"explode(sequence(1, {NUM_STEPS}))"))
        .groupBy(*keys, F.expr("add_months(sales_month, ahead) AS report_month"))
        .agg(
            F.expr("int(count(*)) AS declining_steps"),
            F.expr("avg(drop_pct) AS avg_decline_pct"),
        )
        .filter(F.col("declining_steps") >= MIN_DECLINING_STEPS)
        .filter(
            F.col("report_month")
            < global_aggregate(sales, "trunc(max(invoice_date), 'month')")
        )
    )
    # Gaps and islands: month minus row number is constant within a streak of consecutive months.
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy("report_month"))
    streak_window = Window.partitionBy(*keys, "run").orderBy("report_month")
    return (
        flagged.withColumn("run", F.add_months("report_month", -row_num))
        .withColumn("months_running", F.row_number().over(streak_window))
        .drop("run")
    )


def abc_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute the ABC tiers for every month and region to show dealer tier changes."""
    inputs = Inputs(spark, input_dir)
    return compute_tier_history(inputs["dealer_months"], inputs.dealers)


def decline_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the decline rule to every historical month to show how long each decline lasted."""
    inputs = Inputs(spark, input_dir)
    return compute_decline_history(inputs.sales, inputs.categories)
