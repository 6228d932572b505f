"""Exponential smoothing of sales per dealer and category (Holt's linear method)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.operators.reshape import collect_map
from channelkpi.sources.inputs import Inputs


def smooth_sales(
    sales: DataFrame, run: Run, alpha: float = 0.5, beta: float = 0.25
) -> DataFrame:
    """Smooth each series from its first month to the last full month; missing months count as 0.

    ``alpha`` and ``beta`` are the smoothing factors for the level and the trend. Invoice lines are
    aggregated by month first, so each series fits in one small row.
    """

    def update_state(state: Column, age: Column) -> Column:
        observed = F.coalesce(F.col("by_age")[age], F.lit(0.0))
        level = alpha * observed + (1 - alpha) * (state["level"] + state["trend"])
        trend = beta * (level - state["level"]) + (1 - beta) * state["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    keys = ["dealer_code", "aftersales_category"]
    remaining_ages = F.expr("slice(sequence(first_age, 0), 2, first_age)")
    initial_state = F.expr("struct(by_age[first_age] AS level, 0D AS trend)")
    return (
        sales.filter(F.col("invoice_date") < run.month(0))
        .filter("dealer_code IS NOT NULL")
        .groupBy(*keys, "sales_month")
        .agg(F.expr("double(sum(amount)) AS sold"))
        .withColumn(
            "age", F.months_between(F.lit(run.month(1)), "sales_month").cast("int")
        )
        .groupBy(*keys)
        .agg(
            collect_map("age", "sold").alias("by_age"), F.max("age").alias("first_age")
        )
        .withColumn("state", F.aggregate(remaining_ages, initial_state, update_state))
        .selectExpr(
            *keys,
            "first_age + 1 AS month_count",
            "state.level AS sales_level",
            "state.trend AS sales_trend",
            "state.level + state.trend AS next_month_sales",
        )
    )


def smoothed_sales_trend(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute a sales level and trend per dealer and category, smoothing out monthly noise."""
    return smooth_sales(Inputs(spark, input_dir).sales, run)
