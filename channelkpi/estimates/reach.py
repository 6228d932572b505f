"""Approximate distinct customer counts from mergeable HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelkpi.sources.inputs import Inputs
from channelkpi.sources.store import Store

SKETCHES_TABLE = "customer_sketches"

# 2^14 registers give a standard error below 1% in at most 16 KB; small dealers use far less space.
_LOG2_REGISTERS = 14


def build_customer_sketches(sales: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return a customer HLL ``sketch`` and the exact ``line_count`` per group and month."""
    # Hash the codes first: the sketch ignores empty strings, but an empty code is a customer too.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_code"), _LOG2_REGISTERS)
    return (
        sales.filter("invoice_date IS NOT NULL AND customer_code IS NOT NULL")
        .groupBy(*group_keys, "sales_month")
        .agg(sketch.alias("sketch"), F.expr("count(*) AS line_count"))
    )


def estimate_customers(sales: DataFrame) -> DataFrame:
    """Estimate monthly distinct customers per dealer, country and network in a single scan."""
    scopes = "map('network', NULL, 'country', country, 'dealer', dealer_code)"
    return (
        build_customer_sketches(sales, ["country", "dealer_code"])
        .selectExpr("*", f"explode({scopes}) AS (scope, scope_key)")
        .groupBy("scope", "scope_key", "sales_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge each dealer's monthly sketches over the trailing three and twelve calendar months."""
    month_window = Window.partitionBy("dealer_code").orderBy(
        F.expr("12 * year(sales_month) + month(sales_month)")
    )

    def rolling_reach(num_months: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            month_window.rangeBetween(1 - num_months, 0)
        )
        return F.hll_sketch_estimate(merged).alias(f"reach_{num_months}m")

    active_months = F.count("*").over(month_window.rangeBetween(-11, 0)).cast("int")
    return sketches.select(
        "dealer_code",
        "sales_month",
        active_months.alias("active_months"),
        rolling_reach(3),
        rolling_reach(12),
    )


def approx_customer_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly distinct customers for the network, each country and each dealer."""
    return estimate_customers(Inputs(spark, input_dir).sales)


def approx_rolling_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per dealer and month, and estimate rolling reach from the stored sketches."""
    sales = Inputs(spark, input_dir).sales.filter("dealer_code IS NOT NULL")
    store = Store(spark, output_dir)
    store.replace(
        SKETCHES_TABLE, build_customer_sketches(sales, ["dealer_code"]), by_month=True
    )
    store.commit()
    return estimate_reach(store.read(SKETCHES_TABLE))
