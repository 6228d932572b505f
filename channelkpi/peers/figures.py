"""Build the peer benchmark tables: typical yearly sales per dealer and category.

The tables are written as plain Parquet directories and can replace the delivered benchmarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.kpis.tiers import load_dealer_tiers
from channelkpi.operators.ranking import with_median_flag
from channelkpi.session import write_parquet
from channelkpi.sources.inputs import Inputs


def compute_peer_metrics(
    sales: DataFrame, period: Period, tiers: DataFrame | None = None
) -> DataFrame:
    """Return mean sales, exact median sales and mean customer count per dealer selling a category.

    Peer groups are defined by country and region. If ``tiers`` is given, they are also split by
    segment, and dealers without a tier are excluded.
    """
    group_keys = ["country", "region", "aftersales_category"]
    dealer_totals = (
        sales.filter(period.holds())
        .filter("dealer_code IS NOT NULL")
        .groupBy(*group_keys, "dealer_code")
        .agg(
            F.sum("amount").alias("sales"),
            F.count_distinct("customer_code").alias("customers"),
        )
    )
    if tiers is not None:
        group_keys.insert(2, "segment")
        dealer_totals = dealer_totals.join(
            tiers.select("dealer_code", "segment"), "dealer_code"
        )
    return (
        with_median_flag(dealer_totals, group_keys, ["sales", "dealer_code"], "middle")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS dealer_count"),
            F.expr("double(sum(sales)) / count(*) AS avg_sales_per_dealer"),
            F.expr(
                "double(avg(sales) FILTER (WHERE middle)) AS median_sales_per_dealer"
            ),
            F.expr("sum(customers) / count(*) AS avg_customers_per_dealer"),
        )
    )


def peer_benchmarks_market(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write the last twelve months' peer metrics by country, region and category."""
    metrics = compute_peer_metrics(Inputs(spark, input_dir).sales, run.last_months(12))
    return write_parquet(metrics, output_dir)


def peer_benchmarks_segment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write the last twelve months' peer metrics by country, region, ABC tier and category."""
    inputs = Inputs(spark, input_dir)
    metrics = compute_peer_metrics(
        inputs.sales, run.last_months(12), load_dealer_tiers(inputs, run)
    )
    return write_parquet(metrics, output_dir)
