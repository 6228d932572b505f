"""Approximate peer quantiles and tiers, using quantile sketches to avoid a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.functions.columns import first_match
from channelkpi.kpis.tiers import compute_ytd_sales
from channelkpi.operators.reshape import spread
from channelkpi.session import materialize
from channelkpi.sources.inputs import Inputs

# The relative rank error of an estimate is at most 1 / _ACCURACY (0.01%).
_ACCURACY = 10_000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def estimate_peer_quantiles(sales: DataFrame, period: Period) -> DataFrame:
    """Estimate the quartiles and 90th percentile of dealer sales per country and category."""
    group_keys = ["country", "aftersales_category"]
    quantiles = F.percentile_approx("sales", list(_QUANTILES.values()), _ACCURACY)
    return (
        sales.filter(period.holds())
        .filter("dealer_code IS NOT NULL")
        .groupBy(*group_keys, "dealer_code")
        .agg(F.expr("double(sum(amount)) AS sales"))
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS dealer_count"), quantiles.alias("quantiles"))
        .transform(spread, "quantiles", list(_QUANTILES))
        .drop("quantiles")
    )


def estimate_tiers(dealer_months: DataFrame, year: int) -> DataFrame:
    """Assign tiers using two approximate cutoffs; dealers with equal sales share a tier.

    Sketch results depend on merge order, so the cutoffs are collected to the driver once and
    passed to every task as literals.
    """
    ytd_sales = materialize(compute_ytd_sales(dealer_months, year))
    cutoffs = ytd_sales.agg(
        F.percentile_approx("ytd_sales", [1 / 3, 2 / 3], _ACCURACY)
    ).first()[0]
    b_cutoff, a_cutoff = [
        F.lit(value).cast("decimal(18,4)") for value in cutoffs or (None, None)
    ]
    segment = first_match(
        [("ytd_sales > a_above", "A"), ("ytd_sales > b_above", "B")], "C"
    )
    return ytd_sales.withColumns({"b_above": b_cutoff, "a_above": a_cutoff}).withColumn(
        "segment", segment
    )


def approx_peer_quantiles(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate the distribution of dealers' trailing 12-month sales per country and category."""
    return estimate_peer_quantiles(Inputs(spark, input_dir).sales, run.last_months(12))


def approx_abc_segmentation(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Segment all dealers in the network into approximate terciles by year-to-date sales."""
    return estimate_tiers(Inputs(spark, input_dir)["dealer_months"], run.run_date.year)
