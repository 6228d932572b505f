"""Alert rules for targets, category declines, tiers and invoice recency."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.functions.columns import first_match
from channelkpi.functions.numbers import as_percent
from channelkpi.kpis.decline import MONTH_COLUMNS, declining_categories
from channelkpi.kpis.targets import MONTH_OFFSETS, compute_achievement_by_measure
from channelkpi.kpis.tiers import SEGMENTS, load_dealer_tiers
from channelkpi.operators.joins import prepare_skew_join_lookup, union_all
from channelkpi.session import materialize
from channelkpi.sources.inputs import Inputs

# Conditions on three months of target achievement; m1 is the latest month.
_TARGET_FLAGS = {
    "improving": "m1_achv_pct > m2_achv_pct AND m2_achv_pct > m3_achv_pct",
    "declining": "m1_achv_pct < m2_achv_pct AND m2_achv_pct < m3_achv_pct",
    "always_over": "m1_achv_pct >= 100 AND m2_achv_pct >= 100 AND m3_achv_pct >= 100",
    "sustained_under": "m1_achv_pct < 100 AND m2_achv_pct < 100 AND m3_achv_pct < 100",
    "critical_under": "m1_achv_pct < 80",
}

# Thresholds for a category's average decline and a dealer's number of declining categories.
_RISK_LEVELS = [("avg_decline_pct > 25", "high"), ("avg_decline_pct >= 10", "moderate")]
_CRITICAL_DECLINE = "avg_decline_pct > 30"
_BROAD_DECLINE = "declining_categories > 3"

_SEGMENT_PRIORITIES = [("segment = 'C'", "High"), ("segment = 'A'", "Positive")]


def add_target_trend_flags(
    achievement_by_measure: Mapping[str, DataFrame],
) -> DataFrame:
    """Flag target achievement trends per dealer and measure.

    A flag is false if any month it depends on is missing.
    """
    pct_columns = [f"m{offset}_achv_pct" for offset in MONTH_OFFSETS]
    dealers = union_all(
        df.selectExpr(f"'{measure}' AS measure", "dealer_code", *pct_columns)
        for measure, df in achievement_by_measure.items()
    )
    return (
        dealers.filter("dealer_code IS NOT NULL")
        .distinct()
        .selectExpr(
            "*",
            *[f"({rule}) IS TRUE AS {flag}" for flag, rule in _TARGET_FLAGS.items()],
        )
        .withColumn(
            "alert_priority",
            F.expr("IF(sustained_under OR critical_under, 'High', NULL)"),
        )
    )


def classify_decline_risk(declines: DataFrame) -> DataFrame:
    """Assign each `declining_categories` row a risk level based on its rounded average decline."""
    category_count = F.count("*").over(Window.partitionBy("dealer_code")).cast("int")
    return declines.withColumns(
        {
            "avg_decline_pct": as_percent("mean_drop", 2),
            "declining_categories": category_count,
        }
    ).select(
        "dealer_code",
        "aftersales_category",
        *MONTH_COLUMNS.values(),
        "declining_steps",
        "avg_decline_pct",
        first_match(_RISK_LEVELS, "low").alias("risk_level"),
        F.expr(_CRITICAL_DECLINE).alias("critical_decline"),
        "declining_categories",
        F.expr(_BROAD_DECLINE).alias("broad_decline"),
    )


def build_segment_alerts(tiers: DataFrame, kpi_rules: DataFrame) -> DataFrame:
    """Add the alert priority and talking point for each dealer's tier."""
    # At most one row per tier, so it can be broadcast.
    talking_points = (
        kpi_rules.filter(
            F.col("rule_code").isin([f"segment_{s.lower()}" for s in SEGMENTS])
        )
        .groupBy(F.expr("upper(right(rule_code, 1)) AS segment"))
        .agg(F.max("rule_text").alias("talking_point"))
    )
    return tiers.join(F.broadcast(talking_points), "segment", "left").select(
        "dealer_code",
        "country",
        "segment",
        "ytd_sales_eur",
        first_match(_SEGMENT_PRIORITIES).alias("alert_priority"),
        "talking_point",
    )


def flag_inactive_dealers(
    invoice_lines: DataFrame, period: Period, min_invoices: int = 2, max_days: int = 30
) -> DataFrame:
    """Flag dealers with turnover above their country's average but few or no recent invoices."""
    dealer_stats = materialize(
        invoice_lines.filter(period.holds())
        .filter("country IS NOT NULL AND dealer_code IS NOT NULL")
        .groupBy("country", "dealer_code")
        .agg(
            F.sum("net_amount").alias("turnover"),
            F.count_distinct("invoice_number").alias("invoice_count"),
            F.datediff(F.lit(period.last_day), F.max("invoice_date")).alias(
                "recency_days"
            ),
        )
    )
    country_totals = dealer_stats.groupBy("country").agg(
        F.sum("turnover").alias("total"), F.count("turnover").alias("peers")
    )
    return (
        dealer_stats.join(prepare_skew_join_lookup(country_totals), "country")
        .selectExpr(
            *dealer_stats.columns,
            "try_divide(double(total), peers) AS avg_turnover",
            "(turnover * peers > total) IS TRUE AS high_turnover",
            f"invoice_count < {min_invoices:d} OR recency_days > {max_days:d} AS low_activity",
        )
        .withColumn("flagged", F.expr("high_turnover AND low_activity"))
    )


def target_trend_flags(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Evaluate the trend and alert rules on three months of sales and purchase achievement."""
    return add_target_trend_flags(
        compute_achievement_by_measure(Inputs(spark, input_dir), run)
    )


def decline_risk(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute risk levels and alert flags for each dealer's declining categories."""
    inputs = Inputs(spark, input_dir)
    return classify_decline_risk(
        declining_categories(inputs.sales, inputs.categories, run)
    )


def segment_alerts(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the alert priority and talking point for each tiered dealer."""
    inputs = Inputs(spark, input_dir)
    return build_segment_alerts(load_dealer_tiers(inputs, run), inputs["kpi_rules"])


def turnover_recency_flag(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Flag high-turnover, low-activity dealers in all regions over the last three full months."""
    return flag_inactive_dealers(
        Inputs(spark, input_dir)["sellout_lines"], run.last_months(3)
    )
