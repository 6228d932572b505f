"""Rank each country's dealers by their number of high-priority alerts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.alerts.rules import (
    flag_inactive_dealers,
    add_target_trend_flags,
    classify_decline_risk,
)
from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.kpis.decline import declining_categories
from channelkpi.kpis.targets import compute_achievement_by_measure
from channelkpi.kpis.tiers import load_dealer_tiers
from channelkpi.operators.joins import union_all
from channelkpi.operators.ranking import with_rank
from channelkpi.session import run_concurrently
from channelkpi.sources.inputs import Inputs

_TARGET_ALERTS = {
    f"{measure}_{kind}": f"measure = '{measure}' AND {kind}_under"
    for measure in ("sales", "purchase")
    for kind in ("critical", "sustained")
}


def _explode_alerts(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    alerts_sql = ", ".join(
        f"IF({cond}, '{alert}', NULL)" for alert, cond in conditions.items()
    )
    return df.selectExpr(
        "dealer_code", f"explode(array({alerts_sql})) AS alert"
    ).dropna()


def rank_by_alerts(
    tiers: DataFrame,
    declines: DataFrame,
    inactivity_flags: DataFrame,
    target_trends: DataFrame,
) -> DataFrame:
    """Collect each tiered dealer's alerts and rank within country by alert count, then sales."""
    all_alerts = union_all(
        [
            _explode_alerts(tiers, {"segment_c": "segment = 'C'"}),
            _explode_alerts(
                declines, {name: name for name in ("broad_decline", "critical_decline")}
            ),
            _explode_alerts(inactivity_flags, {"gone_quiet": "flagged"}),
            _explode_alerts(target_trends, _TARGET_ALERTS),
        ]
    )
    alerts = all_alerts.groupBy("dealer_code").agg(
        F.expr("sort_array(collect_set(alert)) AS alerts")
    )
    dealers = (
        tiers.select("dealer_code", "country", "ytd_sales_eur")
        .join(alerts, "dealer_code", "left")
        .withColumn("alerts", F.coalesce("alerts", F.array()))
        .withColumn("alert_count", F.size("alerts"))
    )
    order_by = ["-alert_count", "-ytd_sales_eur", "dealer_code"]
    return with_rank(dealers, ["country"], order_by, "country_rank")


def dealer_alert_ranking(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rank each country's dealers by how urgently they need a visit."""
    inputs = Inputs(spark, input_dir)
    signals = run_concurrently(
        spark,
        lambda: load_dealer_tiers(inputs, run),
        lambda: classify_decline_risk(
            declining_categories(inputs.sales, inputs.categories, run)
        ),
        lambda: flag_inactive_dealers(inputs.sales, run.last_months(3)),
        lambda: add_target_trend_flags(compute_achievement_by_measure(inputs, run)),
    )
    return rank_by_alerts(*signals)
