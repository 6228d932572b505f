"""Weekly report: sales for selected ISO weeks, and ABC tiers based on fixed thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.functions.columns import first_match
from channelkpi.functions.numbers import round_to_cents, percent_change
from channelkpi.sources.csv_results import publish_csv
from channelkpi.sources.inputs import Inputs

# ISO week numbers to report, and the all-time sales a dealer must exceed for tier A or B.
REPORT_WEEKS = (19, 20, 21, 22)
TIER_A_THRESHOLD = 260_000
TIER_B_THRESHOLD = 60_000


def build_weekly_report(
    lines: DataFrame,
    weeks: Sequence[int] = REPORT_WEEKS,
    year: int | None = None,
    tier_a_threshold: int = TIER_A_THRESHOLD,
    tier_b_threshold: int = TIER_B_THRESHOLD,
) -> DataFrame:
    """Return each dealer's weekly ``net_amount``, latest week-over-week growth and ABC tier.

    Each week number is aggregated across all years unless an ISO ``year`` is given. The tier is
    based on total sales.
    """
    week = F.weekofyear("invoice_date")
    if year is not None:
        week = F.when(F.expr("extract(YEAROFWEEK FROM invoice_date)") == year, week)
    weekly_sales = {
        week_num: F.expr(f"sum(IF(week = {week_num:d}, net_amount, NULL))")
        for week_num in weeks
    }
    prev_week, last_week = weeks[-2:]
    total = F.col("total_sales")
    return (
        lines.withColumn("week", week)
        .groupBy("dealer_code")
        .agg(
            *[
                round_to_cents(sales).alias(f"week_{week_num}_sales")
                for week_num, sales in weekly_sales.items()
            ],
            percent_change(weekly_sales[last_week], weekly_sales[prev_week], 2).alias(
                f"wow_{prev_week}_{last_week}_growth_pct"
            ),
            round_to_cents("sum(net_amount)").alias("total_sales"),
        )
        .withColumn(
            "dealer_abc_seg",
            first_match(
                [(total > tier_a_threshold, "A"), (total > tier_b_threshold, "B")], "C"
            ),
        )
    )


def weekly_growth_abc(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute four weeks of sales, week-over-week growth and ABC tiers, and write them as CSV."""
    return publish_csv(
        build_weekly_report(Inputs(spark, input_dir)["sellout_lines"]), output_dir
    )
