"""Detect invoice lines that KPIs would drop or double-count, and reconcile the input feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelkpi.functions.columns import any_of, first_match, build_sort_keys
from channelkpi.functions.numbers import MONEY_SUM_TYPE
from channelkpi.functions.text import is_blank
from channelkpi.kpis.turnover import LATEST_GEOGRAPHY_ORDER
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs, aggregate_dealer_geographies
from channelkpi.sources.store import publish_table

LATE_AFTER_DAYS = 7
RECONCILIATION_TOLERANCE_PCT = 5


def _is_unlisted_category(categories: Categories) -> Column:
    return ~is_blank("aftersales_category") & ~categories.lists()


def count_line_issues(
    lines: DataFrame, dealer_master: DataFrame, categories: Categories
) -> DataFrame:
    """Count each dealer's duplicate, undated, unpriced, miscategorized and late-arriving lines."""
    dedup_columns = [name for name in lines.columns if name != "loaded_at"]
    is_late = f"datediff(date(loaded_at), invoice_date) > {LATE_AFTER_DAYS}"
    checks = {
        "undated_lines": F.expr("invoice_date IS NULL"),
        "unpriced_lines": F.expr("net_amount IS NULL AND sales_actual IS NULL"),
        "blank_category_lines": is_blank("aftersales_category"),
        "unlisted_category_lines": _is_unlisted_category(categories),
    }
    copies = F.col("copies")
    issue_counts = (
        lines.groupBy(*dedup_columns)
        .agg(
            F.expr("count(*) AS copies"), F.expr(f"count_if({is_late}) AS late_copies")
        )
        .groupBy("dealer_code")
        .agg(
            F.expr("sum(copies) AS line_count"),
            F.expr("sum(copies - 1) AS repeated_lines"),
            *[
                F.sum(F.when(condition, copies).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ],
            F.expr("sum(late_copies) AS late_lines"),
        )
    )
    registered_dealers = dealer_master.selectExpr(
        "dealer_code", "true AS registered"
    ).distinct()
    return issue_counts.join(registered_dealers, "dealer_code", "left").selectExpr(
        "dealer_code", "registered IS NOT NULL AS in_master", *issue_counts.columns[1:]
    )


def find_invalid_lines(lines: DataFrame, categories: Categories) -> DataFrame:
    """Return lines with no dealer, no date or an unlisted category, with a ``reasons`` array."""
    checks = {
        "no_dealer": F.expr("dealer_code IS NULL OR dealer_code = ''"),
        "no_date": F.expr("invoice_date IS NULL"),
        "unlisted_category": _is_unlisted_category(categories),
    }
    reasons = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return lines.filter(any_of(checks.values())).withColumn("reasons", reasons)


def mark_latest_geography(geographies: DataFrame) -> DataFrame:
    """Add each dealer's geography count, and flag the geography of its latest sale."""
    dealer_window = Window.partitionBy("dealer_code")
    recency_rank = F.row_number().over(
        dealer_window.orderBy(*build_sort_keys(LATEST_GEOGRAPHY_ORDER))
    )
    return geographies.filter("dealer_code IS NOT NULL").withColumns(
        {
            "geography_count": F.count("*").over(dealer_window),
            "is_latest": recency_rank == 1,
        }
    )


def reconcile_feeds(sales: DataFrame, dealer_months: DataFrame) -> DataFrame:
    """Reconcile each dealer's monthly invoice line total against the finance feed."""
    join_keys = ["dealer_code", "cal_year", "cal_month"]
    invoice_totals = (
        sales.filter("dealer_code IS NOT NULL AND invoice_date IS NOT NULL")
        .withColumns(
            {"cal_year": F.year("invoice_date"), "cal_month": F.month("invoice_date")}
        )
        .groupBy(*join_keys)
        .agg(F.sum("amount").alias("line_sales"))
    )
    finance_totals = (
        dealer_months.dropna(subset=[*join_keys, "sales_actual_mtd"])
        .groupBy(*join_keys)
        .agg(
            F.max("sales_actual_mtd").alias("feed_sales"),
            F.expr("count(*) AS feed_rows"),
        )
    )
    status = first_match(
        [
            ("feed_sales IS NULL", "lines_only"),
            ("line_sales IS NULL", "feed_only"),
            (
                f"100 * abs(difference) <= {RECONCILIATION_TOLERANCE_PCT} * abs(line_sales)",
                "close",
            ),
        ],
        "differs",
    )
    return (
        invoice_totals.join(finance_totals, join_keys, "full")
        .fillna(0, ["feed_rows"])
        .withColumn(
            "difference", F.expr("feed_sales - line_sales").cast(MONEY_SUM_TYPE)
        )
        .withColumn("status", status)
    )


def sellout_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the invoice feed's schema, quarantine invalid lines, and count issues per dealer."""
    inputs = Inputs(spark, input_dir)
    inputs.check("sellout_lines")
    lines = inputs["sellout_lines"]
    publish_table(
        find_invalid_lines(lines, inputs.categories), output_dir, "quarantined_lines"
    )
    return count_line_issues(lines, inputs["dealer_master"], inputs.categories)


def dealer_geography(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every geography a dealer has sales in, to explain repeated dealers in KPI results."""
    return mark_latest_geography(
        aggregate_dealer_geographies(Inputs(spark, input_dir)["sellout_lines"])
    )


def feed_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the finance feed with the invoice lines, since KPIs differ in which one they use."""
    inputs = Inputs(spark, input_dir)
    return reconcile_feeds(inputs.sales, inputs["dealer_months"])
