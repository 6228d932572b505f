"""Follow-up reports for submitted visits: agreed actions and sales impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.functions.numbers import MONEY_SUM_TYPE, money_sum
from channelkpi.functions.text import iso_date
from channelkpi.operators.joins import prepare_skew_join_lookup, global_aggregate
from channelkpi.session import materialize
from channelkpi.sources.inputs import Inputs
from channelkpi.visits.last_visit import action_texts, last_visits
from channelkpi.visits.saves import CAPTURE, RECORD_KEYS, build_current_records


def list_actions(captures: DataFrame) -> DataFrame:
    """Return one row per action agreed in a submitted capture.

    ``times_agreed`` counts the dealer's visits with identical action text, which highlights
    recurring commitments.
    """
    submitted = materialize(
        captures.filter("status = 'submitted'").select(
            *RECORD_KEYS,
            "status",
            "visit_date",
            "submitted_by",
            action_texts().alias("actions"),
        )
    )
    latest_visits = last_visits(submitted).selectExpr(*RECORD_KEYS, "true AS is_last")
    action_counts = (
        submitted.selectExpr(
            "dealer_code", "explode(array_distinct(actions)) AS action_text"
        )
        .groupBy("dealer_code", "action_text")
        .agg(F.expr("count(*) AS times_agreed"))
    )
    return (
        submitted.selectExpr("*", "posexplode(actions) AS (place, action_text)")
        .filter("action_text != ''")
        .join(latest_visits, list(RECORD_KEYS), "left")
        .join(prepare_skew_join_lookup(action_counts), ["dealer_code", "action_text"])
        .selectExpr(
            *RECORD_KEYS,
            "place + 1 AS action_no",
            "action_text",
            "visit_date",
            "submitted_by",
            "is_last IS NOT NULL AS from_last_visit",
            "times_agreed",
        )
    )


def filter_dated_visits(captures: DataFrame) -> DataFrame:
    """Return submitted captures with a valid date, adding the parsed date as ``visit_day``."""
    return captures.withColumn("visit_day", iso_date("visit_date")).filter(
        "status = 'submitted' AND visit_day IS NOT NULL"
    )


def measure_visit_effect(
    captures: DataFrame, sales: DataFrame, days: int = 28
) -> DataFrame:
    """Sum a dealer's sales over ``days`` before and after each visit, excluding the visit day.

    Both sides are reduced to one row per dealer and day, then range-joined using bins of ``days``
    days. Each visit day matches at most three bins, regardless of the dealer's size.
    """
    visits = materialize(
        filter_dated_visits(captures).select(*RECORD_KEYS, "visit_day")
    )
    daily_sales = (
        sales.groupBy("dealer_code", "invoice_date")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("block", F.floor(F.unix_date("invoice_date") / days))
    )
    visit_bin = F.floor(F.unix_date("visit_day") / days)
    window_sales = (
        visits.select("dealer_code", "visit_day")
        .distinct()
        .withColumn("block", F.explode(F.sequence(visit_bin - 1, visit_bin + 1)))
        .join(daily_sales, ["dealer_code", "block"])
        .withColumn("offset", F.datediff("invoice_date", "visit_day"))
        .filter(F.abs("offset") <= days)
        .groupBy("dealer_code", "visit_day")
        .agg(
            money_sum("IF(offset < 0, amount, 0)").alias("sales_before"),
            money_sum("IF(offset > 0, amount, 0)").alias("sales_after"),
        )
    )
    zero_sales = F.lit(0).cast(MONEY_SUM_TYPE)
    change_pct_sql = "100 * double(sales_after - sales_before) / double(sales_before)"
    is_complete = F.date_add("visit_day", days) <= global_aggregate(
        sales, "max(invoice_date)"
    )
    return (
        visits.join(
            prepare_skew_join_lookup(window_sales), ["dealer_code", "visit_day"], "left"
        )
        .select(
            *RECORD_KEYS,
            "visit_day",
            F.coalesce("sales_before", zero_sales).alias("sales_before"),
            F.coalesce("sales_after", zero_sales).alias("sales_after"),
        )
        .withColumn(
            "change_pct", F.expr(f"IF(sales_before > 0, {change_pct_sql}, NULL)")
        )
        .withColumn("span_complete", F.coalesce(is_complete, F.lit(False)))
    )


def agreed_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the actions agreed in submitted visits into a follow-up list."""
    return list_actions(
        build_current_records(Inputs(spark, input_dir)[CAPTURE.log], CAPTURE)
    )


def visit_sales_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare a dealer's sales in the four weeks after each visit with the four weeks before."""
    inputs = Inputs(spark, input_dir)
    return measure_visit_effect(
        build_current_records(inputs[CAPTURE.log], CAPTURE), inputs.sales
    )
