"""Build the monthly totals table and refresh it incrementally as invoice lines arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.functions.columns import timestamp
from channelkpi.operators.joins import join_null_safe
from channelkpi.session import run_concurrently
from channelkpi.sources.inputs import Inputs, in_months
from channelkpi.sources.store import Store, collect_months

TOTALS_TABLE = "monthly_totals"
CHANGES_TABLE = "monthly_changes"
TOTALS_KEYS = ("dealer_code", "sales_month", "aftersales_category")


def aggregate_monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales, purchases, lines, invoices and customers per dealer, month and category.

    Distinct counts use dense ranks so that each line is shuffled once; two distinct aggregates
    would expand it to three rows and shuffle twice. Having month and category in the partition key
    reduces skew from large dealers.
    """
    ranked_sales = sales.withColumns(
        {
            "invoice_no": _dense_rank_codes("invoice_number"),
            "customer_no": _dense_rank_codes("customer_code"),
        }
    )
    return ranked_sales.groupBy(*TOTALS_KEYS).agg(
        F.sum("amount").alias("sales_amount"),
        F.sum("purchase").alias("purchase_amount"),
        F.expr("count(*) AS line_count"),
        F.max("invoice_no").alias("invoice_count"),
        F.max("customer_no").alias("customer_count"),
    )


def _dense_rank_codes(column: str) -> Column:
    """Return the dense rank of ``column`` within each `TOTALS_KEYS` group, or 0 for nulls."""
    window = Window.partitionBy(*TOTALS_KEYS).orderBy(F.asc_nulls_last(column))
    return (
        F.when(F.isnull(column), 0)
        .otherwise(F.dense_rank().over(window))
        .cast("bigint")
    )


def overwrite_totals(store: Store, sales: DataFrame) -> None:
    """Overwrite the stored table with the monthly totals of ``sales``."""
    store.replace(
        TOTALS_TABLE, aggregate_monthly_totals(sales), by_month=True, rebalance=False
    )
    store.commit()


def refresh_totals(store: Store, sales: DataFrame) -> DataFrame:
    """Update the stored totals with new lines, and return the changes.

    The stored line counts track what has been loaded, so new lines are detected regardless of
    their timestamps, and reruns and restarts are idempotent. A count using only the date finds the
    changed months, and only those partitions are read further and rewritten. Distinct counts are
    not additive, so each changed key is recomputed from all of its lines.
    """
    changed_months = collect_months(
        _find_count_mismatches(sales, store.read(TOTALS_TABLE), ["sales_month"])
    )
    lines = sales.filter(in_months(changed_months))
    old_totals = store.read(TOTALS_TABLE, changed_months)
    changed_keys = store.stage(_find_count_mismatches(lines, old_totals, TOTALS_KEYS))
    new_totals = store.stage(
        aggregate_monthly_totals(
            join_null_safe(lines, changed_keys, TOTALS_KEYS, "left_semi")
        )
    )
    unchanged_totals = join_null_safe(
        old_totals, changed_keys, TOTALS_KEYS, "left_anti"
    )
    changes, _ = run_concurrently(
        store.spark,
        lambda: store.replace(CHANGES_TABLE, _diff_totals(old_totals, new_totals)),
        lambda: store.replace_months(
            TOTALS_TABLE, unchanged_totals.unionByName(new_totals), changed_months
        ),
    )
    store.commit()
    return changes


def _find_count_mismatches(
    sales: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the values of ``keys`` whose line count differs between ``sales`` and ``totals``."""
    return (
        sales.selectExpr(*keys, "1L AS lines")
        .unionByName(totals.selectExpr(*keys, "-line_count AS lines"))
        .groupBy(*keys)
        .agg(F.sum("lines").alias("lines"))
        .filter("lines != 0")
        .drop("lines")
    )


def _diff_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    old_metrics = old_totals.selectExpr(
        *TOTALS_KEYS,
        "line_count AS lines_before",
        "sales_amount AS sales_before",
        "customer_count AS customers_before",
    )
    return join_null_safe(new_totals, old_metrics, TOTALS_KEYS, "left").selectExpr(
        *TOTALS_KEYS,
        "IF(lines_before IS NULL, 'inserted', 'restated') AS change_kind",
        "line_count - coalesce(lines_before, 0) AS lines_added",
        "sales_before",
        "sales_amount AS sales_after",
        "customers_before",
        "customer_count AS customers_after",
    )


def monthly_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the shared totals table, partitioned by month so that single months can be replaced."""
    store = Store(spark, output_dir)
    overwrite_totals(store, Inputs(spark, input_dir).sales)
    return store.read(TOTALS_TABLE)


def incremental_month_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Merge new and late-arriving lines into the stored totals, and return the changes.

    A store without totals is first initialized from the lines loaded before the run's month.
    """
    store = Store(spark, output_dir)
    sales = Inputs(spark, input_dir).sales
    if TOTALS_TABLE not in store:
        overwrite_totals(
            store, sales.filter(F.col("loaded_at") < timestamp(run.month(0)))
        )
    return refresh_totals(store, sales)
