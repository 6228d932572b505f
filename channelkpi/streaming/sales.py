"""Refresh KPIs and monthly target progress from streamed invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelkpi.config import Run
from channelkpi.functions.numbers import money_sum, percent
from channelkpi.kpis.customers import (
    TREND_MONTHS,
    judge_customer_trend,
    monthly_customers,
)
from channelkpi.kpis.decline import (
    MONTH_COLUMNS,
    decline_matrix,
    get_active_geographies,
)
from channelkpi.session import run_concurrently
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import enrich_sales_lines
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS
from channelkpi.sources.store import MergeFn, Store, collect_months
from channelkpi.streaming.runner import start_updates

TARGET_PROGRESS = "target_progress"

_MONTHLY_SALES = "monthly_sales"
_MONTHLY_CUSTOMERS = "monthly_customers"
_MONTHLY_GEOGRAPHIES = "monthly_places"
_GEOGRAPHIES = "places"
_DAILY_SALES = "daily_sales"
_DEALER_MONTH_KEYS = ["dealer_code", "sales_month"]


def _sum_amounts(rows: DataFrame) -> DataFrame:
    """Sum ``amount``, grouping by all other columns."""
    group_keys = [name for name in rows.columns if name != "amount"]
    return rows.groupBy(*group_keys).agg(money_sum("amount").alias("amount"))


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _store_geographies(store: Store, appended_df: DataFrame) -> None:
    """Store each dealer's distinct geographies, so that batches need not scan all past months."""
    monthly_df = (
        appended_df if _GEOGRAPHIES in store else store.read(_MONTHLY_GEOGRAPHIES)
    )
    geographies_df = monthly_df.drop("sales_month").distinct()
    store.insert_new(_GEOGRAPHIES, geographies_df, geographies_df.columns)


def start_kpi_refresh(
    lines: DataFrame,
    categories: Categories,
    run: Run,
    store_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that republishes ``mom_decline`` and ``customer_trend`` after each micro-batch.

    Each batch is aggregated and appended to the affected month partitions. The batch KPI logic then
    runs on four months of stored aggregates instead of the raw lines. All months are retained, so
    the stream can be restarted with a later run date.
    """

    def process_batch(store: Store, sales_df: DataFrame) -> None:
        def append_aggregates(
            table: str, columns: list[str], merge_fn: MergeFn
        ) -> DataFrame:
            df = sales_df.select("dealer_code", "sales_month", *columns)
            return store.append(table, merge_fn(df), by_month=True, fold=merge_fn)

        run_concurrently(
            store.spark,
            lambda: append_aggregates(
                _MONTHLY_SALES, ["aftersales_category", "amount"], _sum_amounts
            ),
            lambda: append_aggregates(
                _MONTHLY_CUSTOMERS, ["customer_code"], _deduplicate
            ),
            lambda: _store_geographies(
                store,
                append_aggregates(
                    _MONTHLY_GEOGRAPHIES, list(GEOGRAPHY_COLUMNS), _deduplicate
                ),
            ),
        )
        republish_kpis(store, categories, run)

    sales_stream = enrich_sales_lines(lines).select(
        "dealer_code",
        "sales_month",
        "aftersales_category",
        "amount",
        "customer_code",
        *GEOGRAPHY_COLUMNS,
    )
    return start_updates(sales_stream, store_dir, process_batch, every)


def republish_kpis(store: Store, categories: Categories, run: Run) -> None:
    """Recompute both KPIs from the aggregates `start_kpi_refresh` stores. The caller must commit."""

    def read_recent_months(table: str) -> DataFrame:
        df = store.read(
            table, [run.month(months_back) for months_back in MONTH_COLUMNS]
        )
        return df.withColumn("invoice_date", F.col("sales_month"))

    def publish_declines() -> None:
        geographies_df = get_active_geographies(
            read_recent_months(_MONTHLY_GEOGRAPHIES), run
        )
        declines_df = decline_matrix(
            read_recent_months(_MONTHLY_SALES), categories, run, geographies_df
        )
        store.replace("mom_decline", declines_df)

    def publish_trend() -> None:
        customers_df = monthly_customers(
            read_recent_months(_MONTHLY_CUSTOMERS), run, TREND_MONTHS
        )
        trend_df = judge_customer_trend(customers_df, store.read(_GEOGRAPHIES), run)
        store.replace("customer_trend", trend_df)

    run_concurrently(store.spark, publish_declines, publish_trend)


def decline_watchlist(store: Store) -> DataFrame:
    """Return the published declines, left-joined to each dealer's published customer trend."""
    trend_columns = ["customer_count_last_3_months", "customer_count_trend"]
    trends_df = (
        store.read("customer_trend").select("dealer_code", *trend_columns).distinct()
    )
    return (
        store.read("mom_decline")
        .select("dealer_code", *GEOGRAPHY_COLUMNS, "categories_with_decline_pct")
        .join(trends_df, "dealer_code", "left")
    )


def target_progress(daily_sales: DataFrame, dealer_months: DataFrame) -> DataFrame:
    """Compare each dealer's monthly sales to target and find the date it was first reached.

    ``daily_sales`` holds only a few partial sums per dealer and day, which keeps the window
    partitions for the running total small.
    """
    is_valid_month = "cal_year BETWEEN 1 AND 9999 AND cal_month BETWEEN 1 AND 12"
    targets_df = dealer_months.groupBy(
        "dealer_code",
        F.expr(
            f"IF({is_valid_month}, make_date(cal_year, cal_month, 1), NULL) AS sales_month"
        ),
    ).agg(F.max("sales_target_mtd").alias("sales_target"))
    running_total = F.sum("amount").over(
        Window.partitionBy(*_DEALER_MONTH_KEYS).orderBy("invoice_date")
    )
    is_target_reached = "sales_target > 0 AND so_far >= sales_target"
    return (
        daily_sales.withColumn("so_far", running_total)
        .join(targets_df, _DEALER_MONTH_KEYS, "left")
        .groupBy(*_DEALER_MONTH_KEYS)
        .agg(
            money_sum("amount").alias("sales_amount"),
            F.max("sales_target").alias("sales_target"),
            percent("sum(amount)", "max(sales_target)", 1).alias("achv_pct"),
            F.expr(
                f"min(invoice_date) FILTER (WHERE {is_target_reached}) AS reached_on"
            ),
        )
    )


def start_target_progress(
    lines: DataFrame, dealer_months: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``target_progress`` for the dealer-months in each micro-batch."""

    def process_batch(store: Store, sales_df: DataFrame) -> None:
        appended_df = store.append(
            _DAILY_SALES, _sum_amounts(sales_df), by_month=True, fold=_sum_amounts
        )
        affected_keys_df = store.stage(
            appended_df.select(*_DEALER_MONTH_KEYS).distinct()
        )
        months = collect_months(affected_keys_df)
        daily_df = store.read(_DAILY_SALES, months).join(
            affected_keys_df, _DEALER_MONTH_KEYS, "left_semi"
        )
        period_filter = F.col("cal_year").isin({month.year for month in months})
        period_filter &= F.col("cal_month").isin({month.month for month in months})
        progress_df = target_progress(daily_df, dealer_months.filter(period_filter))
        if TARGET_PROGRESS in store:
            unchanged_df = store.read(TARGET_PROGRESS, months).join(
                affected_keys_df, _DEALER_MONTH_KEYS, "left_anti"
            )
            progress_df = progress_df.unionByName(unchanged_df)
        store.replace_months(TARGET_PROGRESS, progress_df)

    sales_stream = (
        enrich_sales_lines(lines)
        .filter("dealer_code IS NOT NULL AND invoice_date IS NOT NULL")
        .select("dealer_code", "sales_month", "invoice_date", "amount")
    )
    return start_updates(sales_stream, store_dir, process_batch, every)
