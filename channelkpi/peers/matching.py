"""Match each dealer to the most specific delivered peer benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.functions.numbers import MONEY_SUM_TYPE
from channelkpi.functions.text import finite_or_null
from channelkpi.kpis.tiers import load_dealer_tiers
from channelkpi.operators.joins import union_all
from channelkpi.operators.reshape import collect_ordered
from channelkpi.session import run_concurrently
from channelkpi.sources.deliveries import read_delivery
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.schemas import PEER_METRIC_COLUMNS, SCHEMAS

BY_SEGMENT = "market+segment"
BY_MARKET = "market_only"
UNMATCHED = "none"

_PEER_GROUP_KEYS = ("benchmark_type", "country", "segment")


def read_benchmarks(inputs: Inputs) -> DataFrame:
    """Union the market and segment benchmarks, tagging each row with its ``benchmark_type``."""

    def read_table(table: str) -> DataFrame:
        if inputs.in_catalog(table):
            return inputs[table]
        return read_delivery(inputs.spark, inputs.path(table), SCHEMAS[table]).rows

    tables = {BY_MARKET: "market_benchmarks", BY_SEGMENT: "segment_benchmarks"}
    return union_all(
        read_table(table).withColumn("benchmark_type", F.lit(benchmark_type))
        for benchmark_type, table in tables.items()
    )


def _rounded_mean(name: str) -> Column:
    """Return the mean rounded to two decimal places.

    Uses decimal arithmetic so that row order cannot affect rounding, unless a value is too large.
    """
    value = finite_or_null(name)
    exact_mean = F.round(F.avg(value.try_cast("decimal(28,14)")), 2).cast("double")
    return (
        F.when(F.max(F.abs(value)) < 1e13, exact_mean)
        .otherwise(F.round(F.avg(value), 2))
        .alias(name)
    )


def average_across_regions(benchmarks: DataFrame) -> DataFrame:
    """Return each metric's unweighted mean across regions. Empty categories become null."""
    category = F.expr("nullif(aftersales_category, '') AS aftersales_category")
    return benchmarks.groupBy(*_PEER_GROUP_KEYS, category).agg(
        *map(_rounded_mean, PEER_METRIC_COLUMNS), F.expr("count(*) AS source_rows")
    )


def with_peer_benchmarks(dealers: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add ``benchmark_type`` and a ``peers`` array, joining on country and segment.

    Segment benchmarks take precedence over country-level ones. The fallback applies to the whole
    array, so that a dealer is never compared with a mix of benchmark types.
    """
    category_metrics = F.when(
        F.expr("aftersales_category IS NOT NULL"),
        F.struct("aftersales_category", *PEER_METRIC_COLUMNS),
    )
    peer_groups = (
        average_across_regions(benchmarks.filter("country != ''"))
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(collect_ordered(category_metrics, "aftersales_category").alias("peers"))
    )
    by_segment = peer_groups.filter(F.col("benchmark_type") == BY_SEGMENT).selectExpr(
        "country", "segment", "struct(benchmark_type, peers) AS _by_segment"
    )
    by_market = peer_groups.filter(F.col("benchmark_type") == BY_MARKET).selectExpr(
        "country", "struct(benchmark_type, peers) AS _by_market"
    )
    best_match = F.coalesce("_by_segment", "_by_market")
    return (
        dealers.join(by_segment, ["country", "segment"], "left")
        .join(by_market, "country", "left")
        .select(
            *dealers.columns,
            F.coalesce(best_match["benchmark_type"], F.lit(UNMATCHED)).alias(
                "benchmark_type"
            ),
            best_match["peers"].alias("peers"),
        )
    )


def match_peer_metrics(tiers: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Return one row per tiered dealer and matched category.

    A dealer with no matched category gets a single row with null metrics.
    """
    dealers = tiers.select("dealer_code", "country", "segment")
    return with_peer_benchmarks(dealers, benchmarks).selectExpr(
        "* EXCEPT (peers)", "inline_outer(peers)"
    )


def compare_with_peers(
    peer_metrics: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Compare dealer sales with the peer average for each category from `match_peer_metrics`."""
    dealer_sales = (
        sales.filter(period.holds())
        .groupBy("dealer_code", "aftersales_category")
        .agg(F.sum("amount").alias("dealer_sales"))
    )
    avg_column = "avg_sales_per_dealer"
    return (
        peer_metrics.filter(f"{avg_column} IS NOT NULL")
        .join(dealer_sales, ["dealer_code", "aftersales_category"], "left")
        .withColumn(
            "dealer_sales", F.coalesce("dealer_sales", F.lit(0).cast(MONEY_SUM_TYPE))
        )
        .selectExpr(
            "dealer_code",
            "aftersales_category",
            "benchmark_type",
            avg_column,
            "dealer_sales",
            f"IF({avg_column} > 0, 100 * double(dealer_sales) / {avg_column}, NULL) AS pct_of_peers",
            f"double(dealer_sales) < {avg_column} AS below_peers",
        )
    )


def _load_matched_metrics(inputs: Inputs, run: Run) -> DataFrame:
    tiers, benchmarks = run_concurrently(
        inputs.spark,
        lambda: load_dealer_tiers(inputs, run),
        lambda: read_benchmarks(inputs),
    )
    return match_peer_metrics(tiers, benchmarks)


def benchmark_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the delivered benchmarks and average their metrics across regions."""
    averages = average_across_regions(read_benchmarks(Inputs(spark, input_dir)))
    return averages.filter("aftersales_category IS NOT NULL")


def match_benchmark(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Match each tiered dealer to benchmarks by country and segment, falling back to country."""
    return _load_matched_metrics(Inputs(spark, input_dir), run)


def dealer_vs_peers(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Flag the categories in which a dealer's twelve-month sales are below the peer average."""
    inputs = Inputs(spark, input_dir)
    return compare_with_peers(
        _load_matched_metrics(inputs, run), inputs.sales, run.last_months(12)
    )
