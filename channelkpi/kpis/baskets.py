"""Market basket analysis: category pairs that co-occur less often for a dealer than for its country.

A basket is the set of categories on an invoice, encoded as a bitmask. Identical baskets are
aggregated and pair counts are computed as sums over bits. This avoids a self-join on invoice
lines, so the cost of counting pairs does not depend on the number of lines per invoice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.functions.numbers import count_percent
from channelkpi.operators.itemsets import compute_co_occurrence
from channelkpi.operators.joins import prepare_skew_join_lookup
from channelkpi.operators.reshape import collect_map
from channelkpi.session import (
    materialize,
    partition_count,
    run_concurrently,
    repartition_if_underutilized,
)
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import BucketSpec
from channelkpi.sources.store import Store

TABLE = "basket_gaps"
LOOKBACK_MONTHS = 12

_DEALER_KEYS = ("country", "dealer_code")
_LOCATION_COLUMNS = ("dealer_city", "district_area", "region")
_DETAIL_COLUMNS = ("dealer_master_name", *_LOCATION_COLUMNS)


def filter_basket_lines(
    sales: DataFrame, categories: Categories, period: Period
) -> DataFrame:
    """Filter to sales lines in the period with a complete invoice key and a configured category."""
    return sales.filter(period.holds() & categories.lists()).filter(
        "country IS NOT NULL AND dealer_code IS NOT NULL AND has_invoice"
    )


def count_baskets(
    lines: DataFrame, categories: Categories, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct category bitmask (``items``) and its invoice count (``weight``) per key."""
    return (
        lines.groupBy(*_DEALER_KEYS, "invoice_number")
        .agg(F.bit_or(categories.bit()).alias("items"))
        .groupBy(*keys, "items")
        .agg(F.expr("count(*) AS weight"))
    )


def count_pairs_by_dealer(baskets: DataFrame, num_categories: int) -> DataFrame:
    """Apply `compute_co_occurrence` to the distinct ``baskets`` of each country and dealer.

    Baskets are only two numbers each, so they are repartitioned by dealer first. Otherwise every
    task would shuffle ``num_categories`` partial counts for each dealer and category it processed.
    """
    return compute_co_occurrence(
        baskets.repartition(*_DEALER_KEYS), _DEALER_KEYS, num_categories
    )


def count_pairs(
    sales: DataFrame, categories: Categories, run: Run, period: Period
) -> DataFrame:
    """Count the baskets that contain each category pair, per country and dealer."""
    lines = filter_basket_lines(sales, categories, period).filter(run.in_regions())
    baskets = count_baskets(lines, categories, _DEALER_KEYS)
    return materialize(count_pairs_by_dealer(baskets, len(categories)))


def find_basket_gaps(
    dealer_pairs: DataFrame,
    categories: Categories,
    period: Period,
    details: DataFrame | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Return the association rules X -> Y where a dealer's confidence is below its country's.

    ``dealer_pairs`` is the output of `count_pairs`. Confidence is the share of baskets with X that
    also contain Y, so a dealer that sells X but never with Y has the largest gap. The country
    benchmark includes the dealer itself. Passing ``details`` from `get_dealer_details` adds each
    dealer's name and location. Passing ``buckets`` partitions the counts by bucket up front, which
    avoids shuffling the much larger result.
    """
    sums_sql = ", ".join(f"sum(together[{index}])" for index in range(len(categories)))
    country_pairs = dealer_pairs.groupBy("country", "item").agg(
        F.expr(f"array({sums_sql}) AS in_country")
    )

    # Do all joins before exploding the arrays, which multiplies the row count.
    counts = dealer_pairs.join(
        prepare_skew_join_lookup(country_pairs), ["country", "item"]
    )
    if buckets:
        counts = buckets.deal(counts)
    else:
        counts = repartition_if_underutilized(
            counts, partition_count(dealer_pairs), "dealer_code"
        )
    id_columns = list(_DEALER_KEYS)
    if details is not None:
        counts = _with_details(counts, buckets.deal(details) if buckets else details)
        id_columns += _DETAIL_COLUMNS
    return _find_pairs_below_benchmark(counts, id_columns, categories).withColumns(
        {
            "analysis_period_start": F.lit(period.start),
            "analysis_period_end_exclusive": F.lit(period.end),
        }
    )


def get_dealer_details(
    sales: DataFrame,
    dealers: DataFrame,
    categories: Categories,
    run: Run,
    period: Period,
) -> DataFrame:
    """Return each dealer's master name and the max of each location column over its basket lines."""
    lines = filter_basket_lines(sales, categories, period).filter(run.in_regions())
    dealer_names = dealers.selectExpr(
        "dealer_code", "dealer_name AS dealer_master_name"
    )
    # A plain max on strings would sort all lines, because Spark optimizes away the preceding distinct.
    return (
        lines.select(*_DEALER_KEYS, *_LOCATION_COLUMNS)
        .distinct()
        .groupBy(*_DEALER_KEYS)
        .agg(
            *[
                F.array_max(F.collect_list(name)).alias(name)
                for name in _LOCATION_COLUMNS
            ]
        )
        .join(dealer_names, "dealer_code", "left")
    )


def _with_details(counts: DataFrame, details: DataFrame) -> DataFrame:
    # Adding country to the join key would reshuffle the counts and lose the bucketing by dealer.
    details_by_country = collect_map("country", F.struct(*_DETAIL_COLUMNS)).alias(
        "details"
    )
    return (
        counts.join(
            details.groupBy("dealer_code").agg(details_by_country), "dealer_code"
        )
        .filter("map_contains_key(details, country)")
        .withColumn("details", F.expr("details[country]"))
        .select(*counts.columns, "details.*")
    )


def _find_pairs_below_benchmark(
    counts: DataFrame, id_columns: list[str], categories: Categories
) -> DataFrame:
    # Express the gap as a single fraction. Use doubles, as products of counts can overflow a bigint.
    gap_numerator = "double(country_xy) * dealer_x - double(dealer_xy) * country_x"
    return (
        counts.selectExpr(
            "*", "together[item] AS dealer_x", "in_country[item] AS country_x"
        )
        .selectExpr("*", "posexplode(together) AS (other, dealer_xy)")
        .withColumn("country_xy", F.expr("in_country[other]"))
        .filter(f"{gap_numerator} > 0")
        .select(
            *id_columns,
            F.get(categories.label_array, "item").alias("antecedent_category"),
            F.get(categories.label_array, "other").alias("below_benchmark_category"),
            count_percent("country_xy", "country_x").alias("country_confidence_pct"),
            count_percent("dealer_xy", "dealer_x").alias("dealer_confidence_pct"),
            count_percent(gap_numerator, "double(country_x) * dealer_x").alias(
                "confidence_gap_pct"
            ),
            F.col("country_x").alias("country_antecedent_baskets"),
            F.col("country_xy").alias("country_joint_baskets"),
            F.col("dealer_x").alias("dealer_antecedent_baskets"),
            F.col("dealer_xy").alias("dealer_joint_baskets"),
        )
    )


def basket_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
) -> DataFrame:
    """Find co-purchase gaps against the country benchmark and write the ``basket_gaps`` table.

    The period defaults to the last twelve full months. The table is bucketed by dealer so that
    downstream runs can avoid a shuffle.
    """
    inputs, period = Inputs(spark, input_dir), period or run.last_months(
        LOOKBACK_MONTHS
    )
    sales = inputs.sales
    categories = inputs.categories
    pairs, details = run_concurrently(
        spark,
        lambda: count_pairs(sales, categories, run, period),
        lambda: prepare_skew_join_lookup(
            get_dealer_details(sales, inputs.dealers, categories, run, period)
        ),
    )
    buckets = BucketSpec.for_rows(spark, "dealer_code", pairs.count() * len(categories))
    gaps = find_basket_gaps(pairs, categories, period, details, buckets)
    store = Store(spark, output_dir)
    stored_gaps = store.replace_bucketed(TABLE, gaps, buckets)
    store.commit(basket_run=run.name)
    return stored_gaps


def load_basket_gaps(inputs: Inputs, run: Run, tables_dir: str | None) -> DataFrame:
    """Read this run's `basket_gaps` output from ``tables_dir``, or compute the gaps if it is absent."""
    store = Store(inputs.spark, tables_dir)
    if store.notes.get("basket_run") == run.name:
        return store.read(TABLE)
    period = run.last_months(LOOKBACK_MONTHS)
    pairs = count_pairs(inputs.sales, inputs.categories, run, period)
    return find_basket_gaps(pairs, inputs.categories, period)
