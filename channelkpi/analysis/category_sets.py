"""Frequent itemset mining for categories invoiced together, per country and of any set size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.kpis.baskets import filter_basket_lines, count_baskets
from channelkpi.operators.itemsets import find_frequent_itemsets
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs


def find_frequent_category_sets(
    sales: DataFrame,
    categories: Categories,
    period: Period,
    min_baskets: int = 10,
    min_support: float = 0.005,
) -> DataFrame:
    """Return each country's category sets that meet the minimum basket count and support."""
    baskets = count_baskets(
        filter_basket_lines(sales, categories, period), categories, ["country"]
    )
    itemsets = find_frequent_itemsets(
        baskets, ["country"], len(categories), min_baskets, min_support
    )
    aliases = F.filter(
        categories.alias_array, lambda _, bit: F.bit_get("itemset", bit) == 1
    )
    return itemsets.select(
        "country",
        F.array_join(aliases, "+").alias("category_set"),
        F.bit_count("itemset").alias("set_size"),
        F.col("support").alias("basket_count"),
        F.expr("100 * support / total AS support_pct"),
    )


def frequent_category_sets(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find the category sets frequently invoiced together in the last twelve months."""
    inputs = Inputs(spark, input_dir)
    return find_frequent_category_sets(
        inputs.sales, inputs.categories, run.last_months(12)
    )
