"""Category mix: each category's share of a dealer's sales versus the country benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.functions.columns import quoted
from channelkpi.functions.numbers import (
    as_percent,
    money_sum,
    safe_divide,
    round_ratio_sum,
)
from channelkpi.operators.joins import prepare_skew_join_lookup
from channelkpi.operators.reshape import collect_map, collect_ordered, spread
from channelkpi.session import materialize
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.schemas import MIX_METRIC_COLUMNS
from channelkpi.sources.store import Store

TABLE = "category_mix"
WIDE_TABLE = "category_mix_wide"


def compare_mix(
    sales: DataFrame, categories: Categories, run: Run, period: Period | None = None
) -> DataFrame:
    """Return the dealer share, country share and gap per country, dealer and configured category.

    Categories with no sales are included. The benchmark is the country's total sales, including
    the dealer's own, so a positive gap means the dealer under-sells that category. The period
    defaults to the last twelve full months.
    """
    period = period or run.last_months(12)
    dealer_totals = materialize(
        sales.filter(period.holds() & run.in_regions() & categories.lists())
        .filter("country IS NOT NULL AND dealer_code IS NOT NULL")
        .groupBy("country", "dealer_code", "aftersales_category")
        .agg(money_sum("amount").alias("amount"))
        .groupBy("country", "dealer_code")
        .agg(
            collect_map("aftersales_category", "amount").alias("dealer_sales"),
            money_sum("amount").alias("dealer_total"),
        )
    )
    country_totals = (
        dealer_totals.selectExpr("country", "explode(dealer_sales) AS (label, amount)")
        .groupBy("country", "label")
        .agg(money_sum("amount").alias("amount"))
        .groupBy("country")
        .agg(
            collect_map("label", "amount").alias("country_sales"),
            money_sum("amount").alias("country_total"),
        )
    )
    exploded_categories = F.explode(
        F.map_from_arrays(categories.label_array, categories.alias_array)
    )
    shares = {
        f"{level}_share": safe_divide(
            f"coalesce({level}_sales[aftersales_category], 0)", f"{level}_total"
        )
        for level in ("dealer", "country")
    }
    return (
        dealer_totals.join(prepare_skew_join_lookup(country_totals), "country")
        .select("*", exploded_categories.alias("aftersales_category", "category_alias"))
        .withColumns(shares)
        .select(
            "country",
            "dealer_code",
            "aftersales_category",
            "category_alias",
            as_percent("dealer_share", 2).alias("dealer_mix_pct"),
            as_percent("country_share", 2).alias("country_benchmark_mix_pct"),
            as_percent(round_ratio_sum("country_share - dealer_share"), 2).alias(
                "gap_pct"
            ),
        )
    )


def pivot_mix(mix: DataFrame, categories: Categories) -> DataFrame:
    """Pivot `compare_mix` output to one row per country and dealer, with a struct per alias."""
    return (
        mix.groupBy("country", "dealer_code")
        .agg(
            collect_ordered(F.struct(*MIX_METRIC_COLUMNS), categories.index()).alias(
                "_cells"
            )
        )
        .transform(spread, "_cells", categories.aliases)
        .drop("_cells")
    )


def unpivot_mix(wide_df: DataFrame, categories: Categories) -> DataFrame:
    """Unpivot `pivot_mix` output back to long format."""
    category_structs = F.arrays_zip(
        categories.label_array.alias("aftersales_category"),
        categories.alias_array.alias("category_alias"),
        F.array(*map(quoted, categories.aliases)).alias("cell"),
    )
    return wide_df.select(
        "country", "dealer_code", F.inline(category_structs)
    ).selectExpr("* EXCEPT (cell)", "cell.*")


def category_mix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    period: Period | None = None,
) -> DataFrame:
    """Compare each dealer's category mix with its country's, and write long and wide tables."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    mix = store.replace(
        TABLE, compare_mix(inputs.sales, inputs.categories, run, period)
    )
    store.replace(WIDE_TABLE, pivot_mix(mix, inputs.categories))
    store.commit(mix_run=run.name)
    return mix


def load_category_mix(inputs: Inputs, run: Run, tables_dir: str | None) -> DataFrame:
    """Read this run's `category_mix` output from ``tables_dir``, or recompute it if absent."""
    store = Store(inputs.spark, tables_dir)
    if store.notes.get("mix_run") == run.name:
        return store.read(TABLE)
    return compare_mix(inputs.sales, inputs.categories, run)
