"""Collapse the basket-gap and category-mix KPIs to one row per dealer for a detail screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.kpis.baskets import load_basket_gaps
from channelkpi.kpis.mix import load_category_mix
from channelkpi.operators.joins import global_aggregate
from channelkpi.profiles.entries import to_entries
from channelkpi.session import materialize
from channelkpi.sources.inputs import Inputs


def basket_summary(
    spark: SparkSession,
    input_dir: str,
    run: Run = DEFAULT_RUN,
    tables_dir: str | None = None,
) -> DataFrame:
    """Collect each dealer's co-purchase gaps into an array, largest first, with network totals."""
    gaps_df = load_basket_gaps(Inputs(spark, input_dir), run, tables_dir).filter(
        "dealer_code != ''"
    )
    dealers_df = materialize(to_entries("basket_gaps", gaps_df))
    return dealers_df.select(
        "*",
        global_aggregate(dealers_df, "count(*)").alias("total_dealers"),
        global_aggregate(dealers_df, "sum(size(opportunities))").alias(
            "total_opportunities"
        ),
    )


def mix_summary(
    spark: SparkSession,
    input_dir: str,
    run: Run = DEFAULT_RUN,
    tables_dir: str | None = None,
) -> DataFrame:
    """Collect each dealer's category shares into one array per country it sells in."""
    mix_df = load_category_mix(Inputs(spark, input_dir), run, tables_dir).filter(
        "dealer_code != ''"
    )
    return to_entries("category_mix", mix_df)
