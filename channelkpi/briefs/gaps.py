"""Select each dealer's top category mix and co-purchase gaps to discuss during a visit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.kpis.baskets import load_basket_gaps
from channelkpi.kpis.mix import load_category_mix
from channelkpi.operators.ranking import top_per_group
from channelkpi.operators.reshape import collect_ordered
from channelkpi.profiles.build import non_null_block_names
from channelkpi.session import run_concurrently
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.schemas import MIX_METRIC_COLUMNS


def select_top_mix_gaps(
    mix: DataFrame, categories: Categories, top_n: int = 5, min_benchmark: float = 1.0
) -> DataFrame:
    """Rank a dealer's under-sold categories as opportunities and over-sold ones as risks.

    Categories below ``min_benchmark`` percent of the country's sales are excluded as noise. For a
    dealer in several countries, only the one that sorts last is used, consistent with its profile.
    """
    # A dealer has one row per country and listed category, so window partitions stay small.
    home_country = F.max("country").over(Window.partitionBy("dealer_code"))
    candidates = (
        mix.withColumn("home", home_country)
        .filter("country = home AND gap_pct != 0")
        .filter(F.col("country_benchmark_mix_pct") >= min_benchmark)
        .withColumns(
            {
                "side": F.expr("IF(gap_pct > 0, 'opportunity', 'risk')"),
                "size": F.abs("gap_pct"),
                "place": categories.index(),
            }
        )
    )
    return top_per_group(
        candidates, ["dealer_code", "side"], ["-size", "place"], top_n
    ).select(
        "dealer_code",
        "side",
        "list_rank",
        "aftersales_category",
        "category_alias",
        *MIX_METRIC_COLUMNS,
    )


def select_top_cross_sell(
    gaps: DataFrame, top_n: int = 6, min_baskets: int = 10, min_gap: float = 2.0
) -> DataFrame:
    """Rank each dealer's largest co-purchase gaps that meet the basket count and gap thresholds."""
    candidates = gaps.filter(
        (F.col("dealer_antecedent_baskets") >= min_baskets)
        & (F.col("confidence_gap_pct") >= min_gap)
    )
    order_by = [
        "-confidence_gap_pct",
        "antecedent_category",
        "below_benchmark_category",
        "country",
    ]
    return top_per_group(candidates, ["dealer_code"], order_by, top_n).selectExpr(
        "dealer_code",
        "list_rank",
        "antecedent_category AS when_dealer_orders",
        "below_benchmark_category AS should_also_order",
        "country_confidence_pct AS country_co_order_pct",
        "dealer_confidence_pct AS dealer_co_order_pct",
        "confidence_gap_pct AS co_order_gap_pct",
        "dealer_antecedent_baskets AS dealer_antecedent_orders",
    )


def find_reinforced_opportunities(
    mix_gaps: DataFrame, cross_sell: DataFrame
) -> DataFrame:
    """Return the mix opportunities whose category is also a cross-sell recommendation."""
    recommended_category = F.col("should_also_order").alias("aftersales_category")
    pair_stats = cross_sell.groupBy("dealer_code", recommended_category).agg(
        F.expr("int(count(*)) AS pair_count"),
        F.expr(
            "min_by(struct(when_dealer_orders, co_order_gap_pct), list_rank) AS strongest"
        ),
    )
    lead_rank = F.row_number().over(
        Window.partitionBy("dealer_code").orderBy("list_rank")
    )
    return (
        mix_gaps.filter("side = 'opportunity'")
        .join(pair_stats, ["dealer_code", "aftersales_category"])
        .select(
            "dealer_code",
            "aftersales_category",
            lead_rank.alias("lead_rank"),
            "gap_pct",
            "pair_count",
            "strongest.*",
        )
    )


def with_mix_lists(profiles: DataFrame, categories: Categories) -> DataFrame:
    """Add ``opportunities`` and ``risks`` array columns derived from each profile's mix block."""
    mix = profiles.selectExpr(
        "dealer_code", "kpis.category_mix.country", "inline(kpis.category_mix.shares)"
    )
    gap = F.struct("aftersales_category", "category_alias", *MIX_METRIC_COLUMNS)
    return _with_ranked_lists(
        profiles,
        select_top_mix_gaps(mix, categories),
        opportunities=F.when(F.col("side") == "opportunity", gap),
        risks=F.when(F.col("side") == "risk", gap),
    )


def with_cross_sell(profiles: DataFrame) -> DataFrame:
    """Add a ``cross_sell`` array column derived from each profile's basket block."""
    top_gaps = select_top_cross_sell(
        profiles.selectExpr("dealer_code", "inline(kpis.basket_gaps.opportunities)")
    )
    pair = F.struct(*top_gaps.drop("dealer_code", "list_rank").columns)
    return _with_ranked_lists(profiles, top_gaps, cross_sell=pair)


def _with_ranked_lists(
    profiles: DataFrame, top_gaps: DataFrame, **items: Column
) -> DataFrame:
    """Collect each dealer's non-null ``items`` into arrays ordered by rank, defaulting to empty."""
    agg_exprs = [
        collect_ordered(item, "list_rank").alias(name) for name, item in items.items()
    ]
    joined = profiles.join(
        top_gaps.groupBy("dealer_code").agg(*agg_exprs), "dealer_code", "left"
    )
    return joined.withColumns({name: F.coalesce(name, F.array()) for name in items})


def build_gap_overview(profiles: DataFrame, categories: Categories) -> DataFrame:
    """Summarize each profile's basket analysis period, basket gap count and top gaps."""

    def select_fields(name: str, *fields: str) -> Column:
        return F.arrays_zip(
            *[F.col(name)[field].alias(field) for field in fields]
        ).alias(name)

    return with_mix_lists(with_cross_sell(profiles), categories).select(
        "dealer_code",
        F.size(non_null_block_names()).alias("block_count"),
        F.expr(
            "nvl(array_size(kpis.basket_gaps.opportunities), 0L) AS basket_gap_count"
        ),
        "kpis.basket_gaps.analysis_period_start",
        "kpis.basket_gaps.analysis_period_end_exclusive",
        select_fields(
            "cross_sell", "when_dealer_orders", "should_also_order", "co_order_gap_pct"
        ),
        select_fields("opportunities", "category_alias", "gap_pct"),
        select_fields("risks", "category_alias", "gap_pct"),
    )


def top_mix_gaps(
    spark: SparkSession,
    input_dir: str,
    run: Run = DEFAULT_RUN,
    tables_dir: str | None = None,
) -> DataFrame:
    """Return each dealer's five most under-sold and five most over-concentrated categories."""
    inputs = Inputs(spark, input_dir)
    return select_top_mix_gaps(
        load_category_mix(inputs, run, tables_dir), inputs.categories
    )


def top_cross_sell(
    spark: SparkSession,
    input_dir: str,
    run: Run = DEFAULT_RUN,
    tables_dir: str | None = None,
) -> DataFrame:
    """Return each dealer's top six cross-sell recommendations."""
    return select_top_cross_sell(
        load_basket_gaps(Inputs(spark, input_dir), run, tables_dir)
    )


def reinforced_opportunities(
    spark: SparkSession,
    input_dir: str,
    run: Run = DEFAULT_RUN,
    tables_dir: str | None = None,
) -> DataFrame:
    """Find the categories to pitch first: those that are both mix and cross-sell opportunities."""
    args = (spark, input_dir, run, tables_dir)
    jobs = [partial(top_mix_gaps, *args), partial(top_cross_sell, *args)]
    return find_reinforced_opportunities(*run_concurrently(spark, *jobs))
