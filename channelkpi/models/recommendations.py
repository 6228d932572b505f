"""Recommend categories a dealer has never sold, based on dealers with similar product ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.operators.itemsets import compute_co_occurrence
from channelkpi.operators.ranking import top_per_group
from channelkpi.operators.reshape import collect_ordered
from channelkpi.session import materialize
from channelkpi.sources.categories import UNKNOWN_CATEGORY, Categories
from channelkpi.sources.inputs import Inputs

# Pseudo-count added to each category's seller count to down-weight rarely sold categories.
_SHRINKAGE = 10


def _compute_affinities(dealer_itemsets: DataFrame, n_categories: int) -> DataFrame:
    """Compute, per ``candidate``, the smoothed share of each category's sellers that also sell it.

    The result has at most ``n_categories`` rows of ``n_categories`` values for any dealer count.
    """
    return (
        compute_co_occurrence(
            dealer_itemsets.withColumn("weight", F.lit(1)), [], n_categories
        )
        .selectExpr("*", "posexplode(together) AS (candidate, sell_both)")
        .withColumn("share", F.expr(f"sell_both / (together[item] + {_SHRINKAGE})"))
        .groupBy("candidate")
        .agg(collect_ordered("struct(item, share)", "item").alias("affinity"))
    )


def recommend_categories(
    sales: DataFrame, categories: Categories, cutoff: date
) -> DataFrame:
    """Score and rank the categories that a dealer had not sold before ``cutoff``.

    Uses item-based collaborative filtering: the score is the candidate's mean affinity with the
    categories the dealer already sold. ``taken_up`` flags whether the dealer has sold it since.
    """
    category_bit = categories.bit()
    dealer_itemsets = materialize(
        sales.filter(
            "dealer_code IS NOT NULL AND invoice_date IS NOT NULL AND amount > 0"
        )
        .filter(categories.lists() & (F.col("aftersales_category") != UNKNOWN_CATEGORY))
        .groupBy("dealer_code")
        .agg(
            F.bit_or(F.when(F.col("invoice_date") < cutoff, category_bit)).alias(
                "items"
            ),
            F.bit_or(category_bit).alias("ever"),
        )
        .filter("items IS NOT NULL")
    )
    affinity_sum = "aggregate(affinity, 0D, (sum, other) -> sum + other.share * bit_get(items, other.item))"
    scored = (
        dealer_itemsets.select(
            "*", F.posexplode(categories.label_array).alias("candidate", "label")
        )
        .filter(f"bit_get(items, candidate) = 0 AND label != '{UNKNOWN_CATEGORY}'")
        .join(
            F.broadcast(_compute_affinities(dealer_itemsets, len(categories))),
            "candidate",
            "left",
        )
        .selectExpr(
            "dealer_code",
            "label AS aftersales_category",
            "bit_get(ever, candidate) = 1 AS taken_up",
            f"coalesce({affinity_sum} / bit_count(items), 0) AS score",
            "candidate",
        )
    )
    ranked = top_per_group(
        scored, ["dealer_code"], ["-score", "candidate"], len(categories)
    )
    return ranked.drop("candidate")


def category_recommendations(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Recommend new categories as of three full months ago, and flag those adopted since."""
    inputs = Inputs(spark, input_dir)
    return recommend_categories(inputs.sales, inputs.categories, run.month(3))
