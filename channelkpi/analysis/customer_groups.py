"""Connected components of dealers that share customers, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.operators.components import connected_components
from channelkpi.operators.joins import prepare_skew_join_lookup
from channelkpi.session import materialize
from channelkpi.sources.inputs import KNOWN_CUSTOMER_FILTER, Inputs


def group_by_shared_customers(sales: DataFrame, period: Period) -> DataFrame:
    """Return each dealer's group ID (lowest dealer code), group size and shared customer count.

    Each customer's dealers are linked only to the one with the lowest code. This yields the same
    connected components with one edge per dealer instead of one per dealer pair.
    """
    dealer_customers = materialize(
        sales.filter(period.holds())
        .filter("dealer_code != ''")
        .selectExpr(
            "dealer_code",
            f"IF({KNOWN_CUSTOMER_FILTER}, customer_code, NULL) AS customer_code",
        )
        .distinct()
    )
    shared_customers = (
        dealer_customers.groupBy("customer_code")
        .agg(F.min("dealer_code").alias("hub"), F.expr("count(*) AS dealers"))
        .filter("dealers > 1")
    )
    edges = materialize(
        dealer_customers.join(
            prepare_skew_join_lookup(shared_customers), "customer_code", "left"
        )
        .groupBy("dealer_code", "hub")
        .agg(F.count("hub").alias("customers"))
    )
    components = connected_components(edges.selectExpr("dealer_code AS a", "hub AS b"))
    members = materialize(
        edges.groupBy("dealer_code")
        .agg(F.sum("customers").alias("shared_customers"))
        .join(
            components.withColumnRenamed("node", "dealer_code"), "dealer_code", "left"
        )
        .withColumn("component", F.coalesce("component", "dealer_code"))
    )
    groups = members.groupBy("component").agg(
        F.min("dealer_code").alias("group_id"), F.expr("count(*) AS group_size")
    )
    return members.join(prepare_skew_join_lookup(groups), "component").select(
        "dealer_code", "group_id", "group_size", "shared_customers"
    )


def shared_customer_groups(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group the dealers that shared customers in the last twelve months."""
    return group_by_shared_customers(
        Inputs(spark, input_dir).sales, run.last_months(12)
    )
