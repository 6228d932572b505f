"""Co-occurrence counting and frequent itemset mining on small sets encoded as bitmasks.

Both operators expect a bigint column ``items``, with one bit per member of the set, and a
``weight`` column with the number of times the set occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.operators.joins import prepare_skew_join_lookup, union_all
from channelkpi.session import materialize


def explode_items(
    transactions: DataFrame, n_items: int, mask_col: str = "items"
) -> DataFrame:
    """Explode each row into one row per bit set in ``mask_col``, with the bit index as ``item``."""
    return transactions.selectExpr(
        "*", f"explode(sequence(0, {n_items - 1:d})) AS item"
    ).filter(f"bit_get({mask_col}, item) = 1")


def compute_co_occurrence(
    transactions: DataFrame, keys: Sequence[str], n_items: int
) -> DataFrame:
    """Return one row per group and observed ``item``, with the co-occurrence array ``together``.

    ``together[other]`` is the total weight of the transactions containing both items, so
    ``together[item]`` is the total weight of all transactions containing the item.
    """
    sums = ", ".join(
        f"sum(weight * bit_get(items, {other}))" for other in range(n_items)
    )
    return (
        explode_items(transactions, n_items)
        .groupBy(*keys, "item")
        .agg(F.expr(f"array({sums}) AS together"))
    )


def find_frequent_itemsets(
    transactions: DataFrame,
    keys: Sequence[str],
    n_items: int,
    min_weight: int,
    min_share: float,
) -> DataFrame:
    """Find every ``itemset``, of any size, whose ``support`` meets both thresholds in its group.

    ``total`` is the group's total weight. Each pass extends the frequent itemsets by one item with
    a higher index than any they contain. Each row keeps only the items that can still be added, and
    rows that match on those are merged, so the data shrinks as the itemsets grow. Unlike MLlib's
    FP-growth, each group has its own support threshold. Keys must not be null.
    """
    keys = list(keys)
    frontier = materialize(
        transactions.selectExpr(*keys, "0L AS itemset", "items AS rest", "weight")
    )
    totals = prepare_skew_join_lookup(
        frontier.groupBy(*keys).agg(F.sum("weight").alias("total"))
    )
    min_share_decimal = F.lit(str(min_share)).cast("decimal(13,12)")
    results = []
    while True:
        candidates = explode_items(frontier, n_items, "rest").selectExpr(
            *keys,
            "itemset | shiftleft(1L, item) AS itemset",
            "rest & shiftleft(-2L, item) AS rest",
            "weight",
        )
        frequent = prepare_skew_join_lookup(
            candidates.groupBy(*keys, "itemset")
            .agg(F.sum("weight").alias("support"))
            .filter(F.col("support") >= min_weight)
            .join(totals, keys)
            .filter(F.col("support") >= min_share_decimal * F.col("total"))
        )
        results.append(frequent)
        if frequent.isEmpty():
            return union_all(results)
        frontier = materialize(
            candidates.filter("rest != 0")
            .groupBy(*keys, "itemset", "rest")
            .agg(F.sum("weight").alias("weight"))
            .join(frequent, [*keys, "itemset"], "left_semi")
        )
