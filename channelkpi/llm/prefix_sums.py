"""Compute global running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelkpi.session import write_parquet


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each integer column in ``value_cols``, named by its keyword.

    Rows are range-partitioned by ``order_by`` and materialized, so task retries cannot change the
    sampled partition bounds. Only one row of totals per partition is collected. ``df`` is evaluated
    twice, so it should be cheap to compute, and ``order_by`` should have no ties.
    """
    partitioned_df = write_parquet(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    sum_exprs = [F.sum(value_col).alias(name) for name, value_col in value_cols.items()]
    totals = {
        row["_slice"]: row
        for row in partitioned_df.groupBy("_slice").agg(*sum_exprs).collect()
    }
    partition_window = Window.partitionBy("_slice").orderBy(*order_by)
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)

    def prefix_sum(name: str) -> Column:
        partition_totals = [
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        ]
        offsets_sql = ", ".join(
            f"{offset:d}L" for offset in accumulate(partition_totals, initial=0)
        )
        return F.expr(f"array({offsets_sql})[_slice]") + F.zeroifnull(
            F.sum(value_cols[name]).over(preceding_window)
        )

    return partitioned_df.withColumns(
        {name: prefix_sum(name) for name in value_cols}
    ).drop("_slice")
