"""Exact, skew-tolerant ranks, ntiles, medians and running maxima.

A window function sorts each window partition in a single task, which fails when one country or
dealer has a third of the rows. These operators instead range-partition the rows into similarly
sized partitions, regardless of group boundaries. Each partition is processed independently, and a
small summary table with one row per group and partition supplies the cross-partition state.

Sort orders are lists of column names as accepted by `build_sort_keys`, and should break all ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelkpi.functions.columns import build_sql_comparator, build_sort_keys
from channelkpi.operators.joins import join_null_safe
from channelkpi.session import materialize


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "list_rank",
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and rank them from 1.

    Spark also applies the limit before the shuffle, so each task sends at most ``limit`` rows
    for a hot key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*build_sort_keys(order_by))
    )
    return frame.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit:d}")


def first_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_per_group(frame, keys, order_by, 1, "_place").drop("_place")


def top_rows(
    frame: DataFrame,
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "list_rank",
    from_end: bool = False,
) -> DataFrame:
    """Keep the first or last ``limit`` rows of the whole DataFrame and rank them from that end.

    Each task emits its local top ``limit`` rows, and the final rows are ranked in a single array.
    """
    top_n = frame.orderBy(*build_sort_keys(order_by, from_end)).limit(limit)
    sorted_rows = f"array_sort(collect_list(struct(*)), {build_sql_comparator(order_by, from_end)})"
    return (
        top_n.selectExpr(f"{sorted_rows} AS leaders")
        .selectExpr("posexplode(leaders) AS (place, leader)")
        .selectExpr("leader.*", f"place + 1 AS {rank_col}")
    )


def with_rank(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, optionally, the group size as ``size_col``.

    With no ``keys`` the whole DataFrame is one group. The input is evaluated eagerly.
    """
    size_col = size_col or "_size"
    partitioned = _range_partition(frame, keys, order_by)
    offsets = _compute_rank_offsets(partitioned, keys).withColumnRenamed(
        "_size", size_col
    )
    return (
        join_null_safe(partitioned, offsets, [*keys, "_slice"])
        .withColumn(rank_col, F.expr("_serial + _offset"))
        .drop("_slice", "_serial", "_offset", "_size")
    )


def _compute_rank_offsets(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, per group and partition, the group size and the offset from row id to rank."""
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_rows").over(group_window.orderBy("_slice"))
    return (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_serial) AS _last_serial"))
        .select(
            *keys,
            "_slice",
            (cumulative_count - F.col("_last_serial")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )


def with_ntile(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    n_tiles: int = 3,
) -> DataFrame:
    """Split each group into ``n_tiles`` equal buckets, with earlier ones taking the remainder."""
    base_size = f"(_count div {n_tiles:d})"
    remainder = f"(_count % {n_tiles:d})"
    tile_index = (
        f"CASE WHEN _place <= {remainder} * ({base_size} + 1) THEN (_place - 1) div ({base_size} + 1) "
        f"ELSE (_place - 1 - {remainder}) div {base_size} END"
    )
    return (
        with_rank(frame, keys, order_by, "_place", "_count")
        .withColumn(output_col, F.expr(f"CAST(1 + {tile_index} AS int)"))
        .drop("_place", "_count")
    )


def with_median_flag(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Flag the one or two middle rows of each group; their mean is the exact median."""
    return (
        with_rank(frame, keys, order_by, "_place", "_count")
        .withColumn(output_col, F.expr("2 * _place BETWEEN _count AND _count + 2"))
        .drop("_place", "_count")
    )


def with_running_max(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Replace each of ``columns`` with its running maximum within the group.

    Applied to a time-ordered union of probe rows and events, this implements an as-of join.
    """
    partitioned = _range_partition(frame, keys, order_by)
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[F.max(name).alias(name) for name in columns])
        .select(
            *keys,
            "_slice",
            *[F.max(c).over(preceding).alias(f"_carried_{c}") for c in columns],
        )
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy("_serial")
    return (
        join_null_safe(partitioned, preceding_max, [*keys, "_slice"])
        .withColumns(
            {
                c: F.greatest(F.max(c).over(running_window), f"_carried_{c}")
                for c in columns
            }
        )
        .select(*frame.columns)
    )


def _range_partition(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition id and a sequential row id within it.

    Partition boundaries are sampled. Checkpointing fixes them, so that all downstream readers,
    including tasks retried after an executor is lost, see the same ids.
    """
    sort_keys = build_sort_keys([*keys, *order_by])
    return materialize(
        frame.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
