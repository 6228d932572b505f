"""Join and union helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.functions.columns import Expression, to_column
from channelkpi.session import write_parquet

# Row limit for `broadcast_if_small`, equivalent to a few tens of megabytes per executor.
MAX_BROADCAST_KEYS = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows that match the materialized ``keys`` on all its columns, using null-safe equality.

    Small key sets are broadcast to avoid shuffling the rows, which may be much wider.
    """
    return join_null_safe(rows, broadcast_if_small(keys), keys.columns, "left_anti")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized ``keys`` unless they exceed the row limit."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def prepare_skew_join_lookup(table: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it to rows whose join key may be skewed.

    Joined directly, an aggregate has no known size, and Spark cannot split the join's skewed
    partitions. Once written to shared storage, it is broadcast if its files are within Spark's
    broadcast threshold, and otherwise goes through a shuffle join whose skew Spark can handle.
    """
    return write_parquet(table)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def global_aggregate(frame: DataFrame, aggregate: Expression) -> Column:
    """Return an aggregate of the whole DataFrame as a scalar subquery, usable on any row."""
    return frame.agg(to_column(aggregate)).scalar()
