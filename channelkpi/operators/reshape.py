"""Helpers for pivoting results from long to wide format as the last step of a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.functions.columns import Expression, quoted, to_column


def collect_map(key: Expression, value: Expression) -> Column:
    """Aggregate a small group with unique keys into a map, skipping null keys."""
    key = to_column(key)
    entry = F.when(key.isNotNull(), F.struct(key, to_column(value)))
    return F.map_from_entries(F.collect_list(entry))


def collect_ordered(value: Expression, *order_by: Expression) -> Column:
    """Aggregate a small group's non-null values into an array, sorted ascending by ``order_by``."""
    value = to_column(value)
    item = F.when(
        value.isNotNull(), F.struct(*map(to_column, order_by), value.alias("_value"))
    )
    return F.sort_array(F.collect_list(item)).getField("_value")


def spread(
    frame: DataFrame, array: str, names: Sequence[str], field: str | None = None
) -> DataFrame:
    """Append one column per element of the ``array`` column, optionally extracting ``field``."""
    field_suffix = f".{field}" if field else ""
    select_exprs = [
        f"{array}[{index}]{field_suffix} AS {quoted(name)}"
        for index, name in enumerate(names)
    ]
    return frame.selectExpr("*", *select_exprs)
