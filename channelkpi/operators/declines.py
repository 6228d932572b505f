"""Sustained-decline detection, shared by the sales and customer KPIs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.functions.numbers import (
    format_fixed_point,
    safe_divide,
    round_ratio_sum,
)

# A series is evaluated over this many month-over-month steps, of which at least two must decline.
NUM_STEPS = 3
MIN_DECLINING_STEPS = 2


def is_decline(previous: str, current: str) -> Column:
    """Return whether ``previous`` is positive and ``current`` is lower."""
    return F.expr(f"{previous} > 0 AND {current} < {previous}")


def with_decline(frame: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add decline metrics for the time series in the ``series`` columns, ordered oldest first.

    Adds ``declining_steps`` and ``mean_drop``, the mean relative drop of those steps as a decimal
    fraction (null if too few steps decline). The declining steps need not be consecutive.
    """
    steps = [
        (is_decline(a, b), safe_divide(f"{a} - {b}", a)) for a, b in pairwise(series)
    ]
    decline_count = sum(declined.cast("int") for declined, _ in steps)
    total_drop = sum(F.when(declined, drop).otherwise(0) for declined, drop in steps)
    declining_steps = F.col("declining_steps")
    return frame.withColumn("declining_steps", decline_count).withColumn(
        "mean_drop",
        F.when(
            declining_steps >= MIN_DECLINING_STEPS,
            round_ratio_sum(total_drop / declining_steps),
        ),
    )


def format_mean_drop(label: Column) -> Column:
    """Write ``mean_drop`` as in ``Filters: 35.00%``; null without a sustained decline."""
    return F.concat(
        label,
        F.lit(": "),
        format_fixed_point("round(mean_drop, 4) * 100", 2),
        F.lit("%"),
    )
