"""Money and percentage arithmetic with deterministic rounding.

Rounded percentages determine tiers and alerts, so floating-point error must never change how a
tie is rounded. Monetary amounts are therefore summed and divided as decimals, rounded half away
from zero, and only then cast to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelkpi.functions.columns import Expression, to_column

MONEY_SUM_TYPE = "decimal(28,4)"

# Holds values up to 10^16. Spark keeps a scale of 18 when dividing two values of this type.
_OPERAND_TYPE = "decimal(20,4)"
_RATIO_SUM_SCALE = 14


def money_sum(value: Expression) -> Column:
    """Sum monetary amounts, returning 0 for no values. Re-aggregating preserves the type."""
    return F.coalesce(F.sum(to_column(value)), F.lit(0)).cast(MONEY_SUM_TYPE)


def round_to_cents(value: Expression) -> Column:
    """Round a monetary amount to two decimal places."""
    return to_column(value).cast("decimal(28,2)")


def round_to_euros(value: Expression) -> Column:
    """Round a monetary amount to the nearest integer."""
    return F.round(to_column(value)).cast("bigint")


def format_fixed_point(value: Expression, scale: int) -> Column:
    """Format a decimal or integer as a string with exactly ``scale`` decimal places."""
    return to_column(value).cast(f"decimal(30,{scale})").cast("string")


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Divide to 18 decimal places, returning null for a zero denominator."""
    return F.try_divide(
        to_column(numerator).cast(_OPERAND_TYPE),
        to_column(denominator).cast(_OPERAND_TYPE),
    )


def round_ratio_sum(value: Expression) -> Column:
    """Round off accumulated error in a sum of ratios, so that 1/3 + 1/6 is exactly 0.5."""
    return F.round(to_column(value), _RATIO_SUM_SCALE)


def as_percent(fraction: Expression, scale: int) -> Column:
    """Convert a decimal fraction to a percentage with ``scale`` decimal places, as a double."""
    return (F.round(to_column(fraction), scale + 2) * 100).cast("double")


def percent(part: Expression, total: Expression, scale: int) -> Column:
    """Return ``100 * part / total``, rounded; null when ``total`` is 0."""
    return as_percent(safe_divide(part, total), scale)


def percent_change(current: Expression, base: Expression, scale: int) -> Column:
    """Return ``100 * (current - base) / base``, rounded; null when ``base`` is 0."""
    base = to_column(base)
    return percent(to_column(current) - base, base, scale)


def count_percent(part: Expression, total: Expression) -> Column:
    """Return ``100 * part / total`` to two decimal places for non-negative integers.

    Much cheaper than `percent`. Scaling before the single division makes every rounding tie
    exactly representable as a double.
    """
    return (
        F.floor(to_column(part).cast("double") * 10_000 / to_column(total) + 0.5) / 100
    )
