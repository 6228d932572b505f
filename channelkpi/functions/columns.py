"""Helpers for building column expressions and sort orders."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def to_column(value: Expression) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape and backtick-quote a data-derived column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def timestamp(value: date) -> Column:
    """Return a date or datetime as a ``timestamp_ntz`` literal, unaffected by time zone settings."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def build_sort_keys(order_by: Sequence[str], reverse: bool = False) -> list[Column]:
    """Convert column names such as ``["-sales", "dealer_code"]`` into sort keys.

    A leading minus means descending. Nulls sort last in both directions. ``reverse`` inverts the
    entire ordering, so nulls sort first.
    """
    asc, desc = (
        (F.desc_nulls_first, F.asc_nulls_first)
        if reverse
        else (F.asc_nulls_last, F.desc_nulls_last)
    )
    return [desc(name[1:]) if name.startswith("-") else asc(name) for name in order_by]


def build_sql_comparator(order_by: Sequence[str], reverse: bool = False) -> str:
    """Return a SQL struct comparator for `array_sort` with the ordering of `build_sort_keys`."""
    cases = []
    for key in order_by:
        name = key.removeprefix("-")
        op = ">" if key.startswith("-") else "<"
        a_precedes_b = f"b.{name} IS NULL OR a.{name} {op} b.{name}"
        cases.append(f"WHEN NOT a.{name} <=> b.{name} THEN IF({a_precedes_b}, -1, 1)")
    return f"{'(b, a)' if reverse else '(a, b)'} -> CASE {' '.join(cases)} ELSE 0 END"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def first_match(
    rules: Sequence[tuple[Expression, object]], default: object = None
) -> Column:
    """Return the value of the first ``(condition, value)`` rule whose condition is true."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(to_column(condition), value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(to_column(condition), value)
    return case_expr.otherwise(default)
