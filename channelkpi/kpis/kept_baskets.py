"""Incrementally maintained basket pair counts over a rolling twelve-month window.

An invoice is a single basket even if its lines span several deliveries or months, so counts are
not additive across deliveries. Instead, each changed invoice's previous basket is retracted from
the counts and its current basket is added. Unchanged invoices are not recounted.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.config import Run, shift_month_start
from channelkpi.kpis.baskets import LOOKBACK_MONTHS, count_pairs_by_dealer
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Months, Store

INVOICES_TABLE = "invoices"

# Store metadata entry that maps each month to the latest delivery that appended invoices to it.
_DELIVERIES_TABLE = "invoice_deliveries"
_PAIRS_TABLE_PREFIX = "basket_pairs_"

_DEALER_KEYS = ["country", "dealer_code"]
_INVOICE_KEYS = [*_DEALER_KEYS, "invoice_number"]


def append_invoices(
    store: Store, sales: DataFrame, category_bit: Column, months: Months | None
) -> DataFrame:
    """Append and return a delivery's invoices, whose lines fall in ``months`` (any month if None).

    ``category_bit`` encodes a line's category, or is null. Stored invoices are not read or rewritten.
    """
    delivery_by_month = store.notes.get(_DELIVERIES_TABLE, {})
    delivery_id = max(delivery_by_month.values(), default=0) + 1
    invoices = (
        sales.filter("invoice_date IS NOT NULL")
        .groupBy(*_INVOICE_KEYS, "region", "sales_month")
        .agg(
            F.bit_or(category_bit).alias("items"), F.lit(delivery_id).alias("delivery")
        )
    )
    appended_df = store.append(
        INVOICES_TABLE, invoices, by_month=True, keys=["dealer_code"], rebalance=False
    )
    affected_months = (
        store.months(INVOICES_TABLE) if months is None else filter(None, months)
    )
    store.notes[_DELIVERIES_TABLE] = delivery_by_month | {
        str(month): delivery_id for month in affected_months
    }
    return appended_df


@dataclass(frozen=True)
class _InvoiceScope:
    """The invoice rows covered by pair counts: a twelve-month window, up to a delivery watermark."""

    first_month: date
    delivery: int

    @classmethod
    def noted(cls, store: Store, table: str) -> _InvoiceScope:
        first_month, delivery = store.notes[table]
        return cls(date.fromisoformat(first_month), delivery)

    @property
    def months(self) -> set[date]:
        return {
            shift_month_start(self.first_month, offset)
            for offset in range(LOOKBACK_MONTHS)
        }

    def holds(self) -> Column:
        last_month = max(self.months)
        in_window = F.col("sales_month").between(self.first_month, last_month)
        return in_window & (F.col("delivery") <= self.delivery)


def drop_invoices(store: Store, months: Months) -> None:
    """Drop the invoices in ``months`` and invalidate dependent pair counts, forcing a full recompute."""
    store.drop_months(INVOICES_TABLE, months)
    for table in [name for name in store.notes if name.startswith(_PAIRS_TABLE_PREFIX)]:
        if _InvoiceScope.noted(store, table).months.intersection(months):
            del store.notes[table]


def refresh_pair_counts(store: Store, num_categories: int, run: Run) -> DataFrame:
    """Update and return the run's stored pair counts, equivalent to `count_pairs`. The caller must commit.

    Counts are stored separately for each set of regions. They are reused as is when the
    twelve-month window has neither moved nor received new lines, as on most days.
    """
    table = _PAIRS_TABLE_PREFIX + run.regions_name
    delivery_by_month = store.notes.get(_DELIVERIES_TABLE, {})
    new_scope = _InvoiceScope(
        run.month(LOOKBACK_MONTHS), max(delivery_by_month.values(), default=0)
    )
    if table not in store.notes:
        grouped_by_invoice = _read_basket_rows(store, new_scope.months, run).groupBy(
            *_INVOICE_KEYS
        )
        baskets = grouped_by_invoice.agg(
            F.bit_or("items").alias("items"), F.lit(1).alias("weight")
        )
        store.replace(table, _pairs(baskets, num_categories))
    else:
        old_scope = _InvoiceScope.noted(store, table)
        updated_months = {
            m
            for m in new_scope.months
            if delivery_by_month.get(str(m), 0) > old_scope.delivery
        }
        if changed_months := updated_months | (new_scope.months ^ old_scope.months):
            deltas = _pairs(
                _compute_basket_deltas(
                    store, changed_months, old_scope, new_scope, run
                ),
                num_categories,
            )
            store.replace(
                table,
                _sum_pair_counts(store.read(table).unionByName(deltas), num_categories),
            )
    store.notes[table] = [str(new_scope.first_month), new_scope.delivery]
    return store.read(table)


def _read_basket_rows(store: Store, months: Months, run: Run) -> DataFrame:
    return (
        store.read(INVOICES_TABLE, months)
        .filter(run.in_regions())
        .dropna(subset=[*_INVOICE_KEYS, "items"])
    )


def _compute_basket_deltas(
    store: Store,
    months: Months,
    old_scope: _InvoiceScope,
    new_scope: _InvoiceScope,
    run: Run,
) -> DataFrame:
    """Return two rows per changed invoice: its old ``items`` with ``weight`` -1 and its new with +1."""
    changed_rows = _read_basket_rows(store, months, run).filter(
        old_scope.holds() != new_scope.holds()
    )
    changed_keys = store.stage(changed_rows.select(*_INVOICE_KEYS).distinct())
    basket_rows = _read_basket_rows(store, old_scope.months | new_scope.months, run)
    old_items, new_items = (
        F.bit_or(F.when(scope.holds(), F.col("items")))
        for scope in (old_scope, new_scope)
    )
    return (
        Keys(changed_keys.select("dealer_code"))
        .pick(basket_rows)
        .join(changed_keys, _INVOICE_KEYS, "left_semi")
        .groupBy(*_INVOICE_KEYS)
        .agg(old_items.alias("former"), new_items.alias("present"))
        .selectExpr(
            *_DEALER_KEYS, "stack(2, former, -1, present, 1) AS (items, weight)"
        )
    )


def _pairs(baskets: DataFrame, num_categories: int) -> DataFrame:
    basket_weights = baskets.groupBy(*_DEALER_KEYS, "items").agg(
        F.sum("weight").alias("weight")
    )
    return count_pairs_by_dealer(basket_weights.filter("weight != 0"), num_categories)


def _sum_pair_counts(pairs: DataFrame, num_categories: int) -> DataFrame:
    """Sum pair counts and drop categories that no longer appear in any of a dealer's baskets."""
    sums_sql = ", ".join(f"sum(together[{index}])" for index in range(num_categories))
    totals = pairs.groupBy(*_DEALER_KEYS, "item").agg(
        F.expr(f"array({sums_sql}) AS together")
    )
    return totals.filter("together[item] > 0")
