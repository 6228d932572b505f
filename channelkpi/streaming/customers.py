"""Exact monthly counts of customers, new customers and invoices from streamed invoice lines.

Distinct counts become additive once each batch is deduplicated against earlier ones. The store
therefore keeps the distinct customer and invoice codes per dealer and month, and each batch adds
only the codes not seen before.

State is clustered by dealer and filtered on the batch's dealers, so a batch with few dealers skips
all other dealers' rows. The state is then semi-joined to the batch's keys first, which avoids
shuffling it for small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelkpi.operators.joins import join_null_safe, union_all
from channelkpi.sources.inputs import enrich_sales_lines
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Months, Store, collect_months
from channelkpi.streaming.runner import start_updates

CUSTOMER_COUNTS = "customer_counts"

_MONTHLY_CODES = "sightings"
_FIRST_MONTHS = "first_months"
_DEALER_CODE_KEYS = ["dealer_code", "code"]
_COUNT_COLUMNS = ("customer_count", "new_customers", "invoice_count")


def _sort_by_dealer(rows: DataFrame) -> DataFrame:
    """Sort by dealer, then by ``code`` so that a large dealer can span several files."""
    return rows.sort(*_DEALER_CODE_KEYS)


def _store_new_monthly_codes(
    store: Store, sales: DataFrame, months: Months, dealer_keys: Keys
) -> DataFrame:
    """Append and return the batch's codes not yet seen for their dealer and month."""
    codes_df = sales.unpivot(
        ["dealer_code", "sales_month"],
        ["customer_code", "invoice_number"],
        "kind",
        "code",
    ).distinct()
    if _MONTHLY_CODES in store:
        existing_df = dealer_keys.pick(store.read(_MONTHLY_CODES, months))
        duplicates_df = join_null_safe(
            existing_df, codes_df, codes_df.columns, "left_semi"
        )
        codes_df = join_null_safe(
            codes_df, duplicates_df, codes_df.columns, "left_anti"
        )
    return store.append(
        _MONTHLY_CODES,
        codes_df,
        by_month=True,
        fold=_sort_by_dealer,
        keys=_DEALER_CODE_KEYS,
    )


def _store_first_months(
    store: Store, new_codes_df: DataFrame, dealer_keys: Keys
) -> DataFrame:
    """Append and return customers with a new or earlier first month, with their ``former_month``."""
    earliest_df = (
        new_codes_df.filter("kind = 'customer_code' AND code IS NOT NULL")
        .groupBy(*_DEALER_CODE_KEYS)
        .agg(F.min("sales_month").alias("first_month"))
    )
    existing_df = (
        store.read(_FIRST_MONTHS) if _FIRST_MONTHS in store else earliest_df.limit(0)
    )
    previous_df = (
        dealer_keys.pick(existing_df)
        .join(earliest_df, _DEALER_CODE_KEYS, "left_semi")
        .groupBy(*_DEALER_CODE_KEYS)
        .agg(F.min("first_month").alias("former_month"))
    )
    changed_df = earliest_df.join(previous_df, _DEALER_CODE_KEYS, "left").filter(
        "former_month IS NULL OR first_month < former_month"
    )
    return store.append(
        _FIRST_MONTHS, changed_df, fold=_sort_by_dealer, keys=_DEALER_CODE_KEYS
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS
    ]
    return counts.groupBy("dealer_code", "sales_month").agg(*sum_exprs)


def _update_counts(store: Store, sales: DataFrame) -> None:
    months = collect_months(sales)
    dealer_keys = Keys(sales.select("dealer_code"))
    new_codes_df = _store_new_monthly_codes(store, sales, months, dealer_keys)
    first_months_df = _store_first_months(store, new_codes_df, dealer_keys)
    deltas_df = union_all(
        [
            new_codes_df.selectExpr(
                "dealer_code",
                "sales_month",
                "int(code IS NOT NULL AND kind = 'customer_code') AS customer_count",
                "int(code IS NOT NULL AND kind = 'invoice_number') AS invoice_count",
            ),
            first_months_df.selectExpr(
                "dealer_code", "first_month AS sales_month", "1 AS new_customers"
            ),
            first_months_df.filter("former_month IS NOT NULL").selectExpr(
                "dealer_code", "former_month AS sales_month", "-1 AS new_customers"
            ),
        ]
    )
    store.merge_months(
        CUSTOMER_COUNTS, deltas_df, collect_months(deltas_df), _sum_counts
    )


def start_customer_counts(
    lines: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates the ``customer_counts`` table.

    A late-arriving line can move a customer's first month earlier, which lowers an already
    published new-customer count.
    """
    sales_stream = (
        enrich_sales_lines(lines)
        .filter("dealer_code IS NOT NULL AND invoice_date IS NOT NULL")
        .select("dealer_code", "sales_month", "customer_code", "invoice_number")
    )
    return start_updates(sales_stream, store_dir, _update_counts, every)
