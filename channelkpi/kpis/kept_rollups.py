"""Incremental rollups, persisted across runs so that each run reads only newly arrived lines.

The rollups live in a separate store, in the ``rollups`` directory of the run's output. They cover
all months and regions, so runs for any date or region share them::

    files_of_sellout_lines    manifest of the ingested files
    file_months               line count and checksum per file and month
    sales, places             sums per dealer, geography, month and category; distinct geographies
    customers                 distinct customers per dealer and month
    invoices                  categories per invoice, by month and batch
    customer_counts, invoice_counts, basket_pairs_<regions>    KPI aggregates of the previous two

Each batch is append-only and touches only the months its lines are dated in, however late they
arrive. Distinct counts increase by the customers and invoices that are new to each month. A batch
is committed together with its manifest, so reruns and restarts are idempotent.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.config import Run, shift_month_start
from channelkpi.kpis.customers import TREND_MONTHS, YOY_MONTHS
from channelkpi.kpis.kept_baskets import (
    INVOICES_TABLE,
    append_invoices,
    refresh_pair_counts,
    drop_invoices,
)
from channelkpi.kpis.rollups import Rollups
from channelkpi.operators.joins import join_null_safe
from channelkpi.session import run_concurrently
from channelkpi.sources.file_months import FileMonthManifest, MonthChanges
from channelkpi.sources.inputs import (
    Inputs,
    in_months,
    enrich_sales_lines,
    summed_by_month,
)
from channelkpi.sources.intake import Delivery
from channelkpi.sources.layouts import Keys
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS
from channelkpi.sources.store import Months, Store, collect_months

log = logging.getLogger(__name__)

T = TypeVar("T")

ROLLUPS_DIR = "rollups"
SALES_TABLE = "sales"
GEOGRAPHIES_TABLE = "places"
CUSTOMERS_TABLE = "customers"
CUSTOMER_COUNTS_TABLE = "customer_counts"
INVOICE_COUNTS_TABLE = "invoice_counts"

_LINES_TABLE = "sellout_lines"


def open_rollups(inputs: Inputs, store: Store, run: Run) -> Rollups:
    """Return the incremental rollups under ``store``, falling back to single-run rollups.

    Catalog tables and filtered inputs have no file manifest, and a scratch store does not persist
    across runs. The fallback also applies if the lines or categories are unusable, so that only
    the KPIs that depend on them fail and the persisted rollups stay intact.
    """
    if inputs.is_plain_files(_LINES_TABLE) and not store.is_scratch:
        try:
            return IncrementalRollups(inputs, f"{store.path}/{ROLLUPS_DIR}")
        except Exception as error:
            log.warning("This run does without the kept roll-ups: %s", error)
    return Rollups(inputs, run)


class IncrementalRollups(Rollups):
    """Rollups persisted at ``path``, each of which ingests the new lines on first access.

    Individual lines cannot be retracted from a sum, so if an ingested file is rewritten or deleted,
    the months whose lines changed are rebuilt from the current files. Compacting or splitting files
    triggers no rebuild. A change to the categories or synonyms triggers a full rebuild.
    """

    def __init__(self, inputs: Inputs, path: str) -> None:
        super().__init__(inputs)
        self.store = store = Store(inputs.spark, path)
        self._name = uuid.uuid4().hex
        self.delivery, self._item = run_concurrently(
            inputs.spark,
            lambda: Delivery(store, inputs, _LINES_TABLE),
            lambda: F.when(inputs.categories.lists(), inputs.categories.bit()),
        )
        category_config = {
            "categories": list(inputs.categories.labels),
            "synonyms": inputs.synonyms,
        }
        if store.notes.get("reading", category_config) != category_config:
            log.warning(
                "The categories or synonyms have changed, so all lines are read again"
            )
            store.clear()
            self.delivery = Delivery(store, inputs, _LINES_TABLE)
        self._is_first = "reading" not in store.notes
        store.notes["reading"] = category_config
        self._new = enrich_sales_lines(self.delivery.rows, inputs.synonyms)
        self._was_used = False
        self._restated: Months = []
        self._file_months = FileMonthManifest(store, self.delivery)
        if self.delivery.withdrawn:
            self._restate(self._file_months.changes())
        self._earlier = store.as_of_now()

    def monthly_sales(self) -> DataFrame:
        """Read the monthly sales totals. Date filters skip the rows of excluded months."""
        self._take_in(self._add_sales)
        return self._once(self._all_sums)

    def geographies(self) -> DataFrame:
        """Read the distinct dealer geographies."""
        self._take_in(self._add_places)
        return self.store.read(GEOGRAPHIES_TABLE)

    def reporting_month(self, run: Run) -> date:
        """Derive the reporting month from the stored month partitions."""
        self._take_in(self._add_sales)
        return shift_month_start(
            max(self.store.months(SALES_TABLE), default=run.run_date), -1
        )

    def monthly_customers(self, run: Run) -> DataFrame:
        """Read the customer counts for the trend and year-over-year months."""
        self._take_in(self._count_customers)
        return self.store.read(
            CUSTOMER_COUNTS_TABLE, [*map(run.month, TREND_MONTHS | YOY_MONTHS)]
        )

    def monthly_invoices(self, run: Run, reporting_month: date) -> DataFrame:
        """Read the invoice counts."""
        self._take_in(self._count_invoices)
        return self.store.read(INVOICE_COUNTS_TABLE)

    def basket_pairs(self, run: Run) -> DataFrame:
        """Refresh and return the pair counts for the run's regions."""
        self._take_in(self._add_invoices)
        return refresh_pair_counts(self.store, len(self.inputs.categories), run)

    def catch_up(self) -> None:
        """Ingest the current batch into all rollups and commit."""
        run_concurrently(
            self.store.spark,
            lambda: self._take_in(self._add_places),
            lambda: self._take_in(self._count_customers),
            lambda: self._take_in(self._count_invoices),
            lambda: self._take_in(self._record_file_months, self.delivery.record),
        )
        self.store.commit()

    def keep(self) -> None:
        """Call `catch_up` if any rollup was accessed. This also commits the pair counts."""
        if self._was_used:
            self.catch_up()

    def _restate(self, changes: MonthChanges) -> None:
        """Drop and reprocess the restated months, skipping lines that only moved between files."""
        self._new = self._new.filter(in_months(changes.grown))
        if months := changes.restated:
            for table in (
                SALES_TABLE,
                CUSTOMERS_TABLE,
                CUSTOMER_COUNTS_TABLE,
                INVOICE_COUNTS_TABLE,
            ):
                self.store.drop_months(table, months)
            drop_invoices(self.store, months)
            lines = enrich_sales_lines(self.delivery.all_rows(), self.inputs.synonyms)
            self._new, self._restated = (
                lines.filter(in_months(months)).union(self._new),
                months,
            )

    def _take_in(self, *steps: Callable[[], object]) -> None:
        self._was_used = True
        for step in () if self.delivery.is_empty else steps:
            self._once(step)

    def _once(self, step: Callable[[], T]) -> T:
        """Run and memoize ``step``. Each step modifies one table, so a failure is safe to retry."""
        return self.inputs.once(f"{self._name} {step.__name__}", step)

    def _all_sums(self) -> DataFrame:
        return self.store.read(SALES_TABLE)

    def _extent(self) -> DataFrame:
        return self.store.stage(
            self._new.select("dealer_code", "sales_month").distinct()
        )

    def _months(self) -> Months:
        return collect_months(self._once(self._extent))

    def _dealers(self) -> Keys:
        return Keys(self._once(self._extent).select("dealer_code"))

    def _unseen(self, table: str, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and drop the rows that earlier batches already wrote to ``table``."""
        if self._is_first:
            return df.distinct()
        df = self.store.stage(df.distinct())
        existing = self._once(self._dealers).pick(
            self._earlier.read(table, self._once(self._months))
        )
        duplicates = join_null_safe(
            existing.select(*df.columns), df, df.columns, "left_semi"
        )
        return join_null_safe(df, duplicates, df.columns, "left_anti")

    def _record_file_months(self) -> None:
        self._file_months.record()

    def _add_sales(self) -> DataFrame:
        totals = summed_by_month(self._new)
        return self.store.append(
            SALES_TABLE, totals, by_month=True, fold=summed_by_month, rebalance=False
        )

    def _add_places(self) -> None:
        new_sales = self._once(self._add_sales)
        keys = ["dealer_code", *GEOGRAPHY_COLUMNS]
        if self._restated:
            self.store.replace(
                GEOGRAPHIES_TABLE,
                self.store.read(SALES_TABLE).select(*keys).distinct(),
                keys=keys,
            )
        else:
            self.store.insert_new(
                GEOGRAPHIES_TABLE, new_sales.select(*keys).distinct(), keys
            )

    def _add_customers(self) -> DataFrame:
        dated_lines = self._new.filter("invoice_date IS NOT NULL")
        new_customers = self._unseen(
            CUSTOMERS_TABLE,
            dated_lines.select("dealer_code", "sales_month", "customer_code"),
        )
        return self.store.append(
            CUSTOMERS_TABLE,
            new_customers,
            by_month=True,
            keys=["dealer_code"],
            rebalance=False,
        )

    def _count_customers(self) -> None:
        self._add_counts(
            CUSTOMER_COUNTS_TABLE, self._once(self._add_customers), "customers"
        )

    def _add_invoices(self) -> DataFrame:
        months = None if self._is_first else self._once(self._months)
        return append_invoices(self.store, self._new, self._item, months)

    def _count_invoices(self) -> None:
        batch_invoices = self._once(self._add_invoices)
        invoice_keys = batch_invoices.select(
            "country", "dealer_code", "sales_month", "invoice_number"
        )
        self._add_counts(
            INVOICE_COUNTS_TABLE, self._unseen(INVOICES_TABLE, invoice_keys), "invoices"
        )

    def _add_counts(self, table: str, new_rows: DataFrame, name: str) -> None:
        """Append counts of the last column of ``new_rows``, grouped by its other columns."""
        *group_cols, id_col = new_rows.columns

        def merge_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy(*group_cols).agg(F.sum(name).alias(name))

        counts = new_rows.groupBy(*group_cols).agg(F.count(id_col).alias(name))
        self.store.append(
            table, counts, by_month=True, fold=merge_counts, rebalance=False
        )
