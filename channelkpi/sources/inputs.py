"""Access to the input tables and the derived views that most jobs build on."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelkpi.functions.numbers import money_sum
from channelkpi.functions.text import is_blank
from channelkpi.session import (
    materialize,
    create_empty_df,
    partition_count,
    repartition_if_underutilized,
)
from channelkpi.sources.categories import UNKNOWN_CATEGORY, Categories
from channelkpi.sources.files import Folder
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS, SCHEMAS, check_schema

T = TypeVar("T")

# CASH is a placeholder code for all walk-in buyers, so it does not identify a customer.
KNOWN_CUSTOMER_FILTER = "customer_code NOT IN ('', 'CASH')"

_CATALOG_PREFIX = "catalog:"
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

# ID column of each JSON log table. These tables are far more expensive to parse than to read.
_JSON_LOG_ID_COLUMNS = {
    "visit_saves": "save_seq",
    "capture_saves": "save_seq",
    "model_replies": "reply_id",
}


def enrich_sales_lines(
    lines_df: DataFrame, synonyms: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the derived columns shared by all jobs to raw invoice lines. No rows are dropped.

    ``amount`` and ``purchase`` fall back to a secondary column and then to 0. ``sales_month`` is
    the first day of the invoice month, and ``has_invoice`` flags a non-null invoice number. A
    blank category becomes ``Unknown`` and sets ``blank_category``. ``synonyms`` maps known
    misspellings to the canonical label.
    """
    if synonyms:
        lines_df = lines_df.replace(dict(synonyms), subset=["aftersales_category"])
    is_blank_category = is_blank("aftersales_category")
    return lines_df.withColumns(
        {
            "amount": F.expr("coalesce(net_amount, sales_actual, 0)"),
            "purchase": F.expr("coalesce(dealer_landing_price, purchase_actual, 0)"),
            "sales_month": F.trunc("invoice_date", "month"),
            "has_invoice": F.isnotnull("invoice_number"),
            "blank_category": is_blank_category,
            "aftersales_category": F.when(
                is_blank_category, UNKNOWN_CATEGORY
            ).otherwise(F.col("aftersales_category")),
        }
    )


def in_months(months: Collection[date | None]) -> Column:
    """Build a month filter for `enrich_sales_lines` output, with a date range for pushdown."""
    month_literals = [f"DATE'{month}'" for month in sorted(filter(None, months))]
    predicates = ["invoice_date IS NULL" if None in months else "false"]
    if month_literals:
        date_range = f"invoice_date BETWEEN {month_literals[0]} AND last_day({month_literals[-1]})"
        predicates.append(
            f"{date_range} AND sales_month IN ({', '.join(month_literals)})"
        )
    return F.expr(" OR ".join(predicates))


def summed_by_month(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines by dealer, geography, month and category.

    Each group keeps its latest invoice date, so whole-month KPIs can treat it as a single line.
    """
    group_cols = (
        "dealer_code",
        *GEOGRAPHY_COLUMNS,
        "sales_month",
        "aftersales_category",
        "blank_category",
    )
    return sales.groupBy(*group_cols).agg(
        money_sum("amount").alias("amount"),
        money_sum("purchase").alias("purchase"),
        F.max("invoice_date").alias("invoice_date"),
        F.bool_or("has_invoice").alias("has_invoice"),
    )


def aggregate_dealer_geographies(sales: DataFrame) -> DataFrame:
    """Return the line count and invoice date range for each dealer and geography."""
    return sales.groupBy("dealer_code", *GEOGRAPHY_COLUMNS).agg(
        F.expr("count(*) AS line_count"),
        F.expr("min(invoice_date) AS first_date"),
        F.expr("max(invoice_date) AS last_date"),
    )


def deduplicate_dealer_master(dealer_master_df: DataFrame) -> DataFrame:
    """Deduplicate the dealer master by dealer code, taking the maximum of each attribute."""
    attribute_cols = ("dealer_name", "country", "region", "dealer_city")
    return (
        dealer_master_df.filter("dealer_code IS NOT NULL")
        .groupBy("dealer_code")
        .agg(*[F.max(name).alias(name) for name in attribute_cols])
    )


class Inputs:
    """The input tables at ``<folder>/<table>.parquet``, each a Parquet file or directory.

    Set ``folder`` to ``catalog:<database>`` to read that database's tables and views instead.
    ``paths`` overrides individual table locations with a path or ``catalog:<database>.<table>``.
    ``filters`` maps table names to row filters that are applied before jobs see the data.

    Tables are loaded lazily, so a missing table fails only the jobs that need it.
    Instances are thread-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: Mapping[str, str] | None = None,
        synonyms: Mapping[str, str] | None = None,
        filters: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = str(folder)
        self._paths = dict(paths or {})
        self.synonyms = dict(synonyms or {})
        self._filters = dict(filters or {})
        self._built: dict[str, Any] = {}
        self._locks: dict[str, threading.Lock] = {}

    def restricted(self, **filters: Column) -> Inputs:
        """Return a copy with additional row filters applied to the named tables."""
        combined = {
            table: self._filters.get(table, F.lit(True)) & filters[table]
            for table in filters
        }
        return Inputs(
            self.spark,
            self._folder,
            self._paths,
            self.synonyms,
            self._filters | combined,
        )

    def path(self, table: str) -> str:
        """Return a table's location."""
        suffix = (
            f".{table}"
            if self._folder.startswith(_CATALOG_PREFIX)
            else f"/{table}.parquet"
        )
        return self._paths.get(table, self._folder + suffix)

    def in_catalog(self, table: str) -> bool:
        """Return whether a table is read from the session catalog rather than from files."""
        return self.path(table).startswith(_CATALOG_PREFIX)

    def is_plain_files(self, table: str) -> bool:
        """Return whether a table is read directly from files, with no filter or view."""
        return not self.in_catalog(table) and table not in self._filters

    def read(self, table: str, schema: str | None) -> DataFrame:
        """Read a table with the given schema, or with its source schema if ``schema`` is None."""
        if self.in_catalog(table):
            df = self.spark.table(self.path(table).removeprefix(_CATALOG_PREFIX))
            return df.to(StructType.fromDDL(schema)) if schema else df
        return self.spark.read.load(self.path(table), "parquet", schema)

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._prepared(table, self.read(table, SCHEMAS[table]))

    def read_files(self, table: str, file_paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's files, including partition columns from their paths."""
        if not file_paths:
            return create_empty_df(self.spark, StructType.fromDDL(SCHEMAS[table]))
        reader = self.spark.read.schema(SCHEMAS[table])
        if Folder(self.spark, self.path(table)).is_folder:
            reader = reader.option("basePath", self.path(table))
        escaped_paths = [
            _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", file_path) for file_path in file_paths
        ]
        return self._prepared(table, reader.parquet(*escaped_paths))

    def _prepared(self, table: str, df: DataFrame) -> DataFrame:
        if table in self._filters:
            df = df.filter(self._filters[table])
        if table in _JSON_LOG_ID_COLUMNS and not self.in_catalog(table):
            return repartition_if_underutilized(
                df, partition_count(df), _JSON_LOG_ID_COLUMNS[table]
            )
        return df

    def check(self, table: str) -> None:
        """Validate a table against its declared schema, as missing columns silently read as null."""
        check_schema(table, self.read(table, None).schema)

    @property
    def sales(self) -> DataFrame:
        """The invoice lines, enriched by `enrich_sales_lines`."""
        return self.once(
            "sales", lambda: enrich_sales_lines(self["sellout_lines"], self.synonyms)
        )

    @property
    def dealers(self) -> DataFrame:
        """The dealer master, deduplicated by `deduplicate_dealer_master`."""
        return self.once(
            "dealers", lambda: deduplicate_dealer_master(self["dealer_master"])
        )

    @property
    def categories(self) -> Categories:
        """The reporting categories."""
        return self.once(
            "categories", lambda: Categories.from_table(self["category_list"])
        )

    @property
    def geographies(self) -> DataFrame:
        """The output of `aggregate_dealer_geographies`, materialized once."""
        return self.once(
            "geographies", lambda: materialize(aggregate_dealer_geographies(self.sales))
        )

    def once(self, cache_key: str, factory: Callable[[], T]) -> T:
        """Return the value memoized under ``cache_key``, calling ``factory`` on first use."""
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._built:
                self._built[cache_key] = factory()
            return self._built[cache_key]
