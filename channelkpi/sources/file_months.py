"""Checksums of invoice lines per file and month, to distinguish compactions from corrections.

Each checksum consists of a row count and a sum of row hashes. Both are additive across files and
independent of order. If a month's totals for the removed files equal those for the added files,
its rows have only moved between files and the results derived from them are still valid.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelkpi.operators.joins import union_all
from channelkpi.session import create_empty_df
from channelkpi.sources.intake import Delivery, source_file_address
from channelkpi.sources.store import Months, Store

FILE_MONTHS_TABLE = "file_months"

# Sum the high and low 32 bits of the hash separately so per-file sums do not overflow 64 bits.
_CHECKSUM_EXPRESSIONS = {
    "lines": "1",
    "high": "shiftright(hash, 32)",
    "low": "shiftright(shiftleft(hash, 32), 32)",
}
_SCHEMA = ", ".join(
    [
        "address string",
        "sales_month date",
        *[f"{name} bigint" for name in _CHECKSUM_EXPRESSIONS],
    ]
)


@dataclass(frozen=True)
class MonthChanges:
    """Months with only appended rows (``grown``) and with possible deletions (``restated``)."""

    grown: Months
    restated: Months


class FileMonthManifest:
    """The store's checksum manifest of ingested files, compared with a new incremental load."""

    def __init__(self, store: Store, incremental_files: Delivery) -> None:
        self._store = store
        self._delivery = incremental_files
        checksums_df = _compute_file_month_checksums(incremental_files)
        self._arrived = (
            store.stage(checksums_df) if incremental_files.withdrawn else checksums_df
        )

    def changes(self) -> MonthChanges:
        """Compare removed and added files. A month whose rows only moved counts as unchanged."""
        removed_df = self._store.read(FILE_MONTHS_TABLE).join(
            self._withdrawn(), "address"
        )
        signed_dfs = [
            removed_df.withColumn("sign", F.lit(-1)),
            self._arrived.withColumn("sign", F.lit(1)),
        ]
        checksums_match = " AND ".join(
            f"sum(sign * CAST({name} AS decimal(20))) <=> 0"
            for name in _CHECKSUM_EXPRESSIONS
        )
        changed_months = (
            union_all(signed_dfs)
            .groupBy("sales_month")
            .agg(
                F.expr(f"{checksums_match} AS is_even"),
                F.expr("min(sign) < 0 AS has_lost"),
            )
            .filter("NOT is_even")
            .collect()
        )
        return MonthChanges(
            grown=[row.sales_month for row in changed_months if not row.has_lost],
            restated=[row.sales_month for row in changed_months if row.has_lost],
        )

    def record(self) -> None:
        """Add new files to the manifest and drop removed ones. The caller must commit."""
        if self._delivery.withdrawn:
            retained_df = self._store.read(FILE_MONTHS_TABLE).join(
                self._withdrawn(), "address", "left_anti"
            )
            self._store.replace(
                FILE_MONTHS_TABLE, union_all([self._arrived, retained_df])
            )
        else:
            self._store.append(FILE_MONTHS_TABLE, self._arrived)

    def _withdrawn(self) -> DataFrame:
        return self._store.spark.createDataFrame(
            pa.table({"address": self._delivery.withdrawn})
        )


def _compute_file_month_checksums(incremental_files: Delivery) -> DataFrame:
    lines_df = incremental_files.rows
    if not incremental_files.files:
        return create_empty_df(lines_df.sparkSession, StructType.fromDDL(_SCHEMA))
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = F.xxhash64(*lines_df.columns, *map(F.isnull, lines_df.columns)).alias(
        "hash"
    )
    month = F.trunc("invoice_date", "month").alias("sales_month")
    return (
        lines_df.select(source_file_address(lines_df), month, row_hash)
        .groupBy("address", "sales_month")
        .agg(
            *[
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _CHECKSUM_EXPRESSIONS.items()
            ]
        )
    )
