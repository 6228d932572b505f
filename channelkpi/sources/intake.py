"""Incremental ingestion: find the input files and rows that a store has not yet loaded.

Ingestion state is kept in the store and committed together with the derived output. Rerunning or
restarting a job is therefore idempotent: committed data is neither added nor read again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.session import run_concurrently
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store

_FILE_KEY_COLUMNS = ["path", "length", "modified"]


def source_file_address(df: DataFrame) -> Column:
    """Return each row's source file path as a column named ``address``."""
    return df.metadataColumn("_metadata").file_path.alias("address")


class Delivery:
    """The files of an input table that are not in the store's manifest, regardless of their dates.

    Files are identified by path, size and modification time, so a rewritten file counts as new.
    ``withdrawn`` lists the addresses of manifest files that have been rewritten or deleted. Changes
    are detected from directory listings alone, without opening any input file.
    """

    def __init__(self, store: Store, inputs: Inputs, table: str) -> None:
        self._store = store
        self._manifest = f"files_of_{table}"
        self._read = partial(inputs.read_files, table)
        # Snapshot the listing here, so files that arrive mid-job are deferred to the next run.
        files_df = inputs.spark.read.load(inputs.path(table), "binaryFile")
        modified_ms = F.unix_millis("modificationTime").alias("modified")
        self._listing = files_df.select(
            "path", "length", modified_ms, source_file_address(files_df)
        )
        changes_df = self._listing.selectExpr(
            *_FILE_KEY_COLUMNS, "true AS present", "string(NULL) AS address"
        )
        if self._manifest in store:
            joined_df = changes_df.drop("address").join(
                store.read(self._manifest), _FILE_KEY_COLUMNS, "full"
            )
            changes_df = joined_df.filter("present IS NULL OR address IS NULL")
        changed_files = changes_df.select("path", "address", "present").collect()
        self.files = sorted(file.path for file in changed_files if file.present)
        self.withdrawn = sorted(
            file.address for file in changed_files if not file.present
        )
        self.is_empty = not changed_files and bool(store.folders(self._manifest))
        self.rows = self._read(self.files)

    def all_rows(self) -> DataFrame:
        """Read every file in the listing snapshot, including those already ingested."""
        return self._read(
            [file.path for file in self._listing.select("path").collect()]
        )

    def record(self) -> None:
        """Overwrite the manifest with the listing snapshot. The caller must commit."""
        self._store.replace(self._manifest, self._listing)


class IncrementalLogReader:
    """Read log rows whose IDs have not been ingested yet, handling late and redelivered rows.

    Only the new files found by `Delivery` are read. For catalog tables and filtered
    tables, new rows are detected by ID alone.
    """

    def __init__(
        self, store: Store, inputs: Inputs, table: str, id_column: str
    ) -> None:
        self._store = store
        self._taken = f"loaded_{table}"
        self._id = id_column
        self._delivery = (
            Delivery(store, inputs, table) if inputs.is_plain_files(table) else None
        )
        self.is_empty = bool(self._delivery and self._delivery.is_empty)
        self.rows = self._delivery.rows if self._delivery else inputs[table]
        if self._taken in store and not self.is_empty:
            ingested_ids_df = store.fetch(
                self._taken, Keys(self.rows.select(id_column))
            )
            self.rows = self.rows.join(ingested_ids_df, id_column, "left_anti")

    def record(self, ingested_df: DataFrame) -> None:
        """Record the files and the IDs in ``ingested_df`` (the stored ``rows``). The caller must commit."""
        writes = [
            lambda: self._store.append(
                self._taken, ingested_df.select(self._id), keys=[self._id]
            )
        ]
        if self._delivery:
            writes.append(self._delivery.record)
        run_concurrently(self._store.spark, *writes)
