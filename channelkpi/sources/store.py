"""Parquet table store with atomic commits and snapshot isolation for concurrent readers."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from copy import copy
from dataclasses import asdict, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelkpi.operators.joins import join_null_safe, union_all, anti_join_keys
from channelkpi.session import resolve_output_dir
from channelkpi.sources.files import Folder, Journal
from channelkpi.sources.layouts import (
    BUCKET_HASH,
    INITIAL_PARTITION_COUNT,
    UNDATED_PARTITION,
    BucketSpec,
    Keys,
    TableLayout,
)

Months = Collection[date | None]
MergeFn = Callable[[DataFrame], DataFrame]

# Internal column holding the sequence number of each write to a table. Hidden from readers.
VERSION = "_version"

_STAGED = "staged"


class NotPublished(LookupError):
    """The requested table, run or section does not exist in the store."""


def collect_months(df: DataFrame) -> list[date | None]:
    """Collect the distinct ``sales_month`` values, which are few enough to fit on the driver."""
    return [row.sales_month for row in df.select("sales_month").distinct().collect()]


class Store:
    """A set of named tables under one root folder, committed together atomically.

    Every write goes to a new subfolder, and `commit` records which subfolders make up each table.
    Uncommitted writes are visible only to this instance, so a failed job leaves the previous
    snapshot readable. ``notes`` is metadata committed with the tables to track ingestion progress.

    A table written with ``by_month`` is partitioned by ``sales_month``, and its partitions can be
    read and overwritten individually. A table written with ``keys`` supports `fetch` without a full
    scan. Tables partitioned or bucketed by key are repartitioned once their partitions or buckets
    outgrow ``piece_bytes``. A store supports only one writer job at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        max_layers: int = 16,
        piece_bytes: int = 128 << 20,
    ) -> None:
        """Open the latest commit at ``path``, or create a scratch store in the shared folder."""
        self.spark = spark
        self.path = resolve_output_dir(spark, path)
        self.is_scratch = not path
        self.max_layers = max_layers
        self.piece_bytes = piece_bytes
        self._journal = Journal(spark, f"{self.path}/_journal")
        self._tables: dict[str, dict[str, Any]] = dict(
            self._journal.latest.get("tables", {})
        )
        self.notes: dict[str, Any] = dict(self._journal.latest.get("notes", {}))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def commit(self, **notes: Any) -> None:
        """Atomically make all of this instance's writes visible to other readers."""
        self.notes.update(notes)
        state = {"tables": self._tables, "notes": self.notes}
        if state != self._journal.latest:
            self._journal.add(state)

    def as_of_now(self) -> Store:
        """Return a snapshot of this instance for reading, unaffected by later writes."""
        snapshot = copy(self)
        snapshot._tables, snapshot.notes = dict(self._tables), dict(self.notes)
        return snapshot

    def clear(self) -> None:
        """Truncate all tables and reset ``notes``."""
        for table in self._tables:
            self._keep(table, [])
        self.notes = {}

    def folders(self, table: str) -> list[str]:
        """Return the subfolders that make up a table, relative to the store root."""
        return self._tables[table]["folders"] if table in self else []

    def layout(self, table: str) -> TableLayout:
        """Return a table's physical file layout."""
        return TableLayout(**self._tables.get(table, {}).get("layout", {}))

    def months(self, table: str) -> list[date]:
        """Return the non-null months present in a month-partitioned table, oldest first."""
        partition_values = {
            _parse_partition_value(folder) for folder in self.folders(table)
        } - {UNDATED_PARTITION}
        return sorted(map(date.fromisoformat, partition_values))

    def unused_folders(self) -> list[str]:
        """List the subfolders that no table references, so that a cleanup job can delete them.

        This includes everything written by `stage`. The store never deletes files itself, because
        a reader may still be using an older snapshot. Call this only while no job is writing, since
        uncommitted folders are listed too.
        """
        referenced = {
            folder for table in self._tables for folder in self.folders(table)
        }
        partition_roots = {
            folder.rpartition("/")[0]
            for folder in referenced
            if _parse_partition_value(folder)
        }
        return [
            f"{self.path}/{parent}/{name}"
            for parent in (*self._tables, _STAGED, *sorted(partition_roots))
            for name in Folder(self.spark, f"{self.path}/{parent}").names()
            if f"{parent}/{name}" not in referenced | partition_roots
            and not name.startswith(("_", "."))
        ]

    def read(self, table: str, months: Months | None = None) -> DataFrame:
        """Read a table, optionally pruning a month-partitioned table to ``months``."""
        folders = self.folders(table)
        if months is not None:
            folders = _filter_by_partitions(folders, months)
        return self._unpatched(table, self._scan(table, folders)).drop(VERSION)

    def read_after(self, table: str, version: int) -> DataFrame:
        """Read the rows appended with a `VERSION` above ``version``, skipping older files."""
        return (
            self._scan(table, self.folders(table))
            .filter(F.col(VERSION) > version)
            .drop(VERSION)
        )

    def fetch(self, table: str, keys: Keys | None, exact: bool = True) -> DataFrame:
        """Read the rows matching ``keys``, or all rows if ``keys`` is None.

        Spark skips partitions, row groups and pages that contain none of the keys. Callers that
        join on the keys anyway can pass ``exact=False``, which may also return non-matching rows.
        """
        if keys is None:
            return self.read(table)
        df = self._scan(table, self._holding(table, keys))
        df = keys.pick(df) if exact else keys.narrow(df)
        return self._unpatched(table, df, keys).drop(VERSION)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write an intermediate result of the current job to a staging folder and read it back."""
        (folder,) = self._write(_STAGED, df, TableLayout())
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")

    def replace(
        self,
        table: str,
        df: DataFrame,
        by_month: bool = False,
        keys: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows. See `append` for options."""
        new_folders = self._put(
            table, df, TableLayout(keys, by_month), kept=[], rebalance=rebalance
        )
        self._keep(_patch_marker_table(table), [])
        return self._scan(table, new_folders)

    def replace_bucketed(
        self, table: str, df: DataFrame, bucket_spec: BucketSpec
    ) -> DataFrame:
        """Like `replace`, but preserve the existing bucketing of ``df`` on write and on read."""
        layout = TableLayout(
            [bucket_spec.key], buckets=bucket_spec.count, indexed=False
        )
        new_folders = self._put(table, df, layout, kept=[], rebalance=False)
        self._keep(_patch_marker_table(table), [])
        return self._scan(table, new_folders)

    def append(
        self,
        table: str,
        df: DataFrame,
        by_month: bool = False,
        fold: MergeFn | None = None,
        keys: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Append ``df`` to the table as a new layer of files and return the written rows.

        Uses tiered compaction: once the table or one of its month partitions has more than
        ``max_layers`` layers in a tier, they are compacted into one layer of the next tier,
        applying the merge function ``fold`` if given. Each row is therefore rewritten only a
        logarithmic number of times. Aggregation output already has well-sized partitions, so pass
        ``rebalance=False`` for it to avoid a second shuffle.
        """
        layout = TableLayout(keys, by_month)
        return self._scan(table, self._add_layer(table, df, layout, fold, rebalance))

    def append_bucketed(
        self, table: str, df: DataFrame, keys: Sequence[str], fold: MergeFn
    ) -> None:
        """Like `append`, but bucket the rows so that a key has the same bucket in every layer."""
        layout = TableLayout(
            keys, buckets=self.layout(table).buckets or INITIAL_PARTITION_COUNT
        )
        if table in self and not self.layout(table).buckets:
            self._put(table, self.read(table), layout, kept=[])
        self._add_layer(table, df, layout, fold)
        self._split_further(table)

    def patch(self, table: str, keys: DataFrame, df: DataFrame) -> None:
        """Replace all rows matching ``keys`` with ``df``. Every key in ``df`` must be in ``keys``.

        This is merge-on-read: only the new rows are written, plus one patch marker (tombstone) per
        key that hides its older rows.
        """
        key_columns = keys.columns
        if table not in self:
            self.replace(table, df, keys=key_columns)
            return

        def get_latest_markers(markers_df: DataFrame) -> DataFrame:
            return markers_df.groupBy(*key_columns).agg(F.max(VERSION).alias(VERSION))

        self.notes[_patch_marker_table(table)] = (
            self.notes.get(_patch_marker_table(table), 0) + 1
        )
        version = F.lit(self.notes[_patch_marker_table(table)]).cast("bigint")
        drop_superseded = partial(self._unpatched, table)
        self._add_layer(
            _patch_marker_table(table),
            keys.withColumn(VERSION, version),
            TableLayout(key_columns),
            get_latest_markers,
        )
        self._add_layer(
            table,
            df.withColumn(VERSION, version),
            TableLayout(key_columns),
            drop_superseded,
        )

    def replace_months(
        self, table: str, df: DataFrame, months: Months = ()
    ) -> DataFrame:
        """Overwrite the month partitions in ``df`` or ``months``, and return the written rows."""
        old_folders = self.folders(table)
        new_folders = self._put(table, df, TableLayout(by_month=True), kept=[])
        replaced_folders = _filter_by_partitions(
            old_folders, [*map(_parse_partition_value, new_folders), *months]
        )
        self._keep(
            table,
            [folder for folder in old_folders if folder not in replaced_folders]
            + new_folders,
        )
        return self._scan(table, new_folders)

    def drop_months(self, table: str, months: Months) -> None:
        """Drop the partitions for ``months`` from a month-partitioned table."""
        dropped_folders = _filter_by_partitions(self.folders(table), months)
        self._keep(
            table,
            [folder for folder in self.folders(table) if folder not in dropped_folders],
        )

    def merge_months(
        self, table: str, df: DataFrame, months: Months, fold: MergeFn
    ) -> DataFrame:
        """Merge ``df`` into the partitions for ``months``, applying ``fold`` to old and new rows.

        ``months`` must include every month in ``df``.
        """
        if table in self:
            df = self.read(table, months).unionByName(df)
        return self.replace_months(table, fold(df))

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        rebalance: bool = True,
        stage: bool = True,
    ) -> DataFrame:
        """Upsert ``df`` by ``keys``, leaving all other stored rows unchanged.

        The table is partitioned by key, and only the affected partitions are rewritten. Input
        bucketed by a `BucketSpec` on the first key already aligns with those partitions and can
        skip ``rebalance``. It is then shuffled only once the files of ``max_layers`` upserts have
        accumulated. The merge reads ``df`` several times, so it is staged first; file-backed input
        can skip ``stage``.
        """
        current_layout = self.layout(table)
        initial_layout = TableLayout(
            parts=INITIAL_PARTITION_COUNT, part_hash=BUCKET_HASH
        )
        layout = replace(
            current_layout if current_layout.parts else initial_layout, keys=keys
        )
        rebalance |= layout.part_hash != BUCKET_HASH
        unaffected_folders = []
        if table in self:
            updates_df = self.stage(df) if stage else df
            affected_folders = self._holding(table, Keys(updates_df.select(keys[0])))
            existing_df = self._unpatched(
                table, self._scan(table, affected_folders)
            ).drop(VERSION)
            df = union_all(
                [updates_df, anti_join_keys(existing_df, updates_df.select(*keys))]
            )
            unaffected_folders = sorted(
                set(self.folders(table)) - set(affected_folders)
            )
            files_per_layer = max(len(updates_df.inputFiles()), len(affected_folders))
            rebalance |= (
                len(existing_df.inputFiles()) > self.max_layers * files_per_layer
            )
        self._put(table, df, layout, unaffected_folders, rebalance=rebalance)
        self._keep(_patch_marker_table(table), [])
        self._split_further(table, rebalance)
        return self.read(table)

    def insert_new(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append the rows whose key is not in the table yet, and return the written rows."""
        if table in self:
            lookup_keys = Keys(df.select(keys[0]))
            if lookup_keys.is_empty:
                return self._scan(table, [])
            df = join_null_safe(
                df, self.fetch(table, lookup_keys).select(*keys), keys, "anti"
            )
        return self.append(table, df, keys=keys)

    def _holding(self, table: str, keys: Keys) -> list[str]:
        """Prune the table's folders to those that may contain rows matching ``keys``."""
        layout = self.layout(table)
        folders = self.folders(table)
        if layout.parts and layout.keys[0] == keys.column:
            return _filter_by_partitions(
                folders, keys.parts(layout.parts, layout.part_hash)
            )
        return folders

    def _split_further(self, table: str, rebalance: bool = True) -> None:
        """Rewrite a table that has outgrown its partitions or buckets, whose count grows by doubling."""
        cached_sizes = self._tables[table].get("bytes", {})
        folder_sizes = self._tables[table]["bytes"] = {
            folder: cached_sizes.get(folder)
            or Folder(self.spark, f"{self.path}/{folder}").size
            for folder in self.folders(table)
        }
        target_layout = self.layout(table).grown(
            sum(folder_sizes.values()), self.piece_bytes
        )
        if target_layout != self.layout(table):
            self._put(
                table, self.read(table), target_layout, kept=[], rebalance=rebalance
            )

    def _add_layer(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout,
        fold: MergeFn | None,
        rebalance: bool = True,
    ) -> list[str]:
        """Append a layer and compact, rolling both back on failure so a retry adds no duplicates."""
        old_folders, tier = self.folders(table), 0
        new_folders = self._put(table, df, layout, old_folders, rebalance=rebalance)
        try:
            while folders_to_compact := self._piled(table, tier):
                tier += 1
                compaction_df = self._scan(table, folders_to_compact)
                retained_folders = [
                    folder
                    for folder in self.folders(table)
                    if folder not in folders_to_compact
                ]
                self._put(
                    table,
                    fold(compaction_df) if fold else compaction_df,
                    layout,
                    retained_folders,
                    tier,
                )
        except Exception:
            self._keep(table, old_folders)
            raise
        return new_folders

    def _piled(self, table: str, tier: int) -> list[str]:
        folders = [
            folder for folder in self.folders(table) if _parse_tier(folder) == tier
        ]
        layer_counts = Counter(map(_parse_partition_value, folders))
        return [
            folder
            for folder in folders
            if layer_counts[_parse_partition_value(folder)] > self.max_layers
        ]

    def _keep(self, table: str, folders: list[str]) -> None:
        """Set the table's folder list to ``folders``, if the table exists."""
        if table in self:
            self._tables[table] = {**self._tables[table], "folders": folders}

    def _unpatched(
        self, table: str, df: DataFrame, keys: Keys | None = None
    ) -> DataFrame:
        """Filter out rows superseded by a later patch."""
        if not self.folders(_patch_marker_table(table)):
            return df
        markers_df = self._scan(
            _patch_marker_table(table), self.folders(_patch_marker_table(table))
        )
        markers_df = keys.pick(markers_df) if keys else markers_df
        key_conditions = [
            df[name].eqNullSafe(markers_df[name]) for name in markers_df.columns[:-1]
        ]
        is_older = F.zeroifnull(df[VERSION]) < markers_df[VERSION]
        return df.join(markers_df, [*key_conditions, is_older], "left_anti")

    def _write(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout,
        tier: int = 0,
        rebalance: bool = True,
    ) -> list[str]:
        folder = f"{table}/{tier}-{uuid.uuid4().hex}"
        return [
            folder + subpath
            for subpath in layout.write(df, f"{self.path}/{folder}", rebalance)
        ]

    def _put(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout,
        kept: list[str],
        tier: int = 0,
        rebalance: bool = True,
    ) -> list[str]:
        """Write ``df`` and return its folders. The table becomes those plus the ``kept`` folders."""
        new_folders = self._write(table, df, layout, tier, rebalance)
        metadata = {"schema": df.schema.jsonValue(), "layout": asdict(layout)}
        self._tables[table] = {
            **self._tables.get(table, {}),
            **metadata,
            "folders": kept + new_folders,
        }
        return new_folders

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        if table not in self:
            raise NotPublished(f"No table '{table}' has been published in {self.path}")
        schema = StructType.fromJson(self._tables[table]["schema"])
        subpaths = [folder.removeprefix(f"{table}/") for folder in folders]
        return self.layout(table).scan(
            self.spark, schema, f"{self.path}/{table}", subpaths
        )


def publish_table(
    df: DataFrame, output_dir: str | None, table: str, **notes: Any
) -> DataFrame:
    """Overwrite one table of a store with ``df``, commit, and return the written rows."""
    store = Store(df.sparkSession, output_dir)
    written_df = store.replace(table, df)
    store.commit(**notes)
    return written_df


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _filter_by_partitions(
    folders: list[str], partitions: Collection[object]
) -> list[str]:
    partition_values = {
        UNDATED_PARTITION if partition is None else str(partition)
        for partition in partitions
    }
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]


def _parse_tier(folder: str) -> int:
    tier, _, _ = folder.split("/")[1].rpartition("-")
    return int(tier or 0)


def _patch_marker_table(table: str) -> str:
    return f"{table}_patches"
