"""Partitioning, bucketing and indexing of stored Parquet tables, to minimize scans and shuffles."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from heapq import nlargest
from itertools import batched, chain, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelkpi.functions.columns import any_of, quoted
from channelkpi.operators.joins import join_null_safe
from channelkpi.session import create_empty_df
from channelkpi.sources.files import Folder

UNDATED_PARTITION = "undated"

# Aggregates, codes and nested arrays compress far better with this codec than with Spark's default.
PARQUET_CODEC = "zstd"

# Tables split by key start with this many partitions or buckets. The count doubles as they grow,
# up to the largest power of two within Spark's default limit.
INITIAL_PARTITION_COUNT = 8
_MAX_PARTITION_COUNT = 1 << 16

# SQL hash functions for partitioning by key. The first is the one Spark uses for bucketing; the
# second is the default for stored tables that do not specify one.
BUCKET_HASH = "hash"
_DEFAULT_HASH = "xxhash64"

# Target rows per bucket for `BucketSpec`, small enough for a task to sort in memory.
_ROWS_PER_BUCKET = 1_000_000

# Up to this many lookup keys are pushed down to the scan as literals. Larger sets use a semi join.
MAX_PUSHDOWN_KEYS = 256

# Larger sets of integer keys are pushed down as at most this many ranges. Gaps between ranges are
# found by grouping keys into equal-width bins, which bounds the rows collected to the driver.
MAX_PUSHDOWN_RANGES = 64
_RANGE_CELLS = 4096

# Parquet checks pages against each value of an IN list up to this size, and only against the
# min/max of a longer list.
_KEYS_PER_IN_LIST = 10

# The Bloom filter prunes row groups, then the page index on the sorted key prunes pages.
_ROWS_PER_ROW_GROUP = 50_000
_ROWS_PER_PAGE = 256


class Keys:
    """The key values to look up in a table, taken from a single-column DataFrame."""

    def __init__(self, keys_df: DataFrame) -> None:
        (self.column,) = keys_df.columns
        self.rows = keys_df.distinct()
        hash_cols = [
            F.call_function(f, self.column).alias(f)
            for f in (BUCKET_HASH, _DEFAULT_HASH)
        ]
        key_hashes = (
            self.rows.select("*", F.struct(*hash_cols))
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        )
        self._hashes = (
            dict(key_hashes) if len(key_hashes) <= MAX_PUSHDOWN_KEYS else None
        )

    @property
    def is_empty(self) -> bool:
        """Whether there are no keys to look up."""
        return self._hashes == {}

    def narrow(self, df: DataFrame) -> DataFrame:
        """Apply only the pushdown filter, returning a superset of the rows with a matching key."""
        return df.filter(self._condition)

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows with a matching key, pushing down the keys or, for large sets, ranges."""
        candidates_df = self.narrow(df)
        if self._hashes is None:
            return join_null_safe(candidates_df, self.rows, [self.column], "left_semi")
        return candidates_df

    def parts(self, num_partitions: int, hash_function: str) -> set[int]:
        """Return the IDs of the hash partitions that contain the keys."""
        if self._hashes is None:
            rows = (
                self.rows.select(
                    _hash_partition_id(self.column, num_partitions, hash_function)
                )
                .distinct()
                .collect()
            )
            return {partition_id for (partition_id,) in rows}
        return {
            hashes[hash_function] % num_partitions for hashes in self._hashes.values()
        }

    def ranges(self) -> list[tuple]:
        """Return the inclusive bounds of a few ranges that cover all non-null keys.

        For integer keys, the widest gaps are excluded. IDs in a batch are mostly consecutive, so
        this stops a few late-arriving IDs from forcing a scan of all the IDs in between.
        """
        bound_exprs = F.min(self.column).alias("least"), F.max(self.column).alias(
            "greatest"
        )
        min_key, max_key = self.rows.select(*bound_exprs).first()
        if not isinstance(min_key, int):
            return [(min_key, max_key)]
        bin_id = F.shiftright(
            self.column, ((max_key - min_key) // _RANGE_CELLS).bit_length()
        )
        bins = sorted(self.rows.dropna().groupBy(bin_id).agg(*bound_exprs).collect())
        boundaries = [
            (prev_bin.greatest, next_bin.least) for prev_bin, next_bin in pairwise(bins)
        ]
        gaps = [(start, end) for start, end in boundaries if end - start > 1]
        widest_gaps = nlargest(
            MAX_PUSHDOWN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
        )
        return list(
            batched([min_key, *chain.from_iterable(sorted(widest_gaps)), max_key], 2)
        )

    @cached_property
    def _condition(self) -> Column:
        key_col = F.col(self.column)
        if self._hashes is None:
            return any_of(
                [
                    key_col.isNull(),
                    *[key_col.between(*bounds) for bounds in self.ranges()],
                ]
            )
        in_lists = batched(sorted(self._hashes.keys() - {None}), _KEYS_PER_IN_LIST)
        is_null = key_col.isNull() if None in self._hashes else F.lit(False)
        return any_of([is_null, *[key_col.isin(*values) for values in in_lists]])


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing by ``key`` into ``count`` buckets, used for both tasks and files.

    Once repartitioned, rows can be written, read, grouped and joined by the key without another
    shuffle.
    """

    key: str
    count: int

    @classmethod
    def at_least(cls, key: str, min_buckets: int) -> BucketSpec:
        """Return a spec with ``min_buckets`` rounded up to a power of two, capped at the maximum."""
        return cls(
            key, min(1 << max(min_buckets - 1, 0).bit_length(), _MAX_PARTITION_COUNT)
        )

    @classmethod
    def for_rows(cls, spark: SparkSession, key: str, num_rows: int) -> BucketSpec:
        """Return a spec sized for ``num_rows``, with at least one bucket per core."""
        return cls.at_least(
            key,
            max(num_rows // _ROWS_PER_BUCKET, spark.sparkContext.defaultParallelism),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle if the partitioning matches."""
        return df.repartition(self.count, self.key)

    def write(
        self, df: DataFrame, path: str, source: str = "parquet", **options: Any
    ) -> None:
        """Write bucketed files to a new directory. Empty buckets produce no file."""
        spark = df.sparkSession
        writer = self.deal(df).write.options(**options).bucketBy(self.count, self.key)
        with _temp_external_table(spark) as table:
            writer.saveAsTable(table, source, path=_qualify_path(spark, path))

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        path: str,
        source: str = "parquet",
        **options: Any,
    ) -> DataFrame:
        """Read a bucketed directory created by `write`."""
        with _temp_external_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING {source} "
                f"CLUSTERED BY ({quoted(self.key)}) INTO {self.count} BUCKETS LOCATION :folder",
                {"folder": _qualify_path(spark, path)},
            )
            return spark.read.options(**options).table(table)


@dataclass(frozen=True)
class TableLayout:
    """A table's file layout. Files are sorted by ``keys``, with a Bloom filter on the first key.

    At most one scheme applies: partitioning by ``sales_month``, ``parts`` individually replaceable
    partitions by the ``part_hash`` of the first key, or Spark ``buckets`` on all keys, which allow
    grouping by the keys without a shuffle. Disable ``indexed`` for tables that are only ever
    scanned in full: larger pages and no Bloom filter make them smaller.
    """

    keys: Sequence[str] = ()
    by_month: bool = False
    parts: int = 0
    buckets: int = 0
    part_hash: str = _DEFAULT_HASH
    indexed: bool = True

    def grown(self, table_bytes: int, target_partition_bytes: int) -> TableLayout:
        """Double the partition or bucket count until it meets the target size or the maximum."""
        num_partitions = self.parts or self.buckets
        if (
            num_partitions in (0, _MAX_PARTITION_COUNT)
            or table_bytes <= num_partitions * target_partition_bytes
        ):
            return self
        doubled = replace(self, parts=2 * self.parts, buckets=2 * self.buckets)
        return doubled.grown(table_bytes, target_partition_bytes)

    def write(self, df: DataFrame, path: str, rebalance: bool = True) -> list[str]:
        """Write to a new directory and return each data directory as a suffix of ``path``.

        Without ``rebalance``, rows are not shuffled and each task writes a file to every partition
        it has rows for.
        """
        spark = df.sparkSession
        if self.by_month or self.parts:
            partition_col, partition_expr = self._partition()
            partitioned_df = df.withColumn(partition_col, partition_expr)
            if rebalance:
                # Write one file per small partition and split large partitions across tasks.
                partitioned_df = partitioned_df.hint("rebalance", partition_col)
            writer = partitioned_df.sortWithinPartitions(
                partition_col, *self.keys
            ).write.options(**self._options())
            writer.parquet(path, partitionBy=partition_col)
            return [f"/{name}" for name in Folder(spark, path).names() if "=" in name]
        if self.buckets:
            # Both counts are powers of two, so each bucket is written by one task as a single file.
            num_tasks = min(
                self.buckets, 1 << spark.sparkContext.defaultParallelism.bit_length()
            )
            writer = df.repartition(
                num_tasks if rebalance else self.buckets, *self.keys
            ).write
            writer = writer.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
            with _temp_external_table(spark) as table:
                writer.saveAsTable(
                    table, "parquet", path=_qualify_path(spark, path), **self._options()
                )
        else:
            sorted_df = df.sortWithinPartitions(*self.keys) if self.keys else df
            sorted_df.write.options(**self._options()).parquet(path)
        return [""]

    def scan(
        self, spark: SparkSession, schema: StructType, root: str, subdirs: Sequence[str]
    ) -> DataFrame:
        """Read the given data directories under ``root``."""
        if not subdirs:
            return create_empty_df(spark, schema)
        if not self.buckets:
            return spark.read.schema(schema).parquet(
                *[f"{root}/{name}" for name in subdirs]
            )
        with _temp_external_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(map(quoted, self.keys))}) INTO {self.buckets} BUCKETS "
                "LOCATION :folders",
                {"folders": f"{_qualify_path(spark, root)}/{{{','.join(subdirs)}}}"},
            )
            return spark.table(table)

    def _partition(self) -> tuple[str, Column]:
        if self.by_month:
            return "month", F.coalesce(
                F.col("sales_month").cast("string"), F.lit(UNDATED_PARTITION)
            )
        return "key_part", _hash_partition_id(self.keys[0], self.parts, self.part_hash)

    def _options(self) -> dict[str, object]:
        if not (self.keys and self.indexed):
            return {"compression": PARQUET_CODEC}
        key = self.keys[0]
        return {
            "compression": PARQUET_CODEC,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": _ROWS_PER_ROW_GROUP,
            # Parquet does not write a Bloom filter for a dictionary-encoded column.
            f"parquet.enable.dictionary#{key}": False,
            "parquet.block.row.count.limit": _ROWS_PER_ROW_GROUP,
            "parquet.page.row.count.limit": _ROWS_PER_PAGE,
        }


def _hash_partition_id(key: str, num_partitions: int, hash_function: str) -> Column:
    return F.pmod(F.call_function(hash_function, key), F.lit(num_partitions))


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, as the catalog resolves relative paths against the warehouse."""
    return Folder(spark, path).qualified_path


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, leaving its files in place.

    Spark supports bucketing only through catalog tables.
    """
    table = f"channelkpi_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
