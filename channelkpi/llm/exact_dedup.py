"""Exact deduplication against a persistent digest index. No Python runs on the executors."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.llm.rows import (
    WHITESPACE,
    filter_kept_documents,
    numbered,
    row_key,
    priority_sort_key,
    text_or_empty,
)
from channelkpi.operators.joins import prepare_skew_join_lookup
from channelkpi.session import resolve_output_dir, write_parquet
from channelkpi.sources.files import Folder

_BUCKET_COUNT_KEY = "_bucket_count"
_INDEX_SCHEMA = "digest binary, keep_id bigint, batch string"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` with whitespace removed."""
    stripped_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITESPACE, text_or_empty()
    )
    return F.unhex(F.sha2(stripped_text, 256))


class DigestIndex:
    """The digests of all ingested texts, stored in a table bucketed and sorted by digest.

    Each incoming batch is repartitioned to match the buckets and sort-merge joined, so the index
    itself is never shuffled or rewritten. The index persists in its directory, independently of
    the session and its catalog. Only one job may write to an index at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ) -> None:
        """Open or create the index at ``path``, or create one in the shared directory by default.

        ``buckets`` is fixed at creation and defaults to the number of shuffle partitions.
        """
        index_dir = Folder(spark, resolve_output_dir(spark, path))
        if not index_dir.holds(_BUCKET_COUNT_KEY):
            buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            index_dir.create_text(_BUCKET_COUNT_KEY, str(buckets))
        self.path = index_dir.path
        self.buckets = int(index_dir.read_text(_BUCKET_COUNT_KEY))
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(index_dir.uri.encode()).hexdigest()[:32]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({_INDEX_SCHEMA}) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            " LOCATION {path}",
            path=index_dir.qualified_path,
        )

    def entries(self) -> DataFrame:
        """Read the index: each ``digest``, its ``keep_id``, and the ``batch`` that inserted it."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame, entries: DataFrame | None = None) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join.

        If the matching ``entries`` are already known, pass them to avoid reading the full index.
        """
        return self._merge(
            digests, self.entries() if entries is None else entries, "left_anti"
        )

    def add(self, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Index a batch of ``docs`` (``doc_id``, ``text``) and flag which rows to keep.

        Texts that differ only in whitespace are duplicates. Texts indexed by an earlier batch are
        not kept. Otherwise the row with the most characters is kept, with ties going to the lowest
        id. Returns ``doc_id``, ``keep_id``, ``group_size`` (within this batch), ``kept``,
        ``digest`` and ``row_key`` for each row. Rerunning with the same ``batch_id``, such as after
        a failure, is idempotent: it returns the same result and indexes nothing twice.

        Null, empty and blank texts are equal. Texts are hashed in full, whatever their length.
        Identical rows each get a result, and at most one is kept. Rows that share an id are
        evaluated independently. Null ids sort last. Empty input returns an empty result and leaves
        the index unchanged.
        """
        current_batch = F.lit(batch_id or uuid.uuid4().hex)
        length = F.length(text_or_empty()).alias("length")
        hashed_df = numbered(
            docs.select("doc_id", row_key(), text_digest().alias("digest"), length)
        )
        best_row = F.min(
            priority_sort_key(F.negative("length").alias("shortness"))
        ).alias("best")
        groups = write_parquet(
            hashed_df.groupBy("digest").agg(best_row, F.count("*").alias("group_size"))
        )

        # Scan the index only once; later steps use the materialized matches instead.
        matches = write_parquet(
            self._merge(groups.select("digest"), self.entries(), "inner")
        )
        new_entries = self.unseen(groups, matches).select(
            "digest", "best.doc_id", current_batch
        )
        new_entries.write.insertInto(self._table)

        keep_id = F.expr("IF(batch IS NULL, best.doc_id, keep_id) AS keep_id")
        is_kept = (F.coalesce("batch", current_batch) == current_batch) & F.expr(
            "row_no = best.row_no"
        )
        return hashed_df.join(
            prepare_skew_join_lookup(groups.join(matches, "digest", "left")), "digest"
        ).select(
            "doc_id", keep_id, "group_size", is_kept.alias("kept"), "digest", "row_key"
        )

    def _merge(self, digests: DataFrame, entries: DataFrame, how: str) -> DataFrame:
        repartitioned_df = digests.repartition(self.buckets, "digest")
        return repartitioned_df.join(entries.hint("merge"), "digest", how)


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, batch_id: str | None = None
) -> DataFrame:
    """Return the rows that `DigestIndex.add` keeps, with all their columns.

    If no ``index`` is given, a new one is created in the shared directory.
    """
    dedup_results = (index or DigestIndex(docs.sparkSession)).add(docs, batch_id)
    return filter_kept_documents(docs, dedup_results, row_key())
