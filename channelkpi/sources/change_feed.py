"""A change feed from one producer job to consumers that each track their own offset."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.sources.store import VERSION, Store


class ChangeFeed:
    """A table of versioned batches in which only the maximum values per ``key`` matter.

    Each consumer keeps its offset in its own store's ``notes``. The offset is therefore committed
    together with the consumer's output, and a consumer that fails midway receives the same changes
    again. Consumers may use the feed's store or a separate one, and never write to the feed.
    """

    def __init__(self, store: Store, table: str, key: str) -> None:
        self._store = store
        self._table = table
        self._key = key

    def publish(self, changes_df: DataFrame) -> None:
        """Append a batch of changes. The caller must commit."""

        def aggregate_max_by_key(df: DataFrame) -> DataFrame:
            max_exprs = [
                F.max(name).alias(name) for name in df.columns if name != self._key
            ]
            return df.groupBy(self._key).agg(*max_exprs)

        feed_id, latest_version = self._store.notes.get(
            self._table, (uuid.uuid4().hex, 0)
        )
        versioned_df = changes_df.withColumn(
            VERSION, F.lit(latest_version + 1).cast("bigint")
        )
        self._store.append(
            self._table, versioned_df, fold=aggregate_max_by_key, keys=[self._key]
        )
        self._store.notes[self._table] = [feed_id, latest_version + 1]

    def unread(self, consumer_store: Store) -> DataFrame | None:
        """Return the changes after the consumer's offset, or None if there are no new batches."""
        offset_key, latest_version = self._position()
        if (
            self._table not in self._store
            or consumer_store.notes.get(offset_key) == latest_version
        ):
            return None
        if offset_key not in consumer_store.notes:
            return self._store.read(self._table)
        return self._store.read_after(self._table, consumer_store.notes[offset_key])

    def mark_read(self, consumer_store: Store) -> None:
        """Advance the consumer's offset to the latest batch. The caller must commit."""
        offset_key, latest_version = self._position()
        consumer_store.notes[offset_key] = latest_version

    def _position(self) -> tuple[str, int]:
        """Return the ``notes`` key for consumer offsets and the latest batch version."""
        feed_id, latest_version = self._store.notes.get(self._table, ("", 0))
        return f"read {self._table} {feed_id}", latest_version
