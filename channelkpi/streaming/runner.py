"""Stream files from a landing folder and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from channelkpi.sources.schemas import SCHEMAS
from channelkpi.sources.store import Store

# By default Spark ignores files over a week older than the newest one, which could skip backfill
# files moved into the folder.
_UNLIMITED_FILE_AGE = "3650000d"


def read_landing_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the input table's schema.

    Files are processed regardless of age, at the cost of the stream tracking every file name.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_updates(
    stream: DataFrame,
    store_dir: str,
    apply: Callable[[Store, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply(store, batch_df)`` and commits for each micro-batch.

    The query processes the available files and stops, unless ``every`` sets a trigger interval such
    as ``"5 minutes"``. Restarting on the same store resumes from the checkpoint. Spark replays an
    interrupted batch, but the batch ID is committed with the batch's writes, so it is never applied
    twice. Only one stream may write to a store.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, store_dir)
        last_batch_id = store.notes.get("last_batch", -1)
        if batch_id == last_batch_id + 1:
            apply(store, batch_df)
            store.commit(last_batch=batch_id)
        elif batch_id != last_batch_id:
            raise RuntimeError(
                f"{store_dir} is at batch {last_batch_id}, but its checkpoint at {batch_id}"
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(apply_batch_once)
        .option("checkpointLocation", f"{store_dir}/_stream")
        .trigger(**trigger)
        .start()
    )
