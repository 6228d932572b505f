"""Spark session helpers: the shared working directory, checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

_SETUP_LOCK = threading.Lock()


def build_session(
    app_name: str = "channelkpi", master: str | None = None
) -> SparkSession.Builder:
    """Return a session builder with the recommended configuration for these jobs.

    The settings do not affect results. They force skew join optimization even if it adds a
    shuffle, enable cleanup of unreferenced checkpoints, and speed up building large plans.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return builder.master(master) if master else builder


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="channelkpi-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory for this application's temporary tables, safe to delete once it ends."""
    return f"{get_shared_dir(spark)}/channelkpi-{spark.sparkContext.applicationId}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under `get_scratch_dir`."""
    return output_dir or f"{get_scratch_dir(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_parquet(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = resolve_output_dir(spark, output_dir)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. Unlike `createDataFrame`, this does not start a Python worker."""
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def partition_count(df: DataFrame) -> int:
    """Return the partition count of a stored or checkpointed DataFrame without running a job."""
    return df.rdd.getNumPartitions()


def repartition_if_underutilized(
    df: DataFrame, num_partitions: int, key: str
) -> DataFrame:
    """Repartition by ``key`` only if ``num_partitions`` would leave at least half the cores idle.

    Spark sizes tasks by input bytes, which gives CPU-heavy stages too little parallelism.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, key) if 2 * num_partitions <= parallelism else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one job's straggler tasks with work from the other jobs. All actions finish
    before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
