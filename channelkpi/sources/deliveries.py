"""Read externally populated directories that may contain unrelated or corrupt files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """The rows from a directory's readable files and the paths of its unreadable files."""

    rows: DataFrame
    unreadable: tuple[str, ...]


def read_delivery(spark: SparkSession, input_dir: str, schema: str) -> Delivery:
    """Read every ``*.parquet`` file under ``input_dir``, skipping and logging unreadable files.

    Spark's ``ignoreCorruptFiles`` would silently keep partial data from a corrupt file. Instead,
    the files are validated with a dry-run read, and bisected to find the corrupt ones if it fails.
    """

    def read_files(paths: list[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths)

    def find_unreadable_files(paths: list[str]) -> list[str]:
        try:
            read_files(paths).write.format("noop").mode("append").save()
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            if len(paths) == 1:
                return paths
            mid = len(paths) // 2
            return find_unreadable_files(paths[:mid]) + find_unreadable_files(
                paths[mid:]
            )
        return []

    all_files_df = spark.read.schema(schema).parquet(
        input_dir, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    paths = sorted(map(unquote, all_files_df.inputFiles()))
    unreadable = find_unreadable_files(paths)
    for path in unreadable:
        log.warning("Skipping the unreadable file %s", path)
    return Delivery(
        read_files([path for path in paths if path not in unreadable]),
        tuple(unreadable),
    )
