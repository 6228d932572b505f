"""Read and write KPI results as CSV that other tools can open and that round-trips losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from channelkpi.functions.columns import build_sort_keys
from channelkpi.session import materialize, create_empty_df, resolve_output_dir
from channelkpi.sources.layouts import BucketSpec

# Quotes inside quoted fields are escaped by doubling; a backslash is not an escape character.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Multiline CSV is not splittable, so each file is read by one task. Cap the rows per file.
_ROWS_PER_FILE = 1_000_000

# With any non-empty null marker, Spark reads an unquoted empty field as null and "" as an empty
# string. This marker uses Unicode noncharacters, which never occur in the input data.
_UNUSED_NULL_MARKER = chr(0xFDD0) + chr(0xFFFF)

_WRITE_OPTIONS = _CSV_OPTIONS | {
    "maxRecordsPerFile": _ROWS_PER_FILE,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = _CSV_OPTIONS | {
    "multiLine": True,
    "mode": "PERMISSIVE",
    "nullValue": _UNUSED_NULL_MARKER,
}


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write CSV to a new directory. With ``order_by``, rows are sorted across files in name order."""
    output_df = df.orderBy(*build_sort_keys(order_by)) if order_by else df
    output_df.write.options(**_WRITE_OPTIONS).csv(path, compression=compression)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read a CSV result directory. Empty, ``null`` and malformed numeric values become null.

    Strings are read back unchanged, unless ``empty_as_null`` converts empty strings to null.
    """
    null_marker = "" if empty_as_null else _UNUSED_NULL_MARKER
    return spark.read.options(**_READ_OPTIONS).csv(path, schema, nullValue=null_marker)


def write_gzipped_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Call `write_csv` with gzip compression, for archiving. `read_csv` can read the output."""
    write_csv(df, path, order_by, "gzip")


def archive_bucketed_csv(
    df: DataFrame, path: str, bucket_spec: BucketSpec
) -> DataFrame:
    """Write ``df`` as bucketed, gzipped CSV and return a DataFrame that reads it back."""
    spark = df.sparkSession
    bucket_spec.write(df, path, "csv", compression="gzip", **_WRITE_OPTIONS)
    archived_df = bucket_spec.read(spark, df.schema, path, "csv", **_READ_OPTIONS)
    if archived_df.inputFiles():
        return archived_df
    header_only_df = create_empty_df(spark, df.schema)
    header_only_df.write.options(**_WRITE_OPTIONS).csv(path, "append", "gzip")
    return header_only_df


def publish_csv(
    df: DataFrame, output_dir: str | None, order_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df``, write it as CSV and return the materialized DataFrame."""
    df = materialize(df)
    write_csv(df, resolve_output_dir(df.sparkSession, output_dir), order_by)
    return df
