"""Helpers for deriving narrow metadata rows from documents and joining results back to them.

Operators work on the narrow rows. ``row_no`` uniquely identifies each row, even among duplicates,
and ``row_key`` is the join key back to the document. Text is shuffled at most once, and not at all
when a key filter shows that the document is unaffected.
"""

from __future__ import annotations

from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.key_filter import might_contain_key
from channelkpi.operators.joins import prepare_skew_join_lookup
from channelkpi.operators.ranking import first_per_group
from channelkpi.session import write_parquet

# Word delimiter characters.
WHITESPACE = " \t\n\x0b\x0c\r"

# Explode rows in chunks of this size to keep arrays small when there are many copies.
_EXPLODE_CHUNK_SIZE = 4096


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the `WHITESPACE`-delimited words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE}]+")).cast("bigint")


def row_key(*extra_cols: Column | str) -> Column:
    """Return ``row_key``, a 16-byte hash of ``doc_id``, ``text`` and any ``extra_cols``."""
    key_fields = F.struct("doc_id", F.xxhash64("text"), *extra_cols)
    return F.unhex(F.md5(F.to_json(key_fields))).alias("row_key")


def row_write_order(df: DataFrame) -> Column:
    """Return a sort key for the order in which Spark wrote a Parquet table's rows.

    Spark does not read files in write order, so the key is built from the task id and file counter
    in each file name. It is null for rows that are not read directly from Parquet files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata.row_index)
    except AnalysisException:
        return F.lit(None).cast("bigint")
    task_id, file_counter = (
        F.zeroifnull(
            F.regexp_extract(metadata.file_name, pattern, 1).try_cast("bigint")
        )
        for pattern in (r"^part-(\d+)-", r"[-.]c(\d+)\.")
    )
    return F.shiftleft(task_id, 40) + F.shiftleft(file_counter, 30) + metadata.row_index


def numbered(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and materialize the result so that the ids are stable."""
    return write_parquet(df.withColumn("row_no", F.monotonically_increasing_id()))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, coalescing it first if it has input files.

    The file count is capped at that of the largest source or the default parallelism, whichever is
    higher. Writing one file per shuffle partition would cost more than most steps do, and would make
    a small table look too large to broadcast. Each task processes its partitions sequentially, so
    it only needs memory for one at a time.
    """
    files_per_dir = Counter(path.rpartition("/")[0] for path in df.inputFiles())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return write_parquet(
        df.coalesce(max(parallelism, *files_per_dir.values())) if files_per_dir else df
    )


def priority_sort_key(*priority_cols: Column) -> Column:
    """Return a sort key for numbered rows: ``priority_cols``, then ``doc_id`` with nulls last."""
    return F.struct(
        *priority_cols,
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        "row_key",
        "row_no",
    )


def explode_range(
    df: DataFrame, output_col: str, start_sql: str, end_sql: str
) -> DataFrame:
    """Repeat each row for every ``output_col`` value from ``start_sql`` to ``end_sql``, inclusive.

    Large ranges are spread across tasks.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunk_sql = f"sequence(_run, least(_run + {_EXPLODE_CHUNK_SIZE - 1}, {end_sql}))"
    return (
        df.selectExpr(
            "*",
            f"explode(sequence({start_sql}, {end_sql}, {_EXPLODE_CHUNK_SIZE})) AS _run",
        )
        .repartition(num_partitions)
        .selectExpr("* EXCEPT (_run)", f"explode({chunk_sql}) AS {output_col}")
    )


def key_documents(docs_df: DataFrame, key: Column) -> DataFrame:
    """Return each row of ``docs_df`` as a ``row_key`` and a ``document`` struct."""
    # Emit the key from a generator so Spark does not recompute it for each reference in a filter.
    return docs_df.select(
        F.explode(F.array(key)).alias("row_key"), F.struct("*").alias("document")
    )


def join_documents(results_df: DataFrame, keyed_docs_df: DataFrame) -> DataFrame:
    """Join ``results_df`` to the output of `key_documents` on ``row_key``.

    Documents are deduplicated by key, with duplicates pruned map-side before the shuffle.
    """
    return first_per_group(keyed_docs_df, ["row_key"], ["row_key"]).join(
        results_df, "row_key"
    )


def filter_kept_documents(
    docs_df: DataFrame, results_df: DataFrame, key: Column
) -> DataFrame:
    """Return the documents marked ``kept`` in ``results_df``, which must have a row for each."""
    results_df = write_parquet(results_df.select("row_key", "kept"))
    might_be_dropped = might_contain_key(results_df.filter("NOT kept"))
    unaffected_df = (
        key_documents(docs_df, key).filter(~might_be_dropped).select("document.*")
    )
    return unaffected_df.union(
        select_documents(docs_df, results_df.filter("kept"), key, might_be_dropped)
    )


def select_documents(
    docs_df: DataFrame,
    results_df: DataFrame,
    key: Column,
    key_predicate: Column | str = "true",
) -> DataFrame:
    """Return the matching row of ``docs_df``, with all its columns, for each row of ``results_df``.

    ``key_predicate`` is a filter on ``row_key`` that is applied to both sides of the join.
    """
    key_counts_df = prepare_skew_join_lookup(
        results_df.filter(key_predicate).groupBy("row_key").count()
    )
    return (
        join_documents(key_counts_df, key_documents(docs_df, key).filter(key_predicate))
        .selectExpr(
            "document", f"explode(sequence(count, 1, -{_EXPLODE_CHUNK_SIZE})) AS to_go"
        )
        .selectExpr(
            "document", f"explode(sequence(1, least(to_go, {_EXPLODE_CHUNK_SIZE})))"
        )
        .select("document.*")
    )
