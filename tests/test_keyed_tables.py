"""Tests for keyed tables: data skipping, partition-level upserts and shuffle-free reads."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from channelkpi import Inputs, Store
from channelkpi.briefs.cache import INSIGHTS_TABLE, update_insights
from channelkpi.sources.intake import IncrementalLogReader
from channelkpi.sources.layouts import (
    INITIAL_PARTITION_COUNT,
    MAX_PUSHDOWN_KEYS,
    MAX_PUSHDOWN_RANGES,
    Keys,
)
from channelkpi.visits.saves import VISIT
from channelkpi.visits.upserts import merge_saves, read_stored_records, visit_upserts
from tests.support.compare import collect_by_key
from tests.support.events import recorded
from tests.support.rows import save


def dealers(spark, start, stop, value_expr="id"):
    ids_df = spark.range(start, stop, 1, 2)
    return ids_df.selectExpr("concat('D', id) AS dealer_code", f"{value_expr} AS value")


def keys(spark, *codes):
    codes_df = spark.sql(
        "SELECT explode(CAST(:codes AS array<string>))", {"codes": list(codes)}
    )
    return Keys(codes_df.toDF("dealer_code"))


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("write", ["upsert", "append", "append_bucketed"])
def test_point_lookup_skips_most_rows(spark, out, write):
    store = Store(spark, out)
    write_options = {"fold": None} if write == "append_bucketed" else {}
    getattr(store, write)(
        "figures", dealers(spark, 0, 100_000), keys=["dealer_code"], **write_options
    )
    with recorded(spark) as metrics:
        assert store.fetch("figures", keys(spark, "D777")).collect() == [("D777", 777)]
    assert 0 < metrics.rows_read() < 1000

    # A multi-key lookup reads at most one Parquet page per key in each file that has a match.
    sparse_keys = keys(spark, *[f"D{n}" for n in range(7, 100_000, 5000)])
    with recorded(spark) as metrics:
        assert len(store.fetch("figures", sparse_keys).collect()) == 20
    assert metrics.rows_read() <= 20 * 256 * len(store.read("figures").inputFiles())

    # Each missing key is within some page's min/max range, so only a Bloom filter can rule it out.
    missing_keys = keys(spark, *[f"D{n}1x" for n in range(10, 50)])
    with recorded(spark) as metrics:
        assert store.fetch("figures", missing_keys).collect() == []
    assert metrics.rows_read() < 1000
    metadata_sql = f"FROM parquet_metadata('{out}/**/*.parquet') WHERE path_in_schema = 'dealer_code'"
    assert duckdb.sql(
        f"SELECT bool_and(bloom_filter_length > 0) {metadata_sql}"
    ).fetchall() == [(True,)]


def test_fetch_handles_null_keys_and_key_counts_above_pushdown_limit(scattered, out):
    store = Store(scattered, out)
    null_key_df = scattered.sql("SELECT string(NULL), -1L")
    store.upsert(
        "figures", dealers(scattered, 0, 2000).union(null_key_df), ["dealer_code"]
    )
    for count in (0, 3, MAX_PUSHDOWN_KEYS + 50):
        keys_df = (
            dealers(scattered, 1900, 1900 + count)
            .union(null_key_df)
            .select("dealer_code")
        )
        result_df = store.fetch("figures", Keys(keys_df.union(keys_df)))
        values = sorted(row.value for row in result_df.collect())
        assert values == [-1, *range(1900, min(1900 + count, 2000))]
    assert store.fetch("figures", Keys(keys_df.limit(0))).isEmpty()


def test_range_pushdown_finds_all_sparse_integer_keys(spark, out):
    lookup_ids = [-(2**63), *[n**7 for n in range(-300, 300)], 2**63 - 1, None]
    keys_df = spark.createDataFrame(pa.table({"id": lookup_ids}))
    store = Store(spark, out)
    store.append("ids", keys_df.union(spark.range(2, 100)), keys=["id"])
    assert len(Keys(keys_df).ranges()) == MAX_PUSHDOWN_RANGES
    assert {row.id for row in store.fetch("ids", Keys(keys_df)).collect()} == set(
        lookup_ids
    )


def test_late_saves_in_large_batch_avoid_full_scan_of_loaded_ids(
    spark, tables, tmp_path
):
    def count_loaded_ids_read(num_loaded):
        duplicate_ids = [5, num_loaded // 2]
        late_id = 700
        new_ids = range(num_loaded, num_loaded + 2 * MAX_PUSHDOWN_KEYS)
        inputs = Inputs(
            spark,
            tables(
                visit_saves=[save(n, {}) for n in (*duplicate_ids, late_id, *new_ids)]
            ),
        )
        store = Store(spark, str(tmp_path / str(num_loaded)))
        loaded_ids_df = (
            spark.range(0, num_loaded, 1, 2).filter(f"id != {late_id}").toDF("save_seq")
        )
        store.append("loaded_visit_saves", loaded_ids_df, keys=["save_seq"])
        with recorded(spark) as metrics:
            rows = IncrementalLogReader(
                store, inputs, VISIT.log, "save_seq"
            ).rows.collect()
        assert sorted(row.save_seq for row in rows) == [late_id, *new_ids]
        return metrics.rows_read("loaded_visit_saves")

    assert 0 < count_loaded_ids_read(200_000) <= count_loaded_ids_read(20_000) < 1000


def test_single_key_upsert_rewrites_only_one_partition(spark, out):
    store = Store(spark, out)
    files_before = set(
        store.upsert("figures", dealers(spark, 0, 800), ["dealer_code"]).inputFiles()
    )
    with recorded(spark) as metrics:
        upserted_df = store.upsert(
            "figures", dealers(spark, 7, 8, "-1L"), ["dealer_code"]
        )
    (replaced_file,) = files_before - set(upserted_df.inputFiles())
    assert len(files_before) == len(upserted_df.inputFiles()) == INITIAL_PARTITION_COUNT
    assert 0 < metrics.rows_read("/figures/") < 200
    assert dict(upserted_df.collect()) == {f"D{n}": n for n in range(800)} | {"D7": -1}
    unused_dirs = [folder for folder in store.unused_folders() if "/figures/" in folder]
    assert unused_dirs == [str(Path.from_uri(replaced_file).parent)]


def test_first_upsert_partitions_an_unpartitioned_table(spark, out):
    store = Store(spark, out)
    store.replace("figures", dealers(spark, 0, 100))
    upserted_df = store.upsert(
        "figures", dealers(spark, 99, 101, "0L"), ["dealer_code"]
    )
    assert dict(upserted_df.collect()) == {f"D{n}": n for n in range(99)} | {
        "D99": 0,
        "D100": 0,
    }
    assert len(store.folders("figures")) == INITIAL_PARTITION_COUNT


def test_partition_and_bucket_counts_grow_with_table_size(spark, out):
    for start, stop in ((0, 10), (10, 40_000), (40_000, 40_001)):
        store = Store(spark, out, piece_bytes=160_000)
        batch_df = dealers(spark, start, stop, "md5(string(id))")
        store.upsert("in_parts", batch_df, ["dealer_code"])
        store.append_bucketed("in_buckets", batch_df, ["dealer_code"], None)
        store.commit()
        layout_counts = (
            store.layout("in_parts").parts,
            store.layout("in_buckets").buckets,
        )
        assert (
            min(layout_counts) > INITIAL_PARTITION_COUNT
            if start
            else set(layout_counts) == {INITIAL_PARTITION_COUNT}
        )
    for table in ("in_parts", "in_buckets"):
        assert store.read(table).select("dealer_code").distinct().count() == 40_001
        assert store.fetch(table, keys(spark, "D3", "D333", "D40000")).count() == 3


def test_bucketed_read_after_three_loads_avoids_shuffle(spark, tables, tmp_path):
    store_dir = str(tmp_path / "it's a store, 100%")
    for batch_id in range(3):
        saves = [
            save(100 * batch_id + n, {}, visit=f"V{n}") for n in range(batch_id, 30)
        ]
        records_df = visit_upserts(spark, tables(visit_saves=saves), store_dir)
    expected = {f"V{n}": 100 * min(n, 2) + n for n in range(30)}
    assert collect_by_key(records_df, "visit_id", "save_seq") == expected
    assert "Bucketed: true" in get_executed_plan(
        records_df
    ) and "Exchange" not in get_executed_plan(records_df)
    assert (
        records_df.selectExpr("spark_partition_id()").distinct().count()
        > INITIAL_PARTITION_COUNT / 2
    )
    assert not spark.catalog.listTables(pattern="channelkpi_*")


def test_merge_migrates_unbucketed_records(spark, tables, out):
    inputs = Inputs(
        spark, tables(visit_saves=[save(n, {}, visit=f"V{n % 2}") for n in (1, 2, 3)])
    )
    store = Store(spark, out)
    merge_saves(store, VISIT, inputs[VISIT.log].filter("save_seq < 3"))
    store.replace(VISIT.table, store.read(VISIT.table))
    merge_saves(store, VISIT, inputs[VISIT.log].filter("save_seq = 3"))
    assert collect_by_key(
        read_stored_records(store, VISIT.table), "visit_id", "save_seq"
    ) == {"V0": 2, "V1": 3}


def test_single_row_insight_update_reads_similar_row_count_at_10x_store_size(
    spark, tmp_path
):
    def make_events(start, stop, *columns):
        return dealers(spark, start, stop).selectExpr("dealer_code", *columns)

    def count_rows_read(size):
        store = Store(spark, str(tmp_path / str(size)))
        brief_exprs = ["value AS reply_id", "DATE'2026-07-15' AS run_date"]
        briefs_df = make_events(
            0, size, *brief_exprs, "TIMESTAMP_NTZ'2026-07-02' AS generated_at"
        )
        update_insights(
            store,
            briefs_df,
            make_events(0, size, "TIMESTAMP_NTZ'2026-07-01' AS submitted_at"),
        )
        update_insights(
            store, briefs_df.withColumn("reply_id", briefs_df.reply_id + size)
        )
        submission_df = make_events(77, 78, "TIMESTAMP_NTZ'2026-07-03' AS submitted_at")
        with recorded(spark) as metrics:
            update_insights(store, submitted=submission_df)
        assert store.read(INSIGHTS_TABLE).count() == size - 1
        return metrics.rows_read()

    rows_read_small = count_rows_read(10_000)
    rows_read_large = count_rows_read(100_000)
    assert 0 < rows_read_large <= 1.5 * rows_read_small < 5000
