"""Tests for input readers, CSV round trips and atomic store updates."""

import csv
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelkpi import Categories, Inputs, Store
from channelkpi.definitions import load_definition
from channelkpi.peers.matching import dealer_vs_peers
from channelkpi.quality.feeds import sellout_validation
from channelkpi.sources.csv_results import read_csv, write_csv
from channelkpi.sources.deliveries import read_delivery
from channelkpi.sources.mix_export import mix_export_load
from channelkpi.sources.schemas import SCHEMAS, SchemaError
from channelkpi.sources.store import publish_table
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.rows import make_sales_line, write_rows

TEXTS = st.none() | st.text(st.sampled_from('a ,"\\\n\r\t#é\N{AUTOMOBILE}'), max_size=5)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=100, max_size=150))
def test_csv_round_trips_any_text_with_spark_and_stdlib_readers(
    spark, tmp_path_factory, texts
):
    output_dir = tmp_path_factory.mktemp("csv") / "result"
    rows = [(first, number, last) for number, (first, last) in enumerate(texts)]
    df = spark.createDataFrame(rows[::-1], "first string, number int, last string")
    write_csv(df, str(output_dir), ["number"])
    assert (
        read_csv(spark, str(output_dir), df.schema).orderBy("number").collect() == rows
    )

    stdlib_rows = []
    for path in sorted(output_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [tuple(row.values()) for row in csv.DictReader(file)]
    assert stdlib_rows == [
        (first or "", str(number), last or "") for first, number, last in rows
    ]


def test_malformed_csv_numbers_become_null(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        'code,x,y\n007,,1\nnull,null,2\n"",n/a,3\nd,1e2,4\n'
    )
    df = read_csv(
        spark, str(tmp_path), "code string, x double, y double", empty_as_null=True
    )
    assert df.collect() == [
        ("007", None, 1),
        ("null", None, 2),
        (None, None, 3),
        ("d", 100, 4),
    ]


def test_read_delivery_skips_and_reports_corrupt_files(spark, tmp_path, caplog):
    write_rows(tmp_path / "a.parquet", "market_benchmarks", [{"country": "GB"}])
    write_rows(
        tmp_path / "2026/late part/b.parquet", "market_benchmarks", [{"country": "IE"}]
    )
    (tmp_path / "notes.txt").write_text("not a table")
    # Synthetic corrupt file: it starts with the Parquet magic bytes but is not valid Parquet.
    (tmp_path / "2026/broken.parquet").write_text("PAR1 and nothing else")
    delivery = read_delivery(spark, str(tmp_path), SCHEMAS["market_benchmarks"])
    assert sorted(row.country for row in delivery.rows.collect()) == ["GB", "IE"]
    assert [Path(path).name for path in delivery.unreadable] == ["broken.parquet"]
    assert "broken.parquet" in caplog.text


def test_validation_reports_missing_columns_and_type_mismatches(
    spark, tables, tmp_path
):
    lines_df = Inputs(spark, tables(sellout_lines=[make_sales_line()]))["sellout_lines"]
    invalid_df = lines_df.drop("region").withColumn("net_amount", F.lit("12"))
    invalid_df.write.parquet(str(tmp_path / "sellout_lines.parquet"))
    with pytest.raises(SchemaError, match="net_amount is string.*region is missing"):
        sellout_validation(spark, str(tmp_path))


def test_validation_quarantines_invalid_lines_with_all_reasons(spark, tables, out):
    lines = [
        make_sales_line(),
        make_sales_line(category=" "),
        make_sales_line(None, None, category="Rim"),
        make_sales_line("D2", None),
    ]
    sellout_validation(spark, tables(sellout_lines=lines), out)
    assert collect_by_key(
        Store(spark, out).read("quarantined_lines"), "dealer_code", "reasons"
    ) == {
        None: ["no_dealer", "no_date", "unlisted_category"],
        "D2": ["no_date"],
    }


def test_synonyms_normalize_known_misspellings(spark, tables):
    input_dir = tables(
        sellout_lines=[
            make_sales_line("D1", category="Tires"),
            make_sales_line("D2", category=None),
        ]
    )
    sales_df = Inputs(spark, input_dir, synonyms={"Tires": "Tyres"}).sales
    assert collect_by_key(sales_df, "dealer_code", "aftersales_category") == {
        "D1": "Tyres",
        "D2": "Unknown",
    }


@pytest.mark.parametrize("job", [dealer_vs_peers, mix_export_load, sellout_validation])
def test_jobs_return_same_results_from_catalog_views_and_files(spark, awkward_dir, job):
    for path in Path(awkward_dir).glob("*.parquet"):
        extra_column_df = spark.read.parquet(str(path)).selectExpr(
            "uuid() AS extra", "*"
        )
        extra_column_df.createOrReplaceGlobalTempView(path.stem)
    assert_matches_sql(
        job(spark, "catalog:global_temp"), awkward_dir, load_definition(job.__name__)
    )


def test_rejects_too_many_categories(spark):
    categories_df = spark.range(1000).selectExpr(
        "string(id) AS aftersales_category",
        "id AS category_order",
        "string(id) AS category_alias",
    )
    with pytest.raises(ValueError, match="1 to 999"):
        Categories.from_table(categories_df)


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def test_upsert_is_visible_only_after_commit(spark, out):
    store = Store(spark, out)
    store.upsert("pairs", pairs(spark, a=1, b=2), ["key"])
    with pytest.raises(LookupError):
        Store(spark, out).read("pairs")
    store.commit(step=1)
    snapshot_df = Store(spark, out).read("pairs")

    store.upsert("pairs", pairs(spark, b=None, c=3), ["key"])
    assert collect_by_key(Store(spark, out).read("pairs"), "key", "value") == {
        "a": 1,
        "b": 2,
    }
    store.commit(step=2)
    assert collect_by_key(Store(spark, out).read("pairs"), "key", "value") == {
        "a": 1,
        "b": None,
        "c": 3,
    }
    assert Store(spark, out).notes == {"step": 2}
    assert collect_by_key(snapshot_df, "key", "value") == {"a": 1, "b": 2}


def test_failed_write_preserves_committed_state(spark, out):
    store = Store(spark, out)
    store.replace("pairs", pairs(spark, a=1))
    store.commit()
    failing_df = pairs(spark, a=0, b=2).withColumn("value", F.expr("int(1 div value)"))
    with pytest.raises(PySparkException):
        store.upsert("pairs", failing_df, ["key"])
    assert collect_by_key(Store(spark, out).read("pairs"), "key", "value") == {"a": 1}


def test_rejects_commit_from_concurrent_writer(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="second")
    assert Store(spark, out).notes == {"writer": "first"}


def test_month_partitions_are_read_and_overwritten_independently(spark, out):
    may, june = date(2026, 5, 1), date(2026, 6, 1)
    schema = "sales_month date, value int"
    store = Store(spark, out)
    store.replace_months(
        "totals", spark.createDataFrame([(may, 1), (june, 2), (None, 3)], schema)
    )
    may_files = store.read("totals", [may]).inputFiles()
    store.replace_months(
        "totals", spark.createDataFrame([(june, 20), (None, 30)], schema)
    )
    assert collect_by_key(store.read("totals"), "sales_month", "value") == {
        may: 1,
        june: 20,
        None: 30,
    }
    assert store.read("totals", [may]).inputFiles() == may_files
    assert store.read("totals", [date(2020, 1, 1)]).collect() == []


def test_compacts_only_month_partitions_exceeding_max_layers(spark, out):
    may, june = date(2026, 5, 1), date(2026, 6, 1)
    store = Store(spark, out, max_layers=2)
    for months in ([may, june], [may, june], [june]):
        batch_df = spark.createDataFrame(
            [(month,) for month in months], "sales_month date"
        )
        store.append("seen", batch_df, by_month=True, fold=lambda df: df.distinct())
    counts_df = store.read("seen").groupBy("sales_month").count()
    assert collect_by_key(counts_df, "sales_month", "count") == {may: 2, june: 1}


def test_compacted_layers_are_not_rewritten_until_their_tier_is_full(spark, out):
    store, tiers = Store(spark, out, max_layers=1), []
    for number in range(4):
        store.append("numbers", spark.range(number, number + 1))
        tiers.append(
            [
                layer_dir.removeprefix("numbers/")[0]
                for layer_dir in store.folders("numbers")
            ]
        )
    assert tiers == [["0"], ["1"], ["1", "0"], ["2"]]
    assert sorted(store.read("numbers").collect()) == [(0,), (1,), (2,), (3,)]


def test_patches_upsert_and_delete_by_key_across_compaction(spark, out):
    expected = {"a": 1, "b": 2, "c": 3}
    publish_table(pairs(spark, **expected), out, "pairs")
    for keys, updates in (
        ("ab", {"a": 10}),
        ("d", {"d": 4}),
        ("ad", {}),
        ("b", {"b": 20}),
    ):
        store = Store(spark, out, max_layers=1)
        changed_keys_df = pairs(spark, **dict.fromkeys(keys)).select("key")
        store.patch("pairs", changed_keys_df, pairs(spark, **updates))
        store.commit()
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | updates
        assert dict(Store(spark, out).read("pairs").collect()) == expected
    store.replace("pairs", pairs(spark, a=5))
    assert store.read("pairs").collect() == [("a", 5)]


def test_replaced_directories_are_listed_as_unused(spark, out):
    store = Store(spark, out)
    store.replace("pairs", pairs(spark, a=1))
    (original_dir,) = store.folders("pairs")
    store.replace("pairs", pairs(spark, a=2))
    assert store.unused_folders() == [f"{out}/{original_dir}"]


def test_store_loads_latest_of_many_commits(spark, out):
    for number in range(1, 20):
        Store(spark, out).commit(number=number)
        assert Store(spark, out).notes == {"number": number}
