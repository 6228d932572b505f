"""Tests for the query plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from channelkpi import Inputs
from channelkpi.config import DEFAULT_RUN
from channelkpi.kpis.decline import compute_category_declines
from channelkpi.operators.joins import prepare_skew_join_lookup
from channelkpi.operators.ranking import with_rank
from channelkpi.profiles.entries import compute_entries
from channelkpi.visits.lookups import latest_draft, search_visits
from channelkpi.visits.saves import CAPTURE, build_current_records
from tests.support.rows import make_sales_line
from tests.support.settings import settings

# Lower the AQE thresholds so that skew handling triggers on kilobytes of test data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: half the rows share one hot key and the rest have unique keys."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "id % 2 * id AS key"
    )


def test_kpi_pushes_down_date_filter_and_prunes_columns(spark, sample_dir, plan_of):
    inputs = Inputs(spark, sample_dir)
    plan = plan_of(
        compute_category_declines(inputs.sales, inputs.categories, DEFAULT_RUN)
    )
    assert (
        "GreaterThanOrEqual(invoice_date,2026-03-01), LessThan(invoice_date,2026-07-01)"
        in plan
    )
    assert "customer_code" not in plan and "purchase_actual" not in plan


def test_date_partitioned_input_uses_partition_pruning(
    spark, tables, tmp_path, plan_of
):
    unpartitioned_inputs = Inputs(
        spark,
        tables(
            sellout_lines=[
                make_sales_line(day="2026-06-10"),
                make_sales_line(day="2020-01-01"),
            ]
        ),
    )
    partitioned_inputs = Inputs(spark, str(tmp_path))
    unpartitioned_inputs["sellout_lines"].write.parquet(
        partitioned_inputs.path("sellout_lines"), partitionBy="invoice_date"
    )
    declines_df = compute_category_declines(
        partitioned_inputs.sales, unpartitioned_inputs.categories, DEFAULT_RUN
    )
    assert re.search(
        r"PartitionFilters: .*invoice_date#\d+ >= 2026-03-01", plan_of(declines_df)
    )
    assert declines_df.first().m1_sales == 100


@pytest.mark.parametrize(
    ("latest_day", "expected"),
    [("2026-07-14", 3), ("2026-06-10", 4)],
    ids=["current", "stalled"],
)
def test_kpis_in_one_run_share_source_scans(spark, tables, latest_day, expected):
    scan_count = spark.sparkContext.accumulator(0)
    count_scan_udf = F.udf(
        lambda: scan_count.add(1) or True, "boolean"
    ).asNondeterministic()
    inputs = Inputs(spark, tables(sellout_lines=[make_sales_line(day=latest_day)]))
    compute_entries(inputs.restricted(sellout_lines=count_scan_udf()), DEFAULT_RUN)
    assert scan_count.value == expected


def test_json_body_is_parsed_once_and_superseded_saves_are_dropped_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        build_current_records(Inputs(spark, sample_dir)[CAPTURE.log], CAPTURE)
    )
    assert plan.count("parseJson") == 1
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize("job", [latest_draft, search_visits])
def test_optional_filters_become_equi_join_keys(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert "Join condition: None" in plan
    assert not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "Python")
    )


def test_ranking_distributes_hot_key_across_partitions(spark, lopsided):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        ranked_df = with_rank(lopsided.filter("key = 0"), ["key"], ["id"], "rank")
        partition_sizes = (
            ranked_df.groupBy(F.spark_partition_id()).agg(F.count("rank")).collect()
        )
    assert max(row_count for _, row_count in partition_sizes) < 30_000 / 2


def test_lookup_uses_broadcast_join_when_small_and_skew_join_otherwise(
    spark, lopsided, plan_of
):
    def get_executed_plan():
        joined_df = lopsided.join(
            prepare_skew_join_lookup(lopsided.groupBy("key").count()), "key"
        )
        joined_df.collect()
        return plan_of(joined_df)

    assert "BroadcastHashJoin" in get_executed_plan()
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "SortMergeJoin(skew=true)" in get_executed_plan()
