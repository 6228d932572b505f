"""Tests for the shared directory, concurrent actions and the CLI."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from channelkpi import Store
from channelkpi.cli import main
from channelkpi.session import resolve_output_dir, get_shared_dir, run_concurrently
from tests.support.compare import collect_by_key
from tests.support.rows import make_booking, dealer, make_sales_line, write_rows


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    assert resolve_output_dir(spark, None).startswith("hdfs:///shared/channelkpi-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_shared_dir(make_session("local[2]"))).is_dir()


def test_failing_action_does_not_cancel_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_cli_forwards_run_date_and_regions(spark, tables, tmp_path, capsys):
    regions = {"D1": "NORTH", "D2": "SOUTH", "D3": "WEST"}
    input_dir = tables(
        dealer_master=[dealer(code, region=region) for code, region in regions.items()],
        dealer_months=[
            make_booking(code, 2031, 1, sales_actual_ytd=code[1]) for code in regions
        ],
    )
    output_args = [
        "--output-dir",
        str(tmp_path / "csv"),
        "--save",
        str(tmp_path / "rows"),
    ]
    run_args = ["--run-date", "2031-02-03", "--region", "NORTH", "--region", "SOUTH"]
    main(["abc_segmentation", input_dir, *output_args, *run_args])
    saved_df = spark.read.parquet(str(tmp_path / "rows"))
    assert collect_by_key(saved_df, "dealer_code", "segment") == {"D2": "A", "D1": "B"}
    assert list((tmp_path / "csv").glob("*.csv"))
    assert "Garage D2" in capsys.readouterr().out


def test_cli_exits_with_message_when_no_run_is_published(spark, out):
    with pytest.raises(SystemExit, match="No run has been published"):
        main(["report", out])


def test_cli_runs_stream_over_landing_files(spark, tmp_path, out):
    for number in (1, 2):
        path = tmp_path / f"sellout_lines.parquet/{number}.parquet"
        write_rows(path, "sellout_lines", [make_sales_line(customer_code=f"C{number}")])
    main(
        [
            "stream",
            "customer_counts",
            str(tmp_path),
            "--output-dir",
            out,
            "--files-per-batch=1",
        ]
    )
    store = Store(spark, out)
    assert store.notes["last_batch"] == 1
    assert collect_by_key(
        store.read("customer_counts"), "dealer_code", "customer_count"
    ) == {"D1": 2}
