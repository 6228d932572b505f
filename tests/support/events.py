"""Collect Spark scan and shuffle metrics from a temporary event log."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class ExecutionMetrics:
    """Scan and shuffle metrics. ``scans`` holds the file location and row count of each scan."""

    scans: list = field(default_factory=list)
    shuffled_bytes: int = 0

    def rows_read(self, path=""):
        return sum(row_count for location, row_count in self.scans if path in location)


@contextmanager
def recorded(spark):
    """Yield an `ExecutionMetrics` for the ``with`` block, populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = context.getConf()
    for setting in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{setting}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        yield metrics
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    _accumulate_metrics(
        metrics, map(json.loads, (log_dir / "events").read_bytes().splitlines())
    )


def _accumulate_metrics(metrics, events):
    locations = {}
    for event in events:
        locations.update(_find_scan_row_counters(event.get("sparkPlanInfo")))
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            shuffle_write = event["Task Metrics"]["Shuffle Write Metrics"]
            metrics.shuffled_bytes += shuffle_write["Shuffle Bytes Written"]
            counters = [
                c for c in event["Task Info"]["Accumulables"] if c["ID"] in locations
            ]
            metrics.scans += [(locations[c["ID"]], int(c["Update"])) for c in counters]


def _find_scan_row_counters(node):
    """Yield the row-count accumulator id and file location of each Parquet scan in the plan."""
    if node:
        for metric in (
            node["metrics"] if node["metadata"].get("Format") == "Parquet" else ()
        ):
            if metric["name"] == "number of output rows":
                yield metric["accumulatorId"], node["metadata"]["Location"]
        for child in node["children"]:
            yield from _find_scan_row_counters(child)
