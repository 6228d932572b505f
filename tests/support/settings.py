"""Temporarily override the Spark session configuration in a test."""

from contextlib import contextmanager

# Disable partition coalescing and automatic broadcast joins, and use a time zone far from UTC.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    _apply_conf(spark, values)
    try:
        yield
    finally:
        _apply_conf(spark, original_conf)


def _apply_conf(spark, values):
    for key, value in values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
