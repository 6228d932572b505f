"""Health ratings that rank each dealer against the others in its country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.operators.ranking import with_ntile

# Labels for the bottom, middle and top terciles.
HEALTH_TAGS = ("Critical", "Needs Monitoring", "Stable")

# Ranking value for dealers with a null growth rate, such as new dealers.
MISSING_GROWTH_SENTINEL = -999999


def with_health_rating(
    df: DataFrame, metric: str, fill_value: float, ties: Sequence[str], tag: str
) -> DataFrame:
    """Split each country into terciles by ``metric``, adding ``health_tile`` and the label column ``tag``.

    Apply region filters only afterwards, since a dealer is rated against its whole country.
    """
    filled_df = df.withColumn("_metric", F.coalesce(metric, F.lit(fill_value)))
    return (
        with_ntile(
            filled_df, ["country"], ["_metric", *ties], "health_tile", len(HEALTH_TAGS)
        )
        .withColumn(tag, F.element_at(F.lit(list(HEALTH_TAGS)), F.col("health_tile")))
        .drop("_metric")
    )
