"""ABC segmentation of dealers by year-to-date sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.functions.numbers import round_to_euros
from channelkpi.operators.ranking import with_ntile
from channelkpi.sources.csv_results import publish_csv
from channelkpi.sources.inputs import Inputs

SEGMENTS = ("A", "B", "C")
CSV_ORDER = ("-ytd_sales_eur", "quantile", "dealer_code")


def compute_ytd_sales(dealer_months: DataFrame, year: int) -> DataFrame:
    """Return each dealer's maximum ``ytd_sales`` in ``year``; later returns do not reduce it."""
    return (
        dealer_months.filter(F.col("cal_year") == year)
        .filter("dealer_code IS NOT NULL AND sales_actual_ytd IS NOT NULL")
        .groupBy("dealer_code")
        .agg(F.max("sales_actual_ytd").alias("ytd_sales"))
    )


def with_segment(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Split each group into terciles by ``ytd_sales``, adding ``quantile`` and ``segment``."""
    bucketed = with_ntile(
        df, keys, ["-ytd_sales", "dealer_code"], "quantile", len(SEGMENTS)
    )
    return bucketed.withColumn(
        "segment", F.element_at(F.lit(list(SEGMENTS)), F.col("quantile"))
    )


def segment_dealers(
    dealer_months: DataFrame, dealers: DataFrame, run: Run
) -> DataFrame:
    """Segment the dealers registered in the run's regions, ranking across all countries."""
    sales = compute_ytd_sales(dealer_months, run.run_date.year)
    return with_segment(
        sales.join(dealers.filter(run.in_regions()), "dealer_code")
    ).select(
        "dealer_code",
        "dealer_name",
        "region",
        "country",
        "dealer_city",
        round_to_euros("ytd_sales").alias("ytd_sales_eur"),
        "quantile",
        "segment",
    )


def load_dealer_tiers(inputs: Inputs, run: Run) -> DataFrame:
    """Apply `segment_dealers` to the input tables."""
    return segment_dealers(inputs["dealer_months"], inputs.dealers, run)


def abc_segmentation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Segment dealers into A, B and C terciles by year-to-date sales, and write them as CSV."""
    return publish_csv(
        load_dealer_tiers(Inputs(spark, input_dir), run), output_dir, CSV_ORDER
    )
