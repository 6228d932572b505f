"""Churn model that predicts which of a dealer's customers will not buy again next quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.models.learning import fit_probability
from channelkpi.session import materialize
from channelkpi.sources.inputs import KNOWN_CUSTOMER_FILTER, Inputs

_FEATURES = (
    "log(buying_days)",
    "log1p(earlier_days)",
    "log(buying_days + earlier_days)",
    "days_since_last",
)


def _build_example(run: Run, months_ago: int) -> Column:
    """Build a customer's features as of ``months_ago``, with the following quarter's label."""

    def count_purchase_days(start: int, end: int) -> Column:
        return F.count_if(Period(run.month(start), run.month(end)).holds()).cast("int")

    invoice_date = F.col("invoice_date")
    cutoff = F.lit(run.month(months_ago))
    return F.struct(
        F.lit(months_ago).alias("back"),
        count_purchase_days(months_ago + 3, months_ago).alias("buying_days"),
        count_purchase_days(months_ago + 12, months_ago + 3).alias("earlier_days"),
        F.datediff(cutoff, F.max(F.when(invoice_date < cutoff, invoice_date))).alias(
            "days_since_last"
        ),
        (count_purchase_days(months_ago, months_ago - 3) == 0).alias("lapsed"),
    )


def predict_lapses(sales: DataFrame, run: Run) -> DataFrame:
    """Predict the probability of no purchase in the last three full months from earlier data.

    The model is trained on customer outcomes from the preceding quarter.
    """
    scoring_offset, training_offset = 3, 6
    examples = materialize(
        sales.filter(run.last_months(training_offset + 12).holds())
        .filter(f"dealer_code IS NOT NULL AND {KNOWN_CUSTOMER_FILTER}")
        .select("dealer_code", "customer_code", "invoice_date")
        .distinct()
        .groupBy("dealer_code", "customer_code")
        .agg(
            F.array(
                _build_example(run, scoring_offset),
                _build_example(run, training_offset),
            ).alias("examples")
        )
        .selectExpr("dealer_code", "customer_code", "inline(examples)")
        .filter("buying_days > 0")
    )
    probability = fit_probability(
        examples.filter(F.col("back") == training_offset), _FEATURES, "lapsed"
    )
    return examples.filter(F.col("back") == scoring_offset).select(
        "dealer_code",
        "customer_code",
        "buying_days",
        "lapsed",
        probability.alias("lapse_probability"),
    )


def customer_lapse_model(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict which customers will stop buying, as an early warning of falling customer counts."""
    return predict_lapses(Inputs(spark, input_dir).sales, run)
