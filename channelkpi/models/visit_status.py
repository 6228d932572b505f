"""Classify a visit's status from its notes, using naive Bayes on unigrams and bigrams."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.session import materialize
from channelkpi.sources.inputs import Inputs
from channelkpi.visits.followup import filter_dated_visits
from channelkpi.visits.saves import (
    CAPTURE,
    RECORD_KEYS,
    build_current_records,
    get_form_field,
)

RATINGS = ("green", "amber", "red")

# Fallback prediction when there are no rated visits to train on.
_NEUTRAL_RATING = "amber"


def _with_features(visits: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(
        F.upper(F.lower("visit_notes")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    with_bigrams = NGram(inputCol="words", outputCol="pairs").transform(
        visits.withColumn("words", tokens)
    )
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 16)
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )


def predict_ratings(captures: DataFrame, cutoff: date) -> DataFrame:
    """Train on rated visits before ``cutoff``, and predict ratings for later and unrated visits."""
    rating = get_form_field("overall_status")
    visits = materialize(
        filter_dated_visits(captures)
        .select(
            *RECORD_KEYS,
            "visit_day",
            get_form_field("visit_notes"),
            F.when(rating.isin(*RATINGS), rating).alias("overall_status"),
        )
        .filter("visit_notes != ''")
    )
    visits = _with_features(visits)
    is_training = F.col("overall_status").isNotNull() & (F.col("visit_day") < cutoff)
    training_df = visits.filter(is_training)
    scoring_df = visits.filter(~is_training)
    classes = sorted(
        row[0] for row in training_df.select("overall_status").distinct().collect()
    )
    if not classes:
        return scoring_df.select(
            *RECORD_KEYS,
            "overall_status",
            F.lit(_NEUTRAL_RATING).alias("predicted_status"),
        )
    label = F.array_position(F.lit(classes), F.col("overall_status")) - 1
    model = NaiveBayes(smoothing=0.01).fit(training_df.withColumn("label", label))
    predicted = F.get(F.lit(classes), F.col("prediction").cast("int")).alias(
        "predicted_status"
    )
    return model.transform(scoring_df).select(*RECORD_KEYS, "overall_status", predicted)


def visit_status_model(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict the ratings that field staff omitted, holding out the latest visits as a test set."""
    captures = build_current_records(Inputs(spark, input_dir)[CAPTURE.log], CAPTURE)
    return predict_ratings(captures, run.month(2))
