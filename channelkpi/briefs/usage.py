"""Reports on brief rule compliance, cache hits and usage in visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.briefs.replies import filter_accepted_replies, validate_replies
from channelkpi.briefs.template_writer import ISSUE_COUNT_RANGE, PITCH_COUNT_RANGE
from channelkpi.config import DEFAULT_RUN, RUN_TIME, Run
from channelkpi.functions.columns import first_match
from channelkpi.functions.strict_json import get_list_member, get_string_member
from channelkpi.kpis.decline import declining_categories
from channelkpi.operators.joins import prepare_skew_join_lookup, union_all
from channelkpi.operators.ranking import with_running_max
from channelkpi.sources.inputs import Inputs
from channelkpi.visits.saves import (
    CAPTURE,
    build_current_records,
    validate_saves,
    extract_submissions,
)


def audit_briefs(accepted_replies: DataFrame, declines: DataFrame) -> DataFrame:
    """Check each reply's item counts and that its issues refer to declining categories."""
    flagged_categories = declines.groupBy("dealer_code").agg(
        F.collect_list("aftersales_category").alias("flagged")
    )
    titles = F.transform(
        get_list_member("answer", "top_issues"),
        lambda issue: get_string_member(issue, "title"),
    )
    unsupported_count = (
        "size(filter(titles, title -> array_contains(flagged, title) IS NOT TRUE))"
    )
    return (
        accepted_replies.select(
            "reply_id",
            "dealer_code",
            F.size(get_list_member("answer", "pitch"))
            .between(*PITCH_COUNT_RANGE)
            .alias("pitch_ok"),
            titles.alias("titles"),
        )
        .distinct()
        .join(prepare_skew_join_lookup(flagged_categories), "dealer_code", "left")
        .select(
            "reply_id",
            "dealer_code",
            "pitch_ok",
            F.size("titles").between(*ISSUE_COUNT_RANGE).alias("issues_ok"),
            F.expr(unsupported_count).alias("unsupported_issues"),
        )
        .withColumn(
            "passed", F.expr("pitch_ok AND issues_ok AND unsupported_issues = 0")
        )
    )


def replay_cache(
    requests: DataFrame, accepted_replies: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Reconstruct the state of the insight cache as of each brief request.

    Requests, replies and submissions are unioned into one timeline per dealer, and the latest
    reply and submission are forward-filled. This avoids joining each request to all earlier events.
    """
    timeline = union_all(
        [
            requests.filter("route_name = 'insights'").selectExpr(
                "dealer_code",
                "requested_at AS moment",
                "true AS is_request",
                "request_id",
            ),
            accepted_replies.selectExpr(
                "dealer_code",
                "replied_at AS moment",
                "false AS is_request",
                "struct(reply_id, replied_at, run_date) AS reply",
            ),
            submissions.selectExpr(
                "*", "submitted_at AS moment", "false AS is_request"
            ),
        ]
    ).distinct()
    forward_filled = with_running_max(
        timeline,
        ["dealer_code"],
        ["moment", "is_request", "request_id"],
        ["reply", "submitted_at"],
    )
    run_day = F.expr(f"date(moment - INTERVAL '{RUN_TIME}' HOUR TO SECOND)")
    days_since_friday = F.greatest(F.weekday(run_day) - 4, F.lit(0))
    outcome = first_match(
        [
            ("reply IS NULL", "missing"),
            ("submitted_at > reply.replied_at", "invalidated"),
            ("reply.run_date != current_run_date", "other_run"),
        ],
        "hit",
    )
    return (
        forward_filled.filter("is_request")
        .withColumn("current_run_date", F.date_sub(run_day, days_since_friday))
        .select(
            "request_id",
            "dealer_code",
            "current_run_date",
            "reply.reply_id",
            outcome.alias("outcome"),
        )
    )


def count_citations(accepted_replies: DataFrame, captures: DataFrame) -> DataFrame:
    """Count the dealer's captures that reference each reply, and find the first submitted one."""
    citations = captures.groupBy("dealer_code", "recommendation_id").agg(
        F.expr("count(*) AS citing"),
        F.expr("count_if(status = 'submitted') AS submitted"),
        F.expr(
            "min_by(struct(visit_id, received_at), IF(status = 'submitted', save_seq, NULL))"
        ).alias("earliest"),
    )
    return (
        accepted_replies.select("reply_id", "dealer_code", "run_date")
        .distinct()
        .withColumn("recommendation_id", F.col("reply_id").cast("string"))
        .join(citations, ["dealer_code", "recommendation_id"], "left")
        .selectExpr(
            "reply_id",
            "dealer_code",
            "run_date",
            "coalesce(citing, 0) AS citing_captures",
            "coalesce(submitted, 0) AS submitted_captures",
            "earliest.visit_id AS first_visit_id",
            "earliest.received_at AS submitted_at",
        )
    )


def _load_accepted_replies(inputs: Inputs) -> DataFrame:
    return filter_accepted_replies(validate_replies(inputs["model_replies"]))


def insight_rule_audit(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check this run's accepted briefs against the rules in the model prompt."""
    inputs = Inputs(spark, input_dir)
    run_replies = _load_accepted_replies(inputs).filter(
        F.col("run_date") == run.run_date
    )
    return audit_briefs(
        run_replies, declining_categories(inputs.sales, inputs.categories, run)
    )


def insight_cache_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which brief was cached for each logged request, and whether it was still valid."""
    inputs = Inputs(spark, input_dir)
    submissions = extract_submissions(validate_saves(inputs[CAPTURE.log]))
    return replay_cache(
        inputs["api_requests"], _load_accepted_replies(inputs), submissions
    )


def recommendation_followup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which generated briefs were referenced in a visit capture."""
    inputs = Inputs(spark, input_dir)
    return count_citations(
        _load_accepted_replies(inputs),
        build_current_records(inputs[CAPTURE.log], CAPTURE),
    )
