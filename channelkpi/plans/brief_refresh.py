"""Brief refresh job: check the cache, write model requests, then validate and store the replies."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from channelkpi.briefs.cache import INSIGHTS_TABLE, find_stale_profiles
from channelkpi.briefs.context import (
    REQUESTS_TABLE,
    load_brief_profiles,
    build_dealer_requests,
)
from channelkpi.briefs.insights import REPLIES_TABLE, catch_up, upsert_answers
from channelkpi.briefs.replies import validate_and_materialize, quarantine_replies
from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.functions.columns import first_match
from channelkpi.plans.cycles import split_into_cycles
from channelkpi.session import run_concurrently
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store

# Scheduled start time of the job on the run date, in UTC.
START_TIME = time(12)


def refresh_briefs(
    store: Store, inputs: Inputs, run: Run, started_at: datetime
) -> DataFrame:
    """Refresh briefs that do not match their profile's run, and return each dealer's outcome.

    Replies and saves from before ``started_at`` populate the cache. The run's replies from then on
    are treated as the model's responses to this job's requests. All changes are committed together.
    """
    prior_cycle, current_cycle = split_into_cycles([started_at])
    profiles, _ = run_concurrently(
        inputs.spark,
        lambda: load_brief_profiles(store, inputs, run, include_baskets=False),
        lambda: catch_up(store, prior_cycle.logs(inputs)),
    )
    join_keys = ["dealer_code", "run_date"]
    stale_dealers = store.stage(find_stale_profiles(store, profiles).select(*join_keys))
    stale_keys = Keys(stale_dealers.select("dealer_code"))

    def write_requests() -> None:
        store.replace(
            REQUESTS_TABLE,
            build_dealer_requests(store, inputs, stale_keys.pick(profiles), stale_keys),
        )

    replies = validate_and_materialize(
        current_cycle.logs(inputs)[REPLIES_TABLE].join(
            stale_dealers, join_keys, "left_semi"
        )
    )
    run_concurrently(
        inputs.spark,
        write_requests,
        lambda: upsert_answers(store, replies, stale_keys),
        lambda: quarantine_replies(store, replies),
    )
    store.commit()
    return _build_outcomes(
        profiles.select(*join_keys), stale_dealers, replies, store.read(INSIGHTS_TABLE)
    )


def _build_outcomes(
    dealers: DataFrame,
    stale_dealers: DataFrame,
    replies: DataFrame,
    insights: DataFrame,
) -> DataFrame:
    outcome = first_match(
        [
            ("was_stale IS NULL", "cached"),
            ("insight_run_date = run_date", "generated"),
            ("was_answered", "failed"),
        ],
        "pending",
    )
    stored_insights = insights.selectExpr(
        "dealer_code", "reply_id", "run_date AS insight_run_date"
    )
    answered_dealers = replies.selectExpr(
        "dealer_code", "true AS was_answered"
    ).distinct()
    return (
        dealers.join(
            stale_dealers.selectExpr("dealer_code", "true AS was_stale"),
            "dealer_code",
            "left",
        )
        .join(answered_dealers, "dealer_code", "left")
        .join(stored_insights, "dealer_code", "left")
        .select("dealer_code", outcome.alias("outcome"), "reply_id", "insight_run_date")
    )


def insight_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    started_at: datetime | None = None,
) -> DataFrame:
    """Reuse cached briefs, write requests for the other dealers, and store the model's replies."""
    started_at = started_at or datetime.combine(run.run_date, START_TIME)
    return refresh_briefs(
        Store(spark, output_dir), Inputs(spark, input_dir), run, started_at
    )
