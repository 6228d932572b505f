"""Brief service: invalidate briefs on new captures, serve cache hits, and generate on misses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.briefs.cache import (
    INSIGHTS_TABLE,
    invalidate_outdated_briefs,
    get_submission_feed,
)
from channelkpi.briefs.context import build_dealer_requests
from channelkpi.briefs.insights import REPLIES_TABLE, upsert_answers
from channelkpi.briefs.lookup import bootstrap_stores, look_up_briefs
from channelkpi.briefs.replies import validate_and_materialize, quarantine_replies
from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.functions.columns import first_match
from channelkpi.plans.cycles import Cycle, split_into_cycles
from channelkpi.profiles.build import PROFILES_TABLE
from channelkpi.profiles.views import request_counts
from channelkpi.session import run_concurrently
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store
from channelkpi.visits.saves import CAPTURE
from channelkpi.visits.upserts import load_saves

OUTCOMES_TABLE = "brief_outcomes"
CYCLE_REQUESTS_TABLE = "brief_cycle_requests"

# Default cycle start times on the run date, in UTC.
CYCLE_TIMES = (time(12), time(15))

_SERVED_CYCLES_KEY = "served_brief_cycles"
_DEALER_RUN_KEYS = ["dealer_code", "run_date"]


def serve_cycle(store: Store, inputs: Inputs, cycle: Cycle) -> None:
    """Run one cycle on a store with profiles and briefs, appending results to ``brief_outcomes``.

    Reads only the cycle's log rows and the stored rows of the dealers they reference. All changes
    are committed together, and a completed cycle is skipped.
    """
    if cycle.is_done(store, _SERVED_CYCLES_KEY):
        return
    logs = cycle.logs(inputs)
    invalidated_briefs, requested_dealers, replies = run_concurrently(
        store.spark,
        lambda: _store_captures(store, logs),
        lambda: store.stage(request_counts(logs["api_requests"], "insights")),
        lambda: validate_and_materialize(logs[REPLIES_TABLE]),
    )
    requested_keys = Keys(requested_dealers.select("dealer_code"))
    lookup_results = look_up_briefs(store, requested_dealers, requested_keys)
    cache_misses = store.stage(
        lookup_results.filter("outcome = 'stale'").select(*_DEALER_RUN_KEYS)
    )
    missed_keys = Keys(cache_misses.select("dealer_code"))

    def write_requests() -> None:
        requests = build_dealer_requests(
            store, inputs, store.fetch(PROFILES_TABLE, missed_keys), missed_keys
        )
        store.append(CYCLE_REQUESTS_TABLE, cycle.numbered(requests))

    def serve_briefs() -> None:
        upsert_answers(
            store,
            replies.join(cache_misses, _DEALER_RUN_KEYS, "left_semi"),
            missed_keys,
        )
        outcomes = _build_outcomes(
            look_up_briefs(store, requested_dealers, requested_keys),
            cache_misses,
            invalidated_briefs,
        )
        store.append(OUTCOMES_TABLE, cycle.numbered(outcomes))

    run_concurrently(
        store.spark,
        write_requests,
        serve_briefs,
        lambda: quarantine_replies(store, replies),
    )
    cycle.commit(store, _SERVED_CYCLES_KEY)


def _store_captures(store: Store, logs: Inputs) -> DataFrame:
    """Load capture saves, delete the briefs they invalidate, and return the deleted briefs' IDs."""
    load_saves(store, logs, CAPTURE)
    dealer_keys = Keys(get_submission_feed(store).unread(store).select("dealer_code"))
    previous_briefs = store.fetch(INSIGHTS_TABLE, dealer_keys).selectExpr(
        "dealer_code", "reply_id AS voided_reply_id"
    )
    invalidate_outdated_briefs(store)
    return previous_briefs.join(
        store.fetch(INSIGHTS_TABLE, dealer_keys), "dealer_code", "left_anti"
    )


def _build_outcomes(
    lookup_results: DataFrame, cache_misses: DataFrame, invalidated_briefs: DataFrame
) -> DataFrame:
    outcome = first_match(
        [
            ("outcome IS NULL", "not_requested"),
            ("outcome = 'unknown_dealer'", "unknown_dealer"),
            ("was_missed IS NULL", "cached"),
            ("outcome = 'cached'", "generated"),
        ],
        "failed",
    )
    return (
        lookup_results.join(
            cache_misses.selectExpr("dealer_code", "true AS was_missed"),
            "dealer_code",
            "left",
        )
        .join(invalidated_briefs, "dealer_code", "full")
        .select(
            "dealer_code",
            F.zeroifnull("request_count").alias("request_count"),
            "voided_reply_id",
            outcome.alias("outcome"),
            "reply_id",
            "summary",
            "last_visit_meta",
        )
    )


def brief_service_cycles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    cut_offs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Serve each cycle's brief requests from the cache, and store a new brief for every miss.

    A cycle starts at each of ``cut_offs``, by default 12:00 and 15:00 on the run date. A store
    without profiles or briefs is first bootstrapped from the data before the first cut-off. Model
    responses are read from the reply log. Returns one outcome per cycle for each dealer whose
    brief was requested or invalidated.
    """
    cut_offs = cut_offs or [
        datetime.combine(run.run_date, start) for start in CYCLE_TIMES
    ]
    bootstrap_cycle, *cycles = split_into_cycles(cut_offs, first_number=0)
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    bootstrap_stores(store, bootstrap_cycle.logs(inputs), run)
    store.commit()
    for cycle in cycles:
        serve_cycle(store, inputs, cycle)
    return store.read(OUTCOMES_TABLE)
