"""Lookup of cached briefs for the field app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelkpi.briefs.cache import INSIGHTS_TABLE, read_valid_briefs
from channelkpi.briefs.insights import catch_up
from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.functions.columns import first_match
from channelkpi.profiles.build import PROFILES_TABLE, upsert_run_profiles
from channelkpi.profiles.views import request_counts
from channelkpi.session import run_concurrently
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store

WANTED_BRIEFS_TABLE = "wanted_briefs"


def bootstrap_stores(store: Store, inputs: Inputs, run: Run) -> None:
    """Populate the profiles and insights tables if they are missing. The caller commits."""
    loaders = {
        PROFILES_TABLE: lambda: upsert_run_profiles(store, inputs, run),
        INSIGHTS_TABLE: lambda: catch_up(store, inputs),
    }
    run_concurrently(
        store.spark, *[load for table, load in loaders.items() if table not in store]
    )


def look_up_briefs(store: Store, requests: DataFrame, dealer_keys: Keys) -> DataFrame:
    """Add a lookup ``outcome`` to each requested dealer, plus its brief if ``cached``.

    A brief is served only if its run date matches the dealer's profile; otherwise the outcome is
    ``stale``. A dealer without a profile is an ``unknown_dealer``.
    """
    outcome_rules = [
        ("run_date IS NULL", "unknown_dealer"),
        ("reply_id IS NULL", "stale"),
    ]
    join_keys = ["dealer_code", "run_date"]
    briefs = read_valid_briefs(store, dealer_keys)
    return (
        requests.join(
            store.fetch(PROFILES_TABLE, dealer_keys).select(*join_keys),
            "dealer_code",
            "left",
        )
        .join(briefs, join_keys, "left")
        .select(
            *requests.columns,
            first_match(outcome_rules, "cached").alias("outcome"),
            "run_date",
            *briefs.drop(*join_keys).columns,
        )
    )


def brief_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Look up the brief for each dealer requested by the field app and record stale dealers.

    Published profiles and briefs are not modified; either table is bootstrapped first if missing.
    Stale dealers are written to the ``wanted_briefs`` table for on-demand generation.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    bootstrap_stores(store, inputs, run)
    requests = store.stage(request_counts(inputs["api_requests"], "insights"))
    results = look_up_briefs(store, requests, Keys(requests.select("dealer_code")))
    store.replace(
        WANTED_BRIEFS_TABLE,
        results.filter("outcome = 'stale'").select("dealer_code", "run_date"),
    )
    store.commit()
    return results
