"""The insight store: one cached brief per dealer, valid until a new run or visit invalidates it.

This module is the single source of truth for brief validity. Every job that writes, serves or
requests briefs goes through it, which keeps them consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelkpi.functions.columns import first_match
from channelkpi.operators.joins import union_all
from channelkpi.operators.ranking import first_per_group
from channelkpi.session import create_empty_df, run_concurrently
from channelkpi.sources.change_feed import ChangeFeed
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store
from channelkpi.visits.saves import get_latest_submissions

INSIGHTS_TABLE = "insights"

# Dealers with submitted captures, and the timestamp of their latest submission.
INVALIDATED_BRIEFS_TABLE = "voided_briefs"

# Per dealer: the latest submission time and the last reply invalidated by a submission.
INVALIDATIONS_TABLE = "insight_voids"
_INVALIDATION_SCHEMA = "dealer_code string, submitted_at timestamp_ntz, voided_reply_id bigint, voided_run_date date"

_IS_OUTDATED = "submitted_at > generated_at"


def get_submission_feed(capture_store: Store) -> ChangeFeed:
    """Return the change feed of submissions in ``capture_store``."""
    return ChangeFeed(capture_store, INVALIDATED_BRIEFS_TABLE, "dealer_code")


def update_insights(
    store: Store, briefs: DataFrame | None = None, submitted: DataFrame | None = None
) -> None:
    """Upsert ``briefs`` and delete the insights invalidated by ``submitted``. The caller commits.

    Conflicts are resolved by reply ID and timestamp, not call order: an older reply never replaces
    a newer one, even if the newer one was deleted. Only the affected dealers' rows are read, and
    only changed briefs are written.
    """
    if submitted is None and INSIGHTS_TABLE not in store:
        store.replace(INSIGHTS_TABLE, briefs, keys=["dealer_code"])
        return
    candidates = []
    invalidations = [
        create_empty_df(store.spark, StructType.fromDDL(_INVALIDATION_SCHEMA))
    ]
    if briefs is not None:
        briefs = store.stage(briefs) if INSIGHTS_TABLE in store else briefs
        candidates.append(briefs.withColumn("_new", F.lit(True)))
    if submitted is not None:
        invalidations.append(submitted)
    if INSIGHTS_TABLE in store:
        dealers = Keys(
            union_all(df.select("dealer_code") for df in candidates + invalidations)
        )
        if dealers.is_empty:
            return
        candidates.append(
            store.fetch(INSIGHTS_TABLE, dealers).withColumn("_new", F.lit(False))
        )
        invalidations += (
            [store.fetch(INVALIDATIONS_TABLE, dealers)]
            if INVALIDATIONS_TABLE in store
            else []
        )

    latest_briefs = first_per_group(
        union_all(candidates), ["dealer_code"], ["-reply_id", "_new"]
    )
    merged = store.stage(
        _with_invalidation_status(latest_briefs, union_all(invalidations))
    )
    invalidation_updates = merged.filter("submitted_at IS NOT NULL").select(
        *invalidations[0].columns
    )
    changed_keys = merged.filter("_new OR _voided").select("dealer_code")
    upserts = merged.filter("_new AND NOT _voided").select(
        *latest_briefs.drop("_new").columns
    )
    run_concurrently(
        store.spark,
        lambda: store.patch(
            INVALIDATIONS_TABLE,
            invalidation_updates.select("dealer_code"),
            invalidation_updates,
        ),
        lambda: store.patch(INSIGHTS_TABLE, changed_keys, upserts),
    )


def _with_invalidation_status(
    latest_briefs: DataFrame, invalidations: DataFrame
) -> DataFrame:
    """Return each dealer's latest brief, ``_voided`` flag and updated `INVALIDATIONS_TABLE` row."""
    latest_invalidations = invalidations.groupBy("dealer_code").agg(
        *[F.max(name).alias(name) for name in invalidations.drop("dealer_code").columns]
    )
    should_update = f"{_IS_OUTDATED} AND (reply_id < voided_reply_id) IS NOT TRUE"
    return latest_briefs.join(latest_invalidations, "dealer_code", "full").withColumns(
        {
            "_voided": F.expr(
                f"({_IS_OUTDATED} OR _new AND reply_id <= voided_reply_id) IS TRUE"
            ),
            "voided_reply_id": F.expr(
                f"IF({should_update}, reply_id, voided_reply_id)"
            ),
            "voided_run_date": F.expr(
                f"IF({should_update}, run_date, voided_run_date)"
            ),
        }
    )


def invalidate_outdated_briefs(
    store: Store, capture_store: Store | None = None, briefs: DataFrame | None = None
) -> None:
    """Delete briefs invalidated by unread submissions in ``capture_store``. The caller commits.

    ``capture_store`` defaults to ``store``. No log is read. Any new ``briefs`` are upserted in the
    same step.
    """
    feed = get_submission_feed(capture_store or store)
    submitted = feed.unread(store)
    if submitted is not None or briefs is not None:
        update_insights(store, briefs, submitted)
        feed.mark_read(store)


def filter_after_last_submission(
    store: Store, replies: DataFrame, dealers: Keys
) -> DataFrame:
    """Drop replies for ``dealers`` that predate the dealer's latest processed submission."""
    if INVALIDATIONS_TABLE not in store:
        return replies
    submitted = store.fetch(INVALIDATIONS_TABLE, dealers).select(
        "dealer_code", "submitted_at"
    )
    return (
        replies.join(submitted, "dealer_code", "left")
        .filter("(submitted_at > replied_at) IS NOT TRUE")
        .drop("submitted_at")
    )


def read_valid_briefs(store: Store, dealers: Keys | None = None) -> DataFrame:
    """Read the briefs not invalidated by a stored submission, optionally only for ``dealers``."""
    return _read_stored_briefs(store, dealers).filter("NOT outdated").drop("outdated")


def _read_stored_briefs(store: Store, dealers: Keys | None) -> DataFrame:
    """Read the insights, flagging as ``outdated`` those with a pending invalidation in the feed."""
    insights = store.fetch(INSIGHTS_TABLE, dealers)
    pending = get_submission_feed(store).unread(store)
    if pending is None:
        return insights.withColumn("outdated", F.lit(False))
    submitted = get_latest_submissions(dealers.pick(pending) if dealers else pending)
    return (
        insights.join(submitted, "dealer_code", "left")
        .withColumn("outdated", F.expr(f"({_IS_OUTDATED}) IS TRUE"))
        .drop("submitted_at")
    )


def find_stale_profiles(
    store: Store, profiles: DataFrame, dealers: Keys | None = None
) -> DataFrame:
    """Return the profiles with no valid brief (see `read_valid_briefs`) for their run date.

    The ``reason`` column is ``missing``, ``invalidated`` or ``other_run``. If ``profiles`` covers
    only a subset of dealers, pass them as ``dealers`` to avoid reading other briefs.
    """
    briefs = _read_stored_briefs(store, dealers).selectExpr(
        "dealer_code", "run_date AS insight_run_date", "outdated"
    )
    if INVALIDATIONS_TABLE in store:
        deleted = (
            store.fetch(INVALIDATIONS_TABLE, dealers)
            .filter("voided_reply_id IS NOT NULL")
            .join(briefs.select("dealer_code"), "dealer_code", "left_anti")
        )
        briefs = briefs.union(
            deleted.selectExpr("dealer_code", "voided_run_date", "true")
        )
    reason = first_match(
        [
            ("outdated", "invalidated"),
            ("insight_run_date IS NULL", "missing"),
            ("insight_run_date != run_date", "other_run"),
        ]
    )
    return (
        profiles.select("dealer_code", "run_date")
        .join(briefs, "dealer_code", "left")
        .select("dealer_code", "run_date", reason.alias("reason"), "insight_run_date")
        .filter("reason IS NOT NULL")
    )
