"""Update the insight store from streams of model replies and capture saves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from channelkpi.briefs.cache import update_insights
from channelkpi.briefs.replies import (
    validate_and_materialize,
    get_latest_briefs,
    quarantine_replies,
)
from channelkpi.operators.joins import union_all
from channelkpi.session import run_concurrently
from channelkpi.sources.store import Store
from channelkpi.streaming.runner import start_updates
from channelkpi.visits.saves import CAPTURE, get_submission_times, prepare_saves
from channelkpi.visits.upserts import quarantine_saves


def _apply_events(store: Store, events: DataFrame) -> None:
    replies_df, saves_df = run_concurrently(
        store.spark,
        lambda: validate_and_materialize(events.filter("reply_id IS NOT NULL")),
        lambda: store.stage(
            prepare_saves(events.filter("save_seq IS NOT NULL"), CAPTURE)
        ),
    )
    run_concurrently(
        store.spark,
        lambda: update_insights(
            store, get_latest_briefs(replies_df), get_submission_times(saves_df)
        ),
        lambda: quarantine_replies(store, replies_df),
        lambda: quarantine_saves(store, CAPTURE, saves_df),
    )


def start_insight_updates(
    replies: DataFrame, saves: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that stores briefs from replies and deletes them once a later visit is submitted.

    Both streams are unioned into one query so that the store has a single writer.
    """
    return start_updates(union_all([replies, saves]), store_dir, _apply_events, every)
