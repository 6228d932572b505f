"""Maintain current records and each dealer's open drafts from streamed save requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelkpi.operators.joins import join_null_safe
from channelkpi.operators.ranking import first_per_group
from channelkpi.session import materialize
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store
from channelkpi.streaming.runner import start_updates
from channelkpi.visits.saves import (
    CAPTURE,
    RECORD_KEYS,
    FormSpec,
    filter_accepted_saves,
    validate_saves,
    latest_saves,
)
from channelkpi.visits.upserts import merge_saves, read_stored_records

OPEN_DRAFTS = "open_drafts"

_CAPTURE_STATES = "capture_states"


def start_record_upserts(
    saves: DataFrame, form: FormSpec, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts saves into a form's records table and quarantines invalid ones."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        merge_saves(store, form, batch_df)

    return start_updates(saves, store_dir, process_batch, every)


def open_drafts(captures_df: DataFrame) -> DataFrame:
    """Return the draft count and the most recently edited draft per dealer and form type."""
    group_keys = ["dealer_code", "form_type"]
    drafts_df = materialize(captures_df.filter("status = 'draft'"))
    counts_df = drafts_df.groupBy(*group_keys).agg(F.expr("count(*) AS open_drafts"))
    latest_df = first_per_group(drafts_df, group_keys, ["-updated_at", "visit_id"])
    return join_null_safe(counts_df, latest_df, group_keys).select(
        *group_keys, "open_drafts", "visit_id", "save_seq", "updated_at"
    )


def _update_open_drafts(store: Store, accepted: DataFrame) -> None:
    """Recompute open drafts for the batch's dealers, which also removes groups with none left."""
    updates_df = store.stage(latest_saves(accepted))
    store.append_bucketed(_CAPTURE_STATES, updates_df, RECORD_KEYS, latest_saves)
    dealer_keys = Keys(updates_df.select("dealer_code"))
    captures_df = read_stored_records(store, _CAPTURE_STATES, dealer_keys)
    store.patch(OPEN_DRAFTS, dealer_keys.rows, open_drafts(captures_df))


def start_open_drafts(
    saves: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates the ``open_drafts`` table.

    When the latest draft is submitted, the next most recent open draft replaces it.
    """
    accepted_stream = filter_accepted_saves(validate_saves(saves), CAPTURE).select(
        *RECORD_KEYS, "save_seq", "status", "form_type", "updated_at"
    )
    return start_updates(accepted_stream, store_dir, _update_open_drafts, every)
