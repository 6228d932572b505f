"""Incremental ingestion of model replies and visit captures into the insight store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.briefs.cache import (
    INSIGHTS_TABLE,
    filter_after_last_submission,
    find_stale_profiles,
    invalidate_outdated_briefs,
    update_insights,
)
from channelkpi.briefs.replies import (
    validate_and_materialize,
    get_latest_briefs,
    quarantine_replies,
)
from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.profiles.build import PROFILES_TABLE, get_profiled_dealers
from channelkpi.session import run_concurrently
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.intake import IncrementalLogReader
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store
from channelkpi.visits.last_visit import HEADLINE_FIELDS, visit_headlines
from channelkpi.visits.saves import CAPTURE
from channelkpi.visits.upserts import load_saves, read_stored_records

# Names both the input reply log and the store table that holds generated replies.
REPLIES_TABLE = "model_replies"

HEADLINE_COLUMNS = ("dealer_code", "reply_id", "run_date", "generated_at", "summary")


def with_last_visit(
    briefs: DataFrame, capture_store: Store, dealer_keys: Keys | None
) -> DataFrame:
    """Add ``last_visit_meta``, the latest stored visit's headline, to briefs of ``dealer_keys``."""
    headlines = visit_headlines(
        read_stored_records(capture_store, CAPTURE.table, dealer_keys)
    )
    meta = F.struct("visit_date", *HEADLINE_FIELDS).alias("last_visit_meta")
    return briefs.join(headlines.select("dealer_code", meta), "dealer_code", "left")


def catch_up(
    store: Store,
    inputs: Inputs,
    capture_store: Store | None = None,
    delete_voided: bool = True,
) -> None:
    """Incrementally ingest new saves and replies, parsing each once. The caller commits.

    If a ``capture_store`` maintained by another job is given, the save log is not read. If
    ``delete_voided`` is false, submissions stay pending in their feed, where they remain visible
    to readers of briefs.
    """

    def validate_new_replies() -> tuple[IncrementalLogReader, DataFrame | None]:
        reader = IncrementalLogReader(store, inputs, REPLIES_TABLE, "reply_id")
        return reader, (
            None if reader.is_empty else validate_and_materialize(reader.rows)
        )

    load_tasks = [] if capture_store else [lambda: load_saves(store, inputs, CAPTURE)]
    (reader, validated), *_ = run_concurrently(
        store.spark, validate_new_replies, *load_tasks
    )
    if validated is not None:
        run_concurrently(
            store.spark,
            lambda: ingest_replies(store, validated, capture_store, delete_voided),
            lambda: reader.record(validated),
        )
    elif delete_voided:
        invalidate_outdated_briefs(store, capture_store)


def ingest_replies(
    store: Store,
    validated: DataFrame,
    capture_store: Store | None = None,
    delete_voided: bool = True,
) -> None:
    """Upsert accepted replies as insights and quarantine rejected ones. The caller commits."""

    def upsert_briefs() -> None:
        dealer_keys = (
            Keys(validated.select("dealer_code")) if INSIGHTS_TABLE in store else None
        )
        briefs = with_last_visit(
            get_latest_briefs(validated), capture_store or store, dealer_keys
        )
        if delete_voided:
            invalidate_outdated_briefs(store, capture_store, briefs)
        else:
            update_insights(store, briefs)

    run_concurrently(
        store.spark, upsert_briefs, lambda: quarantine_replies(store, validated)
    )


def upsert_answers(store: Store, answers: DataFrame, dealer_keys: Keys) -> None:
    """Upsert each dealer's latest valid answer to a request as its brief. The caller commits.

    Unlike an unsolicited reply, an answer overwrites the stored brief regardless of its id.
    """
    eligible_answers = filter_after_last_submission(store, answers, dealer_keys)
    briefs = store.stage(
        with_last_visit(get_latest_briefs(eligible_answers), store, dealer_keys)
    )
    if not briefs.isEmpty():
        store.patch(INSIGHTS_TABLE, briefs.select("dealer_code"), briefs)


def ingest_insights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each dealer's latest accepted reply into the insights table and return the table."""
    store = Store(spark, output_dir)
    catch_up(store, Inputs(spark, input_dir), delete_voided=False)
    store.commit()
    return store.read(INSIGHTS_TABLE)


def invalidate_insights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    captures_dir: str | None = None,
) -> DataFrame:
    """Update the insight store and delete briefs invalidated by a later visit.

    If ``captures_dir`` is given, visits and submissions are read from that store, which may be
    the output of the capture stream.
    """
    store = Store(spark, output_dir)
    catch_up(
        store,
        Inputs(spark, input_dir),
        Store(spark, captures_dir) if captures_dir else None,
    )
    store.commit()
    return store.read(INSIGHTS_TABLE).select(*HEADLINE_COLUMNS)


def stale_insights(
    spark: SparkSession,
    input_dir: str,
    run: Run = DEFAULT_RUN,
    published_dir: str | None = None,
) -> DataFrame:
    """List the dealers that need a new brief, with the reason.

    The store at ``published_dir`` is never modified. If its profiles or insights table is
    missing, that data is computed from the input tables.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, published_dir)
    profiles = (
        store.read(PROFILES_TABLE)
        if PROFILES_TABLE in store
        else get_profiled_dealers(inputs, run)
    )
    if INSIGHTS_TABLE not in store:
        store = Store(spark)
        catch_up(store, inputs, delete_voided=False)
    return find_stale_profiles(store, profiles)
