"""Upsert saves into the stored visit and capture tables, and quarantine rejected saves."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.briefs.cache import (
    INSIGHTS_TABLE,
    invalidate_outdated_briefs,
    get_submission_feed,
)
from channelkpi.operators.joins import union_all
from channelkpi.session import materialize, run_concurrently
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.intake import IncrementalLogReader
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store
from channelkpi.visits.saves import (
    CAPTURE,
    FORMS,
    RECORD_KEYS,
    VISIT,
    FormSpec,
    build_current_records,
    form_data,
    validate_saves,
    get_latest_submissions,
    latest_saves,
    filter_rejected_saves,
    get_submission_times,
    prepare_saves,
    with_parsed_body,
)


def quarantine_table_name(form: FormSpec) -> str:
    """Return the name of the table that stores a form's rejected saves."""
    return f"rejected_{form.log}"


def quarantine_saves(store: Store, form: FormSpec, judged: DataFrame) -> None:
    """Insert rejected saves into the quarantine table, deduplicating redeliveries."""
    store.insert_new(
        quarantine_table_name(form), filter_rejected_saves(judged), ["save_seq"]
    )


def merge_saves(
    store: Store,
    form: FormSpec,
    saves: DataFrame,
    *callbacks: Callable[[DataFrame], object],
) -> None:
    """Merge a batch of saves and pass the validated rows to ``callbacks``. The caller must commit.

    Each body is parsed once, and the batch's records are appended to the stored table. Replaying a
    batch is idempotent. Capture submissions are also published to the feed returned by
    `get_submission_feed`.
    """
    validated = store.stage(prepare_saves(saves, form))
    accepted = validated.filter("outcome = 'accepted'").select(
        *RECORD_KEYS, "save_seq", "received_at", *form.members, "body_json"
    )
    writes = [
        partial(
            store.append_bucketed,
            form.table,
            latest_saves(accepted),
            RECORD_KEYS,
            latest_saves,
        ),
        partial(quarantine_saves, store, form, validated),
        *[partial(callback, validated) for callback in callbacks],
    ]
    if form == CAPTURE:
        submissions = get_latest_submissions(get_submission_times(validated))
        writes.append(partial(get_submission_feed(store).publish, submissions))
    run_concurrently(store.spark, *writes)


def load_saves(store: Store, inputs: Inputs, form: FormSpec) -> None:
    """Merge unprocessed saves from the log, including late arrivals. The caller must commit."""
    reader = IncrementalLogReader(store, inputs, form.log, "save_seq")
    if not reader.is_empty:
        merge_saves(store, form, reader.rows, reader.record)


def read_stored_records(
    store: Store, table: str, dealers: Keys | None = None
) -> DataFrame:
    """Read each visit's current record with its raw body, optionally filtered to ``dealers``.

    All saves of a visit are in one bucket, so finding the latest needs no shuffle. A dealer's
    visits are distributed across all buckets, so large dealers do not cause skew.
    """
    return latest_saves(store.fetch(table, dealers))


def read_published_records(
    inputs: Inputs, form: FormSpec, published_dir: str | None
) -> DataFrame:
    """Read current records from the store at ``published_dir``, or from the log if it is None."""
    if published_dir:
        return read_stored_records(Store(inputs.spark, published_dir), form.table)
    return build_current_records(inputs[form.log], form)


def _read_output_records(store: Store, form: FormSpec) -> DataFrame:
    records = with_parsed_body(read_stored_records(store, form.table))
    return records.select(
        *RECORD_KEYS, "save_seq", "received_at", *form.members, form_data()
    )


def visit_upserts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the visit save log into the stored table and return the current visits."""
    store = Store(spark, output_dir)
    load_saves(store, Inputs(spark, input_dir), VISIT)
    store.commit()
    return _read_output_records(store, VISIT)


def capture_upserts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the capture save log into the stored table and return the current captures.

    If the store contains briefs, those invalidated by submissions are deleted in the same commit.
    """
    store = Store(spark, output_dir)
    load_saves(store, Inputs(spark, input_dir), CAPTURE)
    if INSIGHTS_TABLE in store:
        invalidate_outdated_briefs(store)
    store.commit()
    return _read_output_records(store, CAPTURE)


def save_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every save request in both logs and quarantine the invalid ones."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)

    def validate_and_quarantine(form: FormSpec) -> DataFrame:
        validated = materialize(
            validate_saves(inputs[form.log])
            .withColumn(
                "body_json", F.expr("IF(outcome = 'accepted', NULL, body_json)")
            )
            .drop("body")
            .distinct()
        )
        quarantine_saves(store, form, validated)
        return validated.selectExpr(
            f"'{form.source}' AS source",
            "save_seq",
            "outcome",
            *RECORD_KEYS,
            "dealer_code != path_dealer_code OR visit_id != path_visit_id AS rekeyed",
        )

    results = run_concurrently(
        spark, *[partial(validate_and_quarantine, form) for form in FORMS]
    )
    store.commit()
    return union_all(results)
