"""Validate save requests and deduplicate them to the current record for each visit.

The field app sends a full snapshot of the form on every save. The accepted save with the highest
``save_seq`` is the current record, so the result does not depend on ingestion order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.functions.columns import first_match
from channelkpi.functions.strict_json import (
    as_key,
    is_object,
    to_json_text,
    get_member,
    get_string_member,
    with_json,
)
from channelkpi.operators.ranking import first_per_group

RECORD_KEYS = ("dealer_code", "visit_id")


@dataclass(frozen=True)
class FormSpec:
    """A visit form type and the string fields to extract from its JSON body as columns."""

    source: str
    members: tuple[str, ...]

    @property
    def log(self) -> str:
        """Name of the input table of save requests."""
        return f"{self.source}_saves"

    @property
    def table(self) -> str:
        """Name of the stored table of current records."""
        return f"{self.source}s"


VISIT = FormSpec("visit", ("status", "form_type", "visit_date", "updated_at"))
CAPTURE = FormSpec("capture", (*VISIT.members, "submitted_by", "recommendation_id"))
FORMS = (VISIT, CAPTURE)


def with_parsed_body(df: DataFrame) -> DataFrame:
    """Parse ``body_json`` into the VARIANT column ``body``, unless that column already exists.

    A null or empty body is treated as an empty form.
    """
    if "body" in df.columns:
        return df
    return with_json(df, "body", "coalesce(nullif(body_json, ''), '{}')")


def form_data() -> Column:
    """Return the ``form_data`` field of ``body`` as JSON text."""
    return to_json_text(get_member("body", "form_data")).alias("form_data")


def get_form_field(name: str) -> Column:
    """Extract a string field from the body's ``form_data``, aliased as ``name``."""
    return get_string_member("body", f"form_data.{name}").alias(name)


def validate_saves(saves: DataFrame) -> DataFrame:
    """Validate saves and add an ``outcome``: accepted, invalid_json, not_object or bad_key.

    Keys in the body override those in the request path. Accepted saves use the resolved keys, and
    every save retains the path keys as ``path_dealer_code`` and ``path_visit_id``.
    """

    def resolve_key(key: str) -> Column:
        body_value = get_member("body", key)
        return F.when(body_value.isNull(), F.col(key)).otherwise(as_key(body_value))

    outcome = first_match(
        [
            ("body IS NULL", "invalid_json"),
            (~is_object("body"), "not_object"),
            ("_dealer_code != '' AND _visit_id != ''", "accepted"),
        ],
        "bad_key",
    )
    return (
        with_parsed_body(saves)
        .withColumns({f"_{key}": resolve_key(key) for key in RECORD_KEYS})
        .withColumn("outcome", outcome)
        .selectExpr(
            "save_seq",
            "received_at",
            "outcome",
            *[
                f"IF(outcome = 'accepted', _{key}, {key}) AS {key}"
                for key in RECORD_KEYS
            ],
            *[f"{key} AS path_{key}" for key in RECORD_KEYS],
            "body_json",
            "body",
        )
    )


def with_form_fields(validated: DataFrame, form: FormSpec) -> DataFrame:
    """Extract the form's fields from ``body`` into columns."""
    return validated.withColumns(
        {name: get_string_member("body", name) for name in form.members}
    )


def prepare_saves(saves: DataFrame, form: FormSpec) -> DataFrame:
    """Validate saves and extract all fields needed for storage, to avoid reparsing bodies."""
    return with_form_fields(validate_saves(saves), form).drop("body")


def filter_accepted_saves(validated: DataFrame, form: FormSpec) -> DataFrame:
    """Return the accepted saves, with the form's fields as columns."""
    return with_form_fields(validated.filter("outcome = 'accepted'"), form)


def filter_rejected_saves(validated: DataFrame) -> DataFrame:
    """Return the distinct rejected saves with their raw payload and rejection ``reason``."""
    return (
        validated.filter("outcome != 'accepted'")
        .selectExpr(
            "save_seq", "received_at", *RECORD_KEYS, "outcome AS reason", "body_json"
        )
        .distinct()
    )


def extract_submissions(validated: DataFrame) -> DataFrame:
    """Return capture submission times, keyed by the dealer in the request path.

    Submissions overwritten by a later save are included, since they still invalidate the dealer's
    brief.
    """
    # Spark runs this filter before parsing. JSON encodes the word either literally or with escapes.
    candidates = validated.filter(
        r"contains(body_json, 'submitted') OR contains(body_json, r'\u')"
    )
    return get_submission_times(with_form_fields(candidates, CAPTURE))


def get_submission_times(validated: DataFrame) -> DataFrame:
    """Like `extract_submissions`, but for saves that already have a ``status`` column."""
    return validated.filter("outcome = 'accepted' AND status = 'submitted'").selectExpr(
        "path_dealer_code AS dealer_code", "received_at AS submitted_at"
    )


def get_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Aggregate the output of `extract_submissions` to the latest time per dealer."""
    return submissions.groupBy("dealer_code").agg(
        F.max("submitted_at").alias("submitted_at")
    )


def latest_saves(accepted: DataFrame) -> DataFrame:
    """Return the save with the highest ``save_seq`` for each visit."""
    return first_per_group(accepted, RECORD_KEYS, ["-save_seq"])


def build_current_records(saves: DataFrame, form: FormSpec) -> DataFrame:
    """Reduce a log of save requests to the latest accepted record per visit."""
    return latest_saves(filter_accepted_saves(validate_saves(saves), form))
