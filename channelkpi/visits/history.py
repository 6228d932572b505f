"""Capture version history with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelkpi.operators.ranking import with_rank
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.store import publish_table
from channelkpi.visits.saves import (
    CAPTURE,
    RECORD_KEYS,
    filter_accepted_saves,
    validate_saves,
)


def build_version_history(accepted_saves: DataFrame) -> DataFrame:
    """Assign version numbers to each visit's saves and flag drafts that reopened a submission.

    Adjacent versions are found with self-joins on the version number. A window function would
    skew when a form autosaves in a loop, since all of its saves would go to one task.
    """
    saves = accepted_saves.select(
        *RECORD_KEYS, "save_seq", "status", "received_at"
    ).distinct()
    versions = with_rank(saves, RECORD_KEYS, ["save_seq"], "version_no")
    next_versions = versions.selectExpr(
        *RECORD_KEYS, "version_no - 1 AS version_no", "received_at AS valid_to"
    )
    after_submission = versions.filter("status = 'submitted'").selectExpr(
        *RECORD_KEYS, "version_no + 1 AS version_no", "true AS was_submitted"
    )
    join_keys = [*RECORD_KEYS, "version_no"]
    return (
        versions.join(next_versions, join_keys, "left")
        .join(after_submission, join_keys, "left")
        .selectExpr(
            "save_seq",
            *RECORD_KEYS,
            "CAST(version_no AS int) AS version_no",
            "status",
            "received_at AS valid_from",
            "valid_to",
            "coalesce(was_submitted AND status = 'draft', false) AS reopened",
        )
    )


def capture_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full capture history so that overwritten submissions can be audited."""
    accepted = filter_accepted_saves(
        validate_saves(Inputs(spark, input_dir)[CAPTURE.log]), CAPTURE
    )
    return publish_table(build_version_history(accepted), output_dir, "capture_history")
