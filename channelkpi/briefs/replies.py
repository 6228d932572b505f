"""Validation and parsing of raw LLM replies into typed briefs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.functions.columns import first_match
from channelkpi.functions.strict_json import (
    get_int_member,
    is_object,
    get_list_member,
    get_string_member,
    with_json,
)
from channelkpi.functions.text import strip
from channelkpi.operators.ranking import first_per_group
from channelkpi.session import materialize
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.store import Store

REJECTED_REPLIES_TABLE = "rejected_replies"

_JOINED_TEXT = (
    "concat_ws('', filter(content_blocks, b -> b.block_type = 'text').block_text)"
)
_UNFENCED_TEXT = (
    "IF(startswith(_stripped, '```'), "
    "regexp_replace(split_part(_stripped, '```', 2), '^json', ''), _stripped)"
)


def validate_replies(replies: DataFrame) -> DataFrame:
    """Add each reply's ``raw_text``, parsed ``answer`` and validation ``status``.

    Models often wrap JSON in a code fence, which is stripped before parsing. A reply that hit the
    token limit is ``truncated`` even if it parses. Anything else that is not a single JSON object
    is ``invalid``.
    """
    status = first_match(
        [
            ("stop_reason = 'max_tokens'", "truncated"),
            (is_object("answer"), "accepted"),
        ],
        "invalid",
    )
    return (
        replies.withColumn("raw_text", F.expr(_JOINED_TEXT))
        .withColumn("_stripped", strip("raw_text"))
        .transform(with_json, "answer", strip(_UNFENCED_TEXT))
        .withColumn("status", status)
        .drop("_stripped", "content_blocks")
    )


def validate_and_materialize(replies: DataFrame) -> DataFrame:
    """Materialize `validate_replies` for reuse, keeping raw text for rejected replies only."""
    rejected_text = F.expr("IF(status = 'accepted', NULL, raw_text)")
    return materialize(validate_replies(replies).withColumn("raw_text", rejected_text))


def filter_accepted_replies(validated: DataFrame) -> DataFrame:
    """Return only the accepted replies."""
    return validated.filter("status = 'accepted'")


def quarantine_replies(store: Store, validated: DataFrame) -> None:
    """Quarantine deduplicated rejected replies with their reason and text. The caller commits."""
    rejected = validated.filter("status != 'accepted'").selectExpr(
        "reply_id",
        "dealer_code",
        "run_date",
        "replied_at",
        "status AS reason",
        "raw_text",
    )
    store.insert_new(
        REJECTED_REPLIES_TABLE, rejected.distinct(), ["reply_id", "dealer_code"]
    )


def get_latest_briefs(validated: DataFrame) -> DataFrame:
    """Return each dealer's accepted reply with the highest id, as a typed brief."""

    def get_string_fields(item: Column, *names: str) -> list[Column]:
        return [get_string_member(item, name).alias(name) for name in names]

    def parse_issue(item: Column) -> Column:
        number = get_int_member(item, "num").alias("num")
        return F.struct(
            number, *get_string_fields(item, "title", "root_cause", "impact")
        )

    def parse_talking_point(item: Column) -> Column:
        return F.struct(*get_string_fields(item, "issue", "data", "action"))

    return first_per_group(
        filter_accepted_replies(validated), ["dealer_code"], ["-reply_id"]
    ).select(
        "dealer_code",
        "reply_id",
        "run_date",
        F.col("replied_at").alias("generated_at"),
        F.coalesce(get_string_member("answer", "summary"), F.lit("")).alias("summary"),
        F.transform(get_list_member("answer", "top_issues"), parse_issue).alias(
            "top_issues"
        ),
        F.transform(get_list_member("answer", "pitch"), parse_talking_point).alias(
            "pitch"
        ),
    )


def reply_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all stored replies, count the items in accepted ones, and quarantine the rest."""
    is_accepted = F.expr("status = 'accepted'")
    validated = materialize(
        validate_replies(Inputs(spark, input_dir)["model_replies"])
        .select(
            "reply_id",
            "dealer_code",
            "run_date",
            "status",
            F.when(is_accepted, F.size(get_list_member("answer", "pitch"))).alias(
                "pitch_count"
            ),
            F.when(is_accepted, F.size(get_list_member("answer", "top_issues"))).alias(
                "issue_count"
            ),
            "replied_at",
            F.when(~is_accepted, F.col("raw_text")).alias("raw_text"),
        )
        .distinct()
    )
    store = Store(spark, output_dir)
    quarantine_replies(store, validated)
    store.commit()
    return validated.selectExpr(
        "* EXCEPT (replied_at, raw_text)", "pitch_count = 0 AS empty_pitch"
    )
