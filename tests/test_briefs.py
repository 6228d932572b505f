"""Tests for brief requests, generation and the insight store. All model replies are synthetic."""

import json
from datetime import datetime, timedelta

from channelkpi import Store
from channelkpi.alerts.rules import decline_risk
from channelkpi.briefs.cache import INSIGHTS_TABLE
from channelkpi.briefs.context import REQUESTS_TABLE, brief_context
from channelkpi.briefs.generation import REPLIES_TABLE, call_model, generate_briefs
from channelkpi.briefs.insights import ingest_insights, invalidate_insights
from channelkpi.briefs.replies import (
    REJECTED_REPLIES_TABLE,
    validate_replies,
    get_latest_briefs,
)
from channelkpi.briefs.template_writer import FACTS_PREFIX
from channelkpi.briefs.usage import audit_briefs
from channelkpi.definitions import load_definition
from channelkpi.plans.brief_refresh import insight_refresh
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
)
from tests.support.rows import START, dealer, reply, save


def parse_prompt_facts(prompt):
    return json.loads(prompt.partition(f"\n{FACTS_PREFIX}")[2].partition("\n")[0])


def select_non_null(row, columns):
    return {column: row[column] for column in columns if row[column] is not None}


def test_prompt_contains_all_context_fields_and_facts(spark, awkward_dir):
    requests = brief_context(spark, awkward_dir).collect()
    peers, gaps, segments = (
        run_sql(awkward_dir, load_definition(name))
        for name in ("match_benchmark", "top_mix_gaps", "abc_segmentation")
    )
    assert requests
    for request in requests:
        for column in (
            "dealer_code",
            "dealer_name",
            "run_date",
            "rules_text",
            "last_visit_text",
        ):
            assert str(request[column]) in request.prompt
        facts = parse_prompt_facts(request.prompt)
        assert list(facts["kpis"]) == request.kpi_blocks
        assert "cross_sell" not in facts
        for row in (
            row for row in segments if row["dealer_code"] == request.dealer_code
        ):
            assert (
                facts["kpis"]["abc_segmentation"]["ytd_sales_eur"]
                == row["ytd_sales_eur"]
            )
        for row in peers:
            if row["dealer_code"] == request.dealer_code and row["aftersales_category"]:
                assert select_non_null(row, list(row)[4:]) in facts["peers"]
        for row in (row for row in gaps if row["dealer_code"] == request.dealer_code):
            ranked_gaps = facts["risks" if row["side"] == "risk" else "opportunities"]
            assert ranked_gaps[row["list_rank"] - 1] == select_non_null(
                row, list(row)[3:]
            )


def test_include_baskets_adds_top_cross_sell_gaps(spark, awkward_dir):
    requests_df = brief_context(spark, awkward_dir, include_baskets=True)
    prompts = collect_by_key(requests_df, "dealer_code", "prompt")
    actual = [
        {"dealer_code": code, "list_rank": rank, **pair}
        for code, prompt in prompts.items()
        for rank, pair in enumerate(parse_prompt_facts(prompt).get("cross_sell", []), 1)
    ]
    cross_sell_rows = run_sql(awkward_dir, load_definition("top_cross_sell"))
    assert actual
    assert_same_rows(
        actual, [row for row in cross_sell_rows if row["dealer_code"] in prompts]
    )


def test_generates_one_valid_brief_per_stale_dealer_and_is_idempotent(
    spark, sample_dir, out
):
    replies_df = generate_briefs(spark, sample_dir, out)
    stale_dealers = {
        row["dealer_code"]
        for row in run_sql(sample_dir, load_definition("stale_insights"))
    }
    validated_df = validate_replies(replies_df)
    assert collect_by_key(validated_df, "dealer_code", "status") == dict.fromkeys(
        stale_dealers, "accepted"
    )
    reply_log_df = spark.read.parquet(f"{sample_dir}/model_replies.parquet")
    assert replies_df.dtypes == reply_log_df.dtypes
    assert (
        min(collect_by_key(replies_df, "reply_id", "run_date"))
        > reply_log_df.agg({"reply_id": "max"}).first()[0]
    )

    audit_df = audit_briefs(validated_df, decline_risk(spark, sample_dir))
    assert set(audit_df.select("pitch_ok", "unsupported_issues").collect()) == {
        (True, 0)
    }
    assert any(brief.top_issues for brief in get_latest_briefs(validated_df).collect())

    assert generate_briefs(spark, sample_dir, out).count() == 0
    assert Store(spark, out).read(REPLIES_TABLE).count() == len(stale_dealers)


def test_regenerates_brief_after_newer_visit(spark, tables, out):
    dealers = [dealer("D1"), dealer("D2")]
    assert generate_briefs(spark, tables(dealer_master=dealers), out).count() == 2
    visit = save(
        1, {"status": "submitted"}, "D2", at=datetime.now() + timedelta(days=2)
    )
    regenerated_df = generate_briefs(
        spark, tables(dealer_master=dealers, capture_saves=[visit]), out
    )
    assert [row.dealer_code for row in regenerated_df.collect()] == ["D2"]


def test_failed_model_call_is_retried_then_recorded(spark):
    calls = []

    def fake_model(prompt):
        calls.append(prompt)
        if prompt == "down" or (prompt == "flaky" and calls.count(prompt) < 3):
            raise TimeoutError
        return "{}", "max_tokens" if prompt == "long" else "end_turn"

    requests_df = spark.sql(
        "SELECT prompt AS dealer_code, current_date() AS run_date, prompt "
        "FROM VALUES 'flaky', 'down', 'long' AS requests(prompt)"
    )
    replies_df = call_model(requests_df, fake_model, waits=(0, 0))
    statuses = collect_by_key(validate_replies(replies_df), "dealer_code", "status")
    assert statuses == {"flaky": "accepted", "down": "invalid", "long": "truncated"}


def test_ingest_upserts_latest_valid_brief_per_dealer(spark, tables, out):
    first_batch = [
        reply(1, {"summary": "kept"}, "D1"),
        reply(5, {"summary": "newer"}, "D2"),
    ]
    first_batch.append(reply(2, {"summary": "old"}, "D3"))
    second_batch = [
        reply(7, "Sorry.", "D1"),
        reply(4, {"summary": "late"}, "D2"),
        reply(6, {}, "D3"),
    ]
    ingest_insights(spark, tables(model_replies=first_batch), out)
    insights_df = ingest_insights(spark, tables(model_replies=second_batch), out)
    assert collect_by_key(insights_df, "dealer_code", "summary") == {
        "D1": "kept",
        "D2": "newer",
        "D3": "",
    }
    rejected_df = Store(spark, out).read(REJECTED_REPLIES_TABLE)
    assert collect_by_key(rejected_df, "reply_id", "reason", "raw_text") == {
        7: ("invalid", "Sorry.")
    }


def test_invalidated_brief_stays_deleted_until_newer_reply_arrives(spark, tables, out):
    submitted = {"status": "submitted"}
    saves = [
        save(3, submitted),
        save(4, submitted, "D2", at=START + timedelta(minutes=5)),
    ]
    input_dir = tables(
        model_replies=[reply(2, {}), reply(5, {}, "D2")], capture_saves=saves
    )
    invalidate_insights(spark, input_dir, out)
    assert collect_by_key(
        Store(spark, out).read(INSIGHTS_TABLE), "dealer_code", "reply_id"
    ) == {"D2": 5}
    for reply_id, expected in ((1, {"D2": 5}), (9, {"D1": 9, "D2": 5})):
        batch_dir = tables(
            model_replies=[reply(reply_id, {}, at=START + timedelta(days=1))]
        )
        assert (
            collect_by_key(
                ingest_insights(spark, batch_dir, out), "dealer_code", "reply_id"
            )
            == expected
        )


def test_refresh_requests_uncached_dealers_and_is_idempotent(spark, awkward_dir, out):
    def read_rows(table):
        return collect_rows(Store(spark, out).read(table))

    outcomes = collect_by_key(
        insight_refresh(spark, awkward_dir, out), "dealer_code", "outcome"
    )
    assert set(outcomes.values()) == {"cached", "generated", "failed", "pending"}
    requested_dealers = {row["dealer_code"] for row in read_rows(REQUESTS_TABLE)}
    assert requested_dealers == {
        code for code, outcome in outcomes.items() if outcome != "cached"
    }

    insights = read_rows(INSIGHTS_TABLE)
    rejected = read_rows(REJECTED_REPLIES_TABLE)
    assert rejected and any(insight["last_visit_meta"] for insight in insights)
    insight_refresh(spark, awkward_dir, out)
    assert_same_rows(read_rows(INSIGHTS_TABLE), insights)
    assert_same_rows(read_rows(REJECTED_REPLIES_TABLE), rejected)
