"""Tests for visit and brief jobs run in any order on one store, with synthetic forms and replies."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from channelkpi import Inputs, Store
from channelkpi.briefs.cache import INSIGHTS_TABLE
from channelkpi.briefs.generation import generate_briefs
from channelkpi.briefs.insights import (
    ingest_insights,
    invalidate_insights,
    stale_insights,
)
from channelkpi.briefs.lookup import brief_lookup
from channelkpi.briefs.replies import REJECTED_REPLIES_TABLE
from channelkpi.cli import main
from channelkpi.config import DEFAULT_RUN
from channelkpi.definitions import load_definition
from channelkpi.plans.brief_refresh import insight_refresh
from channelkpi.plans.brief_service import CYCLE_REQUESTS_TABLE, brief_service_cycles
from channelkpi.plans.visit_service import visit_service_cycles
from channelkpi.profiles.build import PROFILES_TABLE, build_profiles
from channelkpi.profiles.entries import compute_entries
from channelkpi.session import write_parquet
from channelkpi.sources.store import publish_table
from channelkpi.visits.lookups import latest_draft, search_visits, search_visits_all
from channelkpi.visits.upserts import capture_upserts, visit_upserts
from tests.support.ahead import precompute_for_tests
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.events import recorded
from tests.support.rows import (
    dealer,
    reply,
    make_request,
    save,
    write_rows,
    write_tables,
)

NOON = datetime(2026, 7, 15, 12)
SUBMITTED = {"status": "submitted"}
DEALERS = ("valid", "voided", "old", "missing")

EXECUTION_ORDERS = {
    "generation first": [generate_briefs],
    "ingestion only": [ingest_insights],
    "captures, then ingestion": [capture_upserts, ingest_insights],
    "ingestion, then captures": [ingest_insights, capture_upserts],
    "a refresh after the deletions": [invalidate_insights, insight_refresh],
    "generation between loads": [ingest_insights, generate_briefs, ingest_insights],
}


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


def list_files(directory):
    return set(Path(directory).rglob("*"))


@pytest.fixture(scope="module")
def profiles(spark, tmp_path_factory):
    dealer_rows = [dealer(code) for code in DEALERS]
    inputs = Inputs(
        spark,
        write_tables(tmp_path_factory.mktemp("register"), dealer_master=dealer_rows),
    )
    entries = compute_entries(inputs, DEFAULT_RUN, ["sales_vs_target"])
    return write_parquet(build_profiles(entries, DEFAULT_RUN))


@pytest.fixture(scope="module")
def after_each_order(request, spark, profiles, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("logs"), **make_brief_logs())
    store_dirs = {
        name: str(tmp_path_factory.mktemp("store")) for name in EXECUTION_ORDERS
    }

    def run_jobs(name):
        publish_table(profiles, store_dirs[name], PROFILES_TABLE)
        for job in EXECUTION_ORDERS[name]:
            job(spark, input_dir, store_dirs[name])
        stale_df = stale_insights(spark, input_dir, published_dir=store_dirs[name])
        served_df = brief_lookup(spark, input_dir, store_dirs[name])
        return collect_by_key(served_df, "dealer_code", "reply_id"), collect_by_key(
            stale_df, "dealer_code", "reason"
        )

    return precompute_for_tests(request, run_jobs)


def make_brief_logs():
    return {
        "model_replies": [
            reply(1, {}, "valid"),
            reply(2, {}, "old", run_date=date(2026, 7, 14)),
            reply(3, {}, "voided", at=hours_after_noon(1)),
        ],
        "capture_saves": [save(1, SUBMITTED, "voided", at=hours_after_noon(2))],
        "api_requests": [
            make_request(n, "insights", code) for n, code in enumerate(DEALERS)
        ],
    }


@pytest.mark.parametrize("name", EXECUTION_ORDERS)
def test_invalidated_briefs_are_not_served_and_cache_misses_match_stale_insights(
    after_each_order, name
):
    served, stale = after_each_order[name].result()
    assert {
        code for code, reply_id in served.items() if reply_id is None
    } == stale.keys()
    assert served["valid"] == 1 and served["voided"] != 3
    if generate_briefs in EXECUTION_ORDERS[name]:
        assert (served["missing"], served["old"]) == (4, 5)
    else:
        assert stale == {
            "voided": "invalidated",
            "old": "other_run",
            "missing": "missing",
        }


def test_on_demand_generation_covers_only_cache_misses(spark, profiles, tables, out):
    publish_table(profiles, out, PROFILES_TABLE)
    requests = [
        make_request(n, "insights", code)
        for n, code in enumerate(["valid", "old", "NOBODY"])
    ]
    input_dir = tables(**make_brief_logs() | {"api_requests": requests})
    brief_lookup(spark, input_dir, out)
    replies_df = generate_briefs(spark, input_dir, out, on_demand=True)
    assert collect_by_key(replies_df, "dealer_code", "reply_id") == {"old": 4}
    served = collect_by_key(
        brief_lookup(spark, input_dir, out), "dealer_code", "reply_id"
    )
    assert served == {"valid": 1, "old": 4, "NOBODY": None}


@pytest.mark.parametrize("apart", [False, True], ids=["in one store", "in two stores"])
def test_stored_submission_deletes_brief_without_rereading_logs(
    spark, tmp_path, out, apart
):
    input_dir = str(tmp_path)
    captures_dir = str(tmp_path / "captures") if apart else None
    saves_dir = tmp_path / "capture_saves.parquet"
    replies = [reply(2, {}), reply(3, {}, "D2")]
    write_rows(tmp_path / "model_replies.parquet", "model_replies", replies)
    write_rows(saves_dir / "earlier.parquet", "capture_saves", [save(1, SUBMITTED)])
    capture_upserts(spark, input_dir, captures_dir or out)
    assert invalidate_insights(spark, input_dir, out, captures_dir).count() == 2

    write_rows(saves_dir / "later.parquet", "capture_saves", [save(4, SUBMITTED)])
    with recorded(spark) as metrics:
        capture_upserts(spark, input_dir, captures_dir or out)
        if apart:
            invalidate_insights(spark, input_dir, out, captures_dir)
    assert collect_by_key(
        Store(spark, out).read(INSIGHTS_TABLE), "dealer_code", "reply_id"
    ) == {"D2": 3}
    assert metrics.rows_read("later.parquet") > 0
    assert (
        metrics.rows_read("earlier.parquet")
        == metrics.rows_read("model_replies.parquet")
        == 0
    )


def test_reply_is_parsed_once_and_duplicates_do_not_rewrite_briefs(
    spark, tmp_path, out
):
    replies_dir = tmp_path / "model_replies.parquet"
    write_rows(tmp_path / "capture_saves.parquet", "capture_saves", [])
    write_rows(
        replies_dir / "1.parquet", "model_replies", [reply(1, {"summary": "first"})]
    )
    with recorded(spark) as metrics:
        ingest_insights(spark, str(tmp_path), out)
    assert metrics.rows_read("1.parquet]") == 1
    files_before = list_files(out)
    ingest_insights(spark, str(tmp_path), out)
    assert list_files(out) == files_before

    # A real duplicate would have the same text. This one differs to prove it is not parsed.
    write_rows(
        replies_dir / "2.parquet",
        "model_replies",
        [reply(1, "Sorry."), reply(2, {}, "D2")],
    )
    insights_df = ingest_insights(spark, str(tmp_path), out)
    assert collect_by_key(insights_df, "dealer_code", "summary") == {
        "D1": "first",
        "D2": "",
    }
    assert Store(spark, out).read(REJECTED_REPLIES_TABLE).isEmpty()
    new_files = [
        str(f)
        for f in list_files(f"{out}/{INSIGHTS_TABLE}") - files_before
        if f.suffix == ".parquet"
    ]
    assert [row.dealer_code for row in spark.read.parquet(*new_files).collect()] == [
        "D2"
    ]


def test_brief_cycles_invalidate_generate_and_serve(spark, profiles, tables, out):
    def make_submission(save_seq, code, hours):
        form = {**SUBMITTED, "visit_date": f"day {save_seq}"}
        return save(save_seq, form, code, at=hours_after_noon(hours))

    initial_replies = [
        reply(50, {"summary": "early"}, "valid"),
        reply(51, {}, "voided"),
        reply(52, {}, "D9"),
    ]
    initial_replies.append(reply(53, {}, "old", run_date=date(2026, 7, 14)))
    later_replies = [
        reply(1, {"summary": "lower id"}, "old", at=NOON),
        reply(60, {"summary": "not asked for"}, "valid", at=hours_after_noon(1)),
        reply(61, {"summary": "after the visit"}, "voided", at=hours_after_noon(1)),
        reply(62, {"summary": "before the visit"}, "voided", at=hours_after_noon(0.5)),
        reply(63, "Sorry.", "missing", at=hours_after_noon(1)),
        reply(64, {"summary": "second try"}, "missing", at=hours_after_noon(3)),
    ]
    requests = [
        make_request(100 * hours + n, "insights", code, hours_after_noon(hours))
        for hours in (0, 3)
        for n, code in enumerate([*DEALERS, "NOBODY"])
    ]
    saves = [
        make_submission(1, "voided", 1),
        make_submission(2, "D9", 2),
        make_submission(3, "old", 4),
    ]
    input_dir = tables(
        model_replies=initial_replies + later_replies,
        api_requests=requests * 2,
        capture_saves=saves,
    )
    publish_table(profiles, out, PROFILES_TABLE)

    outcomes_df = brief_service_cycles(spark, input_dir, out)

    flattened_df = outcomes_df.selectExpr(
        "* EXCEPT (last_visit_meta)", "last_visit_meta.visit_date"
    )
    assert sorted(flattened_df.collect()) == [
        (1, "D9", 0, 52, "not_requested", None, None, None),
        (1, "NOBODY", 1, None, "unknown_dealer", None, None, None),
        (1, "missing", 1, None, "failed", None, None, None),
        (1, "old", 1, None, "generated", 1, "lower id", None),
        (1, "valid", 1, None, "cached", 50, "early", None),
        (1, "voided", 1, 51, "generated", 61, "after the visit", "day 1"),
        (2, "NOBODY", 1, None, "unknown_dealer", None, None, None),
        (2, "missing", 1, None, "generated", 64, "second try", None),
        (2, "old", 1, 1, "failed", None, None, None),
        (2, "valid", 1, None, "cached", 50, "early", None),
        (2, "voided", 1, None, "cached", 61, "after the visit", "day 1"),
    ]
    store = Store(spark, out)
    files_before = list_files(out)
    cycle_requests = (
        store.read(CYCLE_REQUESTS_TABLE).select("cycle_no", "dealer_code").collect()
    )
    cache_misses_df = outcomes_df.filter("outcome IN ('generated', 'failed')").select(
        "cycle_no", "dealer_code"
    )
    assert sorted(cycle_requests) == sorted(cache_misses_df.collect())
    assert collect_by_key(store.read(REJECTED_REPLIES_TABLE), "reply_id", "reason") == {
        63: "invalid"
    }
    assert (
        brief_service_cycles(spark, input_dir, out).count() == 11
        and list_files(out) == files_before
    )
    with pytest.raises(ValueError, match="Cycle 1 was run for"):
        brief_service_cycles(spark, input_dir, out, cut_offs=[NOON])


@pytest.fixture(scope="module")
def visit_store(spark, awkward_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("visits"))
    cut_off_args = ["--cut-offs", "2026-07-10", "2026-07-15T12:00"]
    main(
        [
            "visit_service_cycles",
            awkward_dir,
            "--output-dir",
            store_dir,
            "--show",
            "0",
            *cut_off_args,
        ]
    )
    return store_dir


@pytest.fixture(scope="module")
def without_save_logs(tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("requests"), **generate_edge_case_tables(seed=1)
    )
    for log_table in ("visit_saves", "capture_saves"):
        Path(input_dir, f"{log_table}.parquet").write_text("Deliberately not Parquet")
    return input_dir


@pytest.mark.parametrize("job", [latest_draft, search_visits, search_visits_all])
def test_lookups_read_from_store_instead_of_save_logs(
    spark, awkward_dir, visit_store, without_save_logs, job
):
    responses_df = job(spark, without_save_logs, published_dir=visit_store)
    assert_matches_sql(responses_df, awkward_dir, load_definition(job.__name__))


def test_lookups_read_visits_and_captures_from_separate_stores(spark, tables, tmp_path):
    draft = {"status": "draft"}
    logs_dir = tables(visit_saves=[save(1, draft)], capture_saves=[save(2, draft)])
    visit_upserts(spark, logs_dir, f"{tmp_path}/visits")
    capture_upserts(spark, logs_dir, f"{tmp_path}/captures")
    requests_dir = tables(
        api_requests=[make_request(1, "visit_draft"), make_request(2, "capture_draft")]
    )
    responses_df = latest_draft(
        spark, requests_dir, f"{tmp_path}/visits", f"{tmp_path}/captures"
    )
    assert collect_by_key(responses_df, "route_name", "save_seq") == {
        "visit_draft": 1,
        "capture_draft": 2,
    }


def test_later_saves_do_not_change_earlier_responses(spark, tables, out):
    timestamps = [datetime(2025, 12, 31, 23, 59), datetime(2026, 1, 1), NOON]
    statuses = ["draft", "submitted", "draft"]
    saves = [save(n, {"status": statuses[n]}, at=ts) for n, ts in enumerate(timestamps)]
    requests = [
        make_request(n, "visit_draft", at=ts) for n, ts in enumerate(timestamps)
    ]
    input_dir = tables(visit_saves=[*saves, save(9, "[]")], api_requests=requests)
    expected = {0: (1, 0), 1: (2, None), 2: (3, 2)}
    responses_df = visit_service_cycles(spark, input_dir, out)
    assert (
        collect_by_key(responses_df, "request_id", "cycle_no", "save_seq") == expected
    )
    assert Store(spark, out).read("rejected_visit_saves").first().reason == "not_object"
    files_before = list_files(out)
    assert (
        visit_service_cycles(spark, input_dir, out).count() == 3
        and list_files(out) == files_before
    )
