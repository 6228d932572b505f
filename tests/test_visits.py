"""Tests for stored visit records. All forms, including the malformed ones, are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal

from channelkpi import Inputs, Store
from channelkpi.visits.saves import VISIT, validate_saves, extract_submissions
from channelkpi.visits.upserts import (
    capture_upserts,
    merge_saves,
    save_validation,
    read_stored_records,
    visit_upserts,
)
from tests.support.compare import collect_by_key
from tests.support.rows import START, dealer, save


def test_upsert_replaces_whole_records_and_ignores_older_saves(spark, tables, out):
    first_batch = [
        save(1, {"status": "draft", "form_type": "audit"}),
        save(5, {"x": 1}, visit="V2"),
    ]
    first_batch.append(save(6, None, visit="V3"))
    second_batch = [
        save(2, {"status": "submitted"}),
        save(4, {"status": "draft"}, visit="V2"),
    ]
    visit_upserts(spark, tables(visit_saves=first_batch), out)
    merged_df = visit_upserts(spark, tables(visit_saves=second_batch), out)
    assert collect_by_key(merged_df, "visit_id", "save_seq", "status", "form_type") == {
        "V1": (2, "submitted", None),
        "V2": (5, None, None),
        "V3": (6, None, None),
    }
    bodies = collect_by_key(
        read_stored_records(Store(spark, out), "visits"), "visit_id", "body_json"
    )
    assert json.loads(bodies["V2"]) == {"x": 1}


def test_incremental_load_ingests_only_new_saves(spark, tables, out):
    initial_saves = [save(seq, {}, visit=f"V{seq}") for seq in (2, 4)]
    visit_upserts(spark, tables(visit_saves=initial_saves), out)
    updated_input_dir = tables(visit_saves=[*initial_saves, save(3, {}, visit="late")])
    for _ in range(2):
        assert visit_upserts(spark, updated_input_dir, out).count() == 3
        assert Store(spark, out).read("visits").count() == 3


def test_long_numbers_and_unpaired_surrogates_round_trip(spark, tables):
    values = [
        "1234567890" * 4 + "123",
        "1e400",
        "-1.5E-7",
        "9" * 1001,
        "0." + "0" * 40 + "1",
    ]
    values += [
        r'"a\ud83d"',
        r'"\ude00\ud83d\ude00\\ud83d"',
        r'"\ufdd0d800"',
        '"\ufdd0number"',
    ]
    values += [r'{"1e5 \"": [1e5, "1e5", true], "\ud800": {"\ufdd0number": "7"}}']
    values += ["[" * 900 + "]" * 900]
    saves = [
        save(n, f'{{"form_data": {v}}}', visit=f"V{n}") for n, v in enumerate(values)
    ]
    keys = [r'"\ud800"', r'"\ud801"', '"?"', r'"\ufdd0d800"']
    saves += [save(50 + n, f'{{"visit_id": {key}}}') for n, key in enumerate(keys)]
    invalid_bodies = [
        "1e5",
        '{"visit_id": 1e5}',
        '{"a": 01e5}',
        '{"a": 1e}',
        "{1e5: 1}",
    ]
    input_dir = tables(
        visit_saves=saves
        + [save(90 + n, body) for n, body in enumerate(invalid_bodies)]
    )

    actual = collect_by_key(visit_upserts(spark, input_dir), "save_seq", "form_data")

    assert sorted(actual) == [row["save_seq"] for row in saves]
    for n, value in enumerate(values):
        assert json.loads(actual[n], parse_float=Decimal) == json.loads(
            value, parse_float=Decimal
        )
    outcomes_df = (
        save_validation(spark, input_dir).filter("save_seq >= 90").orderBy("save_seq")
    )
    expected = ["not_object", "bad_key", "invalid_json", "invalid_json", "invalid_json"]
    assert [row.outcome for row in outcomes_df.collect()] == expected


def test_typed_fields_and_keys_preserve_unicode_noncharacters(spark, tables):
    encodings = ["\ufdd0", r"\ufdd0", r"\uFDD0"]
    saves = [
        save(
            n,
            f'{{"visit_id": "{n}{nonchar}", "status": "a{nonchar}", "form_type": "{nonchar}fdd0"}}',
        )
        for n, nonchar in enumerate(encodings)
    ]
    records_df = visit_upserts(spark, tables(visit_saves=saves))
    actual = collect_by_key(records_df, "visit_id", "status", "form_type")
    assert actual == {f"{n}\ufdd0": ("a\ufdd0", "\ufdd0fdd0") for n in range(3)}


def test_layers_are_compacted_when_max_layers_is_exceeded(spark, tables, out):
    saves_df = Inputs(spark, tables(visit_saves=[save(seq, {}) for seq in (1, 2, 3)]))[
        VISIT.log
    ]
    store = Store(spark, out, max_layers=2)
    for seq, expected_layers, expected_seq in ((2, 1, 2), (1, 2, 2), (3, 1, 3)):
        merge_saves(store, VISIT, saves_df.filter(f"save_seq = {seq}"))
        assert len(store.folders(VISIT.table)) == expected_layers
        assert collect_by_key(
            read_stored_records(store, VISIT.table), "visit_id", "save_seq"
        ) == {"V1": expected_seq}


def test_rejected_saves_are_quarantined_once_with_reason_and_body(spark, tables, out):
    bodies = {
        1: '{"a": ',
        2: "[]",
        3: '{"visit_id": null}',
        4: '{"dealer_code": 7}',
        5: "",
    }
    input_dir = tables(
        visit_saves=[save(seq, body) for seq, body in bodies.items()] * 2
    )
    save_validation(spark, input_dir, out)
    visit_upserts(spark, input_dir, out)
    reasons = {1: "invalid_json", 2: "not_object", 3: "bad_key", 4: "bad_key"}
    rejected_df = Store(spark, out).read("rejected_visit_saves")
    expected = {seq: (reason, bodies[seq]) for seq, reason in reasons.items()}
    assert collect_by_key(rejected_df, "save_seq", "reason", "body_json") == expected


def test_submission_invalidates_brief_of_path_dealer_even_if_reverted(
    spark, tables, out
):
    saves = [
        save(1, {"status": "submitted", "dealer_code": "in body"}, dealer="in path"),
        save(2, {"status": "draft"}, dealer="in body"),
    ]
    records_df = capture_upserts(spark, tables(capture_saves=saves), out)
    assert collect_by_key(records_df, "dealer_code", "status") == {"in body": "draft"}
    invalidations = Store(spark, out).read("voided_briefs").collect()
    assert invalidations == [("in path", START + timedelta(minutes=1))]


def test_unicode_escaped_status_counts_as_submission(spark, tables):
    escaped_status = "".join(rf"\u{ord(char):04x}" for char in "submitted")
    saves = [
        save(1, f'{{"status": "{escaped_status}"}}'),
        save(2, {"note": "submitted"}, "D2"),
    ]
    submissions_df = extract_submissions(
        validate_saves(Inputs(spark, tables(capture_saves=saves))["capture_saves"])
    )
    assert [row.dealer_code for row in submissions_df.collect()] == ["D1"]
