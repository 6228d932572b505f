"""Batch lookups for the field app's draft and search requests.

Every filter is optional, so a direct join would need an OR condition and would compare all of a
dealer's requests with all of its records. Instead, each record is exploded into one row per filter
combination it satisfies, responses are computed once per combination, and requests are matched to
them with an equi-join.

If ``published_dir`` is set, the jobs read the requested dealers' records from that store instead of
the save logs. Set ``captures_dir`` if captures are in a separate store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.operators.joins import join_null_safe, union_all
from channelkpi.operators.ranking import first_per_group, with_rank
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store
from channelkpi.visits.saves import (
    CAPTURE,
    FORMS,
    VISIT,
    FormSpec,
    build_current_records,
    form_data,
    with_parsed_body,
)
from channelkpi.visits.upserts import read_stored_records

_DRAFT_FILTERS = ("form_type",)
_SEARCH_FILTERS = ("form_type", "visit_date")
_REQUEST_COLUMNS = ("request_id", "route_name", "dealer_code")
_RESPONSE_COLUMNS = ("visit_id", "save_seq", "status", "recommendation_id")


def _union_forms(read_records: Callable[[FormSpec], DataFrame]) -> DataFrame:
    return union_all(
        read_records(form).withColumn("source", F.lit(form.source)) for form in FORMS
    )


def read_all_records(inputs: Inputs) -> DataFrame:
    """Build the current visits and captures from both save logs, tagged with their ``source``."""
    return _union_forms(
        lambda form: build_current_records(inputs[form.log], form).drop("body")
    )


def read_requested_records(
    store: Store, requests: DataFrame, capture_store: Store | None = None
) -> DataFrame:
    """Read stored visits and captures for the dealers referenced by draft or search requests.

    Both are read from ``store`` unless captures have a separate ``capture_store``, as they do when
    ingested by a stream.
    """
    dealers = Keys(
        requests.filter(_matches_actions("draft", "search")).select("dealer_code")
    )
    stores = {VISIT: store, CAPTURE: capture_store or store}
    return _union_forms(
        lambda form: read_stored_records(stores[form], form.table, dealers)
    )


def _matches_actions(*actions: str) -> Column:
    routes = [f"{form.source}_{action}" for form in FORMS for action in actions]
    return F.col("route_name").isin(routes)


def _lookup_keys(filters: Sequence[str]) -> list[str]:
    return ["route_name", "dealer_code", *[f"filter_{name}" for name in filters]]


def _select_requests(
    requests: DataFrame, action: str, filters: Sequence[str]
) -> DataFrame:
    """Return the requests for one action, with omitted filters normalised to null."""
    return requests.filter(_matches_actions(action)).selectExpr(
        "request_id",
        "route_name",
        "dealer_code",
        *[f"nullif({name}, '') AS filter_{name}" for name in filters],
    )


def _explode_by_lookup_key(
    records: DataFrame, action: str, filters: Sequence[str]
) -> DataFrame:
    """Explode each record into one row per lookup key it matches."""
    exploded = records.withColumn("route_name", F.concat("source", F.lit(f"_{action}")))
    for name in filters:
        filter_values = F.expr(f"IF({name} != '', array(NULL, {name}), array(NULL))")
        exploded = exploded.withColumn(f"filter_{name}", F.explode(filter_values))
    return exploded


def _join_responses(
    requests: DataFrame, responses: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join requests to their responses, parsing only the bodies that were requested."""
    matched = join_null_safe(
        responses, requests.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    parsed = with_parsed_body(matched).select(
        *matched.drop("body_json").columns, form_data()
    )
    return join_null_safe(requests.distinct(), parsed, join_keys, "left")


def _find_latest_drafts(requests: DataFrame, records: DataFrame) -> DataFrame:
    join_keys = _lookup_keys(_DRAFT_FILTERS)
    drafts = _explode_by_lookup_key(
        records.filter("status = 'draft'"), "draft", _DRAFT_FILTERS
    )
    responses = first_per_group(drafts, join_keys, ["-updated_at", "visit_id"]).select(
        *join_keys, *_RESPONSE_COLUMNS, "form_type", "updated_at", "body_json"
    )
    return _join_responses(
        _select_requests(requests, "draft", _DRAFT_FILTERS), responses, join_keys
    )


def _find_first_matches(requests: DataFrame, records: DataFrame) -> DataFrame:
    join_keys = _lookup_keys(_SEARCH_FILTERS)
    first_match = F.min_by(F.struct(*_RESPONSE_COLUMNS, "body_json"), "visit_id")
    responses = (
        _explode_by_lookup_key(records, "search", _SEARCH_FILTERS)
        .groupBy(*join_keys)
        .agg(F.expr("count(*) AS matches"), first_match.alias("answer"))
        .select(*join_keys, "matches", "answer.*")
    )
    return _join_responses(
        _select_requests(requests, "search", _SEARCH_FILTERS), responses, join_keys
    )


def answer_draft_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the dealer's most recently edited matching draft, if any, for each draft request."""
    draft_columns = ("visit_id", "save_seq", "form_type", "updated_at", "form_data")
    return _find_latest_drafts(requests, records).select(
        *_REQUEST_COLUMNS, *draft_columns
    )


def answer_searches(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the match count and the match with the lowest ``visit_id`` for each search."""
    match_columns = ("visit_id", "save_seq", "recommendation_id", "form_data")
    count = F.zeroifnull("matches").alias("match_count")
    return _find_first_matches(requests, records).select(
        *_REQUEST_COLUMNS, count, *match_columns
    )


def answer_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per draft or search request, with its response record if there is one."""
    responses = union_all(
        [_find_latest_drafts(requests, records), _find_first_matches(requests, records)]
    )
    return responses.select(*_REQUEST_COLUMNS, *_RESPONSE_COLUMNS, "form_data")


def list_search_matches(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return all matches for each distinct search, ranked by ``visit_id``."""
    join_keys = _lookup_keys(_SEARCH_FILTERS)
    searches = (
        _select_requests(requests, "search", _SEARCH_FILTERS)
        .select(*join_keys)
        .distinct()
    )
    exploded = _explode_by_lookup_key(records, "search", _SEARCH_FILTERS)
    matches = join_null_safe(
        exploded.select(*join_keys, "visit_id", "save_seq", "status"),
        searches,
        join_keys,
        "left_semi",
    )
    return with_rank(matches, join_keys, ["visit_id"], "list_rank").select(
        *join_keys, "visit_id", "list_rank", "save_seq", "status"
    )


def _read_requests_and_records(
    inputs: Inputs, action: str, *store_dirs: str | None
) -> tuple[DataFrame, DataFrame]:
    requests = inputs["api_requests"].filter(_matches_actions(action))
    stores = [Store(inputs.spark, store_dir) for store_dir in store_dirs if store_dir]
    if stores:
        return requests, read_requested_records(stores[0], requests, stores[-1])
    return requests, read_all_records(inputs)


def latest_draft(
    spark: SparkSession,
    input_dir: str,
    published_dir: str | None = None,
    captures_dir: str | None = None,
) -> DataFrame:
    """Return the dealer's most recently edited draft for every logged draft request."""
    dfs = _read_requests_and_records(
        Inputs(spark, input_dir), "draft", published_dir, captures_dir
    )
    return answer_draft_requests(*dfs)


def search_visits(
    spark: SparkSession,
    input_dir: str,
    published_dir: str | None = None,
    captures_dir: str | None = None,
) -> DataFrame:
    """Return the dealer's first matching record for every logged search."""
    dfs = _read_requests_and_records(
        Inputs(spark, input_dir), "search", published_dir, captures_dir
    )
    return answer_searches(*dfs)


def search_visits_all(
    spark: SparkSession,
    input_dir: str,
    published_dir: str | None = None,
    captures_dir: str | None = None,
) -> DataFrame:
    """Return all matching records for each distinct search."""
    dfs = _read_requests_and_records(
        Inputs(spark, input_dir), "search", published_dir, captures_dir
    )
    return list_search_matches(*dfs)
