"""Build a text model request for every dealer that needs a new brief."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.briefs.cache import find_stale_profiles
from channelkpi.briefs.gaps import with_cross_sell, with_mix_lists
from channelkpi.briefs.insights import catch_up
from channelkpi.briefs.lookup import WANTED_BRIEFS_TABLE
from channelkpi.briefs.template_writer import (
    FACTS_PREFIX,
    ISSUE_COUNT_RANGE,
    PITCH_COUNT_RANGE,
)
from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.operators.joins import global_aggregate
from channelkpi.operators.reshape import collect_ordered
from channelkpi.peers.matching import read_benchmarks, with_peer_benchmarks
from channelkpi.profiles.build import (
    PROFILES_TABLE,
    non_null_block_names,
    build_profiles,
)
from channelkpi.profiles.entries import BLOCK_SCHEMAS, compute_entries
from channelkpi.session import run_concurrently
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import Keys
from channelkpi.sources.store import Store
from channelkpi.visits.last_visit import NO_VISIT, visit_digests
from channelkpi.visits.saves import CAPTURE
from channelkpi.visits.upserts import read_stored_records

REQUESTS_TABLE = "brief_requests"

# KPI blocks included in the prompt in full. Mix and basket blocks contribute only their top gaps.
PROMPT_BLOCKS = sorted(
    set(BLOCK_SCHEMAS) - {"customer_count_yoy", "basket_gaps", "category_mix"}
)

_TASK_PROMPT = f"""Help a field representative prepare a visit to the dealer described below.
Answer with one JSON object and nothing else. Its members are:
- "pitch": {PITCH_COUNT_RANGE[0]} to {PITCH_COUNT_RANGE[1]} talking points, each with a short "issue", the \
"data" behind it and an "action" to propose. Never leave it empty.
- "summary": a short paragraph on targets, tier, customers, the yearly trend and the overall risk.
- "top_issues": {ISSUE_COUNT_RANGE[0]} to {ISSUE_COUNT_RANGE[1]} items, the gravest first, each with "num", \
"title", "root_cause" and "impact". A title is a category label exactly as it stands in \
categories_with_decline_pct.
Back every statement with a figure from the facts, and follow up on what the last visit left open.
In the facts, "peers" holds the yearly figures of comparable dealers. "opportunities" are \
categories with a smaller share of this dealer's sales than of its country's; propose at least \
one. "risks" are categories that it leans on more than its country does; name them."""

_CROSS_SELL_PROMPT = """"cross_sell" holds categories that peers order together more often than this \
dealer does. Propose at least one pair, and open with a category that is also an opportunity."""


def format_prompt_rules(kpi_rules: DataFrame) -> Column:
    """Concatenate all rules except talking points into one string, one rule per line."""
    lines = collect_ordered(
        "concat(kpi_name, ': ', rule_text)", "rule_order", "rule_code"
    )
    return global_aggregate(
        kpi_rules.filter("rule_kind != 'talking_point'"), F.array_join(lines, "\n")
    )


def build_requests(
    profiles: DataFrame,
    benchmarks: DataFrame,
    digests: DataFrame,
    kpi_rules: DataFrame,
    categories: Categories,
    include_baskets: bool = False,
) -> DataFrame:
    """Return one prompt per profile, along with the components used to build it.

    The metrics are serialized as a single JSON line before any user-entered text, such as the
    ``digests`` from `visit_digests`. ``include_baskets`` adds the top co-purchase gaps.
    """
    facts = [F.struct(*[f"kpis.{kpi}" for kpi in PROMPT_BLOCKS]).alias("kpis")]
    facts += ["benchmark_type", "peers", "opportunities", "risks"]
    instructions = _TASK_PROMPT
    context = (
        with_mix_lists(profiles, categories)
        .select("*", "kpis.abc_segmentation.country", "kpis.abc_segmentation.segment")
        .join(digests, "dealer_code", "left")
    )
    if include_baskets:
        context = with_cross_sell(context)
        facts.append("cross_sell")
        instructions += "\n" + _CROSS_SELL_PROMPT
    prompt = F.concat_ws(
        "\n\n",
        F.lit(instructions),
        F.concat(F.lit(FACTS_PREFIX), F.to_json(F.struct(*facts))),
        F.expr(
            r"concat('Dealer ', dealer_code, ': ', dealer_name, '\nRun date: ', run_date)"
        ),
        F.expr(r"concat('How to word the figures:\n', rules_text)"),
        F.expr(r"concat('The last visit:\n', last_visit_text)"),
    )
    return (
        with_peer_benchmarks(context, benchmarks)
        .withColumn("last_visit_text", F.coalesce("visit_text", F.lit(NO_VISIT)))
        .withColumn("rules_text", format_prompt_rules(kpi_rules))
        .select(
            "dealer_code",
            "dealer_name",
            "run_date",
            non_null_block_names(PROMPT_BLOCKS).alias("kpi_blocks"),
            "benchmark_type",
            F.expr("opportunities.category_alias AS opportunities"),
            F.expr("risks.category_alias AS risks"),
            "last_visit_text",
            "rules_text",
            prompt.alias("prompt"),
        )
    )


def build_dealer_requests(
    store: Store,
    inputs: Inputs,
    profiles: DataFrame,
    dealers: Keys,
    include_baskets: bool = False,
) -> DataFrame:
    """Apply `build_requests` to the profiles of ``dealers``, using their latest stored visits."""
    digests = visit_digests(read_stored_records(store, CAPTURE.table, dealers))
    rules = inputs["kpi_rules"]
    categories = inputs.categories
    return build_requests(
        profiles,
        _get_peer_benchmarks(inputs),
        digests,
        rules,
        categories,
        include_baskets,
    )


def _get_peer_benchmarks(inputs: Inputs) -> DataFrame:
    return inputs.once("benchmarks", lambda: read_benchmarks(inputs))


def load_brief_profiles(
    store: Store,
    inputs: Inputs,
    run: Run,
    include_baskets: bool,
    dealers: Keys | None = None,
) -> DataFrame:
    """Load the published profiles from the dealer store for use in briefs.

    If the store has no profiles table, fall back to computing the required KPIs for ``run``.
    """
    if PROFILES_TABLE in store:
        return store.fetch(PROFILES_TABLE, dealers)
    kpis = [
        *PROMPT_BLOCKS,
        "category_mix",
        *(["basket_gaps"] if include_baskets else []),
    ]
    return store.stage(build_profiles(compute_entries(inputs, run, kpis), run))


def request_stale_briefs(
    store: Store,
    inputs: Inputs,
    run: Run,
    include_baskets: bool = False,
    on_demand: bool = False,
) -> DataFrame:
    """Store and return a request for each profile without a valid brief. The caller commits.

    New replies and captures are ingested first. ``on_demand`` limits the requests to dealers that
    the last `brief_lookup` could not serve.
    """
    requested_dealers = (
        Keys(store.read(WANTED_BRIEFS_TABLE).select("dealer_code"))
        if on_demand
        else None
    )
    profiles, *_ = run_concurrently(
        inputs.spark,
        lambda: load_brief_profiles(
            store, inputs, run, include_baskets, requested_dealers
        ),
        lambda: catch_up(store, inputs),
        lambda: _get_peer_benchmarks(inputs),
    )
    stale_dealers = Keys(
        store.stage(
            find_stale_profiles(store, profiles, requested_dealers).select(
                "dealer_code"
            )
        )
    )
    requests = build_dealer_requests(
        store, inputs, stale_dealers.pick(profiles), stale_dealers, include_baskets
    )
    return store.replace(REQUESTS_TABLE, requests)


def read_requests_with_profiles(store: Store) -> DataFrame:
    """Read the stored requests, joined with key metrics from the corresponding profiles."""
    profiles = store.read(PROFILES_TABLE).select("dealer_code", "kpis")
    return (
        store.read(REQUESTS_TABLE)
        .join(profiles, "dealer_code")
        .select(
            "dealer_code",
            "dealer_name",
            "run_date",
            "kpis.mom_decline.categories_with_decline_pct",
            "kpis.customer_trend.customer_count_last_3_months",
            "kpis.turnover_activity.turnover_score",
            "opportunities",
            "risks",
            "benchmark_type",
            "last_visit_text",
            "prompt",
        )
    )


def brief_context(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    include_baskets: bool = False,
    on_demand: bool = False,
) -> DataFrame:
    """Store a text model request for every dealer whose brief is stale.

    If ``output_dir`` contains the output of a daily run, this uses the published profiles and does
    not read the invoice lines, finance feed or register. ``on_demand`` limits the requests to
    dealers that the last `brief_lookup` could not serve.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    requests = request_stale_briefs(store, inputs, run, include_baskets, on_demand)
    store.commit()
    return requests
