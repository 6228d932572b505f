"""Template-based brief generator for deployments without an LLM.

Accepts the same prompt and returns the same response format as an LLM, using only the facts in
the prompt. It runs on executors, so it depends on the standard library only.
"""

from __future__ import annotations

import json
import re
from typing import Any

# Prefix of the prompt line that contains the facts as JSON.
FACTS_PREFIX = "Facts: "

# The (min, max) number of items requested for a brief.
PITCH_COUNT_RANGE = (5, 6)
ISSUE_COUNT_RANGE = (2, 5)

_DECLINE_PATTERN = re.compile(r"(?:^|, )(.+?): (\d+\.\d\d)%")

# Each entry is (KPI key, title, evidence template, action).
_TALKING_POINT_TEMPLATES = (
    (
        "sales_vs_target",
        "Sales against target",
        "Last month reached {m1_achv_pct}% of the sales target.",
        "Agree this month's sales goal and the steps towards it.",
    ),
    (
        "abc_segmentation",
        "Standing in the network",
        "The dealer is in tier {segment} with \u20ac{ytd_sales_eur:,} so far this year.",
        "Discuss what the dealer wants to reach by the end of the year.",
    ),
    (
        "customer_trend",
        "Customer base",
        "Customers in the last three months: {customer_count_last_3_months}.",
        "Go through the customers that have not ordered lately.",
    ),
    (
        "revenue_yoy",
        "Trend on last year",
        "Revenue was \u20ac{cy_revenue_eur:,}, against \u20ac{ly_revenue_eur:,} a year before.",
        "Ask what has changed since last year.",
    ),
    (
        "turnover_activity",
        "Stock cover",
        "Purchases moved by {purchase_growth_pct}% and sales by {sales_growth_pct}%.",
        "Check the shelves for fast-moving parts together.",
    ),
)


def write_from_template(prompt: str) -> tuple[str, str]:
    """Return the brief for a prompt as a JSON string, with the stop reason ``end_turn``."""
    facts_line = next(
        line for line in prompt.split("\n") if line.startswith(FACTS_PREFIX)
    )
    facts = json.loads(facts_line.removeprefix(FACTS_PREFIX))
    pitch = [
        {
            "issue": title,
            "data": _render_template(template, facts["kpis"].get(kpi, {}), title),
            "action": action,
        }
        for kpi, title, template, action in _TALKING_POINT_TEMPLATES
    ]
    summary = " ".join(point["data"] for point in pitch)
    if facts.get("opportunities"):
        pitch.insert(0, _build_upsell_item(facts["opportunities"][0]))
    declines = (
        facts["kpis"].get("mom_decline", {}).get("categories_with_decline_pct", "")
    )
    brief = {"pitch": pitch, "summary": summary, "top_issues": _build_issues(declines)}
    return json.dumps(brief, ensure_ascii=False), "end_turn"


def _render_template(template: str, kpi_values: dict[str, Any], title: str) -> str:
    try:
        return template.format_map(kpi_values)
    except KeyError:
        return f"{title}: no figures are on record."


def _build_upsell_item(opportunity: dict[str, Any]) -> dict[str, str]:
    return {
        "issue": f"Room to grow in {opportunity['aftersales_category']}",
        "data": (
            f"It makes up {opportunity['dealer_mix_pct']}% of sales here "
            f"and {opportunity['country_benchmark_mix_pct']}% in the country."
        ),
        "action": "Propose a trial order.",
    }


def _build_issues(declines: str) -> list[dict[str, Any]]:
    sorted_declines = sorted(
        _DECLINE_PATTERN.findall(declines), key=lambda match: -float(match[1])
    )
    return [
        {
            "num": rank,
            "title": category,
            "root_cause": "The figures do not show the cause; ask about stock and lost accounts.",
            "impact": f"Sales dropped by {decline_pct}% on average in the months in which they fell.",
        }
        for rank, (category, decline_pct) in enumerate(
            sorted_declines[: ISSUE_COUNT_RANGE[1]], 1
        )
    ]
