"""Generate a small synthetic dealer network with frequent edge cases.

Values are drawn from small sets, so ties, rounding midpoints, zero sums and boundary values occur
often. The data is skewed, with one dealer holding a third of all rows. Any nullable column can be
null, and ids are not in timestamp order. All names, forms and model replies, including the
malformed ones, are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.rows import (
    make_booking,
    category_list,
    dealer,
    make_sales_line,
    to_decimal,
    reply,
    save,
)

DEALERS = ["", "07", "7", "7 ", "é", "～", "\U0001f697", *[f"D{n}" for n in range(40)]]
COUNTRIES = ["GB", "GB", "GB", "IE", "IM", "JE", "gb", ""]
REGIONS = ["UK IR"] * 6 + ["DELTA", "SUNBELT", "uk ir"]
LABELS = ["Filters", "Rims", "Tyres", "Cooling", "Unknown", "Cabin Décor (Add-ons)"] * 3
LABELS += ["", "  ", "\t", "filters", "Tyres ", "Lamps", "Glazing", "Batteries"]
AMOUNTS = [0, 1, 1, 2, 4, 5, 8, 10, 20, 25, 40, -1, -5, 0.005, -0.004, 0.05, 0.5, 60000]
NAMES = [
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines",
    "null",
    "N" * 300,
]
FORM_TYPES = ["audit", "review", "Audit", ""]
VISIT_DATES = [
    "2026-04-10",
    "2026-05-20",
    "2026-06-16",
    "2026-02-30",
    "2026-6-1",
    "1/6/26",
    "",
]
ROUTES = [
    "dealer",
    "insights",
    "visit_draft",
    "visit_search",
    "capture_draft",
    "capture_search",
]
MISTYPED_VALUES = [None, 7, 1.5, True, [], ["x"], {}, {"a": 1}]


class _RandomDataGenerator(random.Random):
    def maybe(self, probability):
        return self.random() < probability

    def dealer(self):
        return "HOT" if self.maybe(1 / 3) else self.choice(DEALERS)

    def moment(self):
        """Return a timestamp near the run date, on the hour so that ties are common."""
        hours = self.choice([self.randint(-6, 6), self.randint(-130, 130), -400])
        return datetime(2026, 7, 15, 12) + timedelta(hours=hours)

    def holes(self, row, keep=()):
        return {
            k: None if k not in keep and self.maybe(0.02) else v for k, v in row.items()
        }

    def members(self, fields):
        """Return a copy of a JSON object with some fields randomly dropped or of the wrong type."""
        retained = {
            name: value for name, value in fields.items() if not self.maybe(0.08)
        }
        return {
            k: self.choice(MISTYPED_VALUES) if self.maybe(0.08) else v
            for k, v in retained.items()
        }

    def spoil(self, text):
        corrupted = [
            text[:-1],
            text + " x",
            text + text,
            text[:-1] + ",}",
            text.replace('"', "'"),
        ]
        corrupted += [f"[{text}]", text + "]", "null", '"text"', " ", "", None]
        return self.choice(corrupted) if self.maybe(0.15) else text

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 15)
        return self.sample(rows, len(rows))


def _generate_sales_lines(rng, dealer_locations):
    for _ in range(4000):
        code = rng.dealer()
        country, region = dealer_locations[rng.dealer() if rng.maybe(0.02) else code]
        month = rng.choice(
            ["2025-05", "2025-06", "2025-12", *[f"2026-0{m}" for m in range(1, 8)]]
        )
        day = rng.choice([1, 9, 14] if month == "2026-07" else [1, 9, 14, 22, 28])
        amounts = AMOUNTS if code.endswith(("T", "1", "7")) else AMOUNTS[:6]
        row = make_sales_line(
            code,
            f"{month}-{day:02d}",
            rng.choice(amounts),
            rng.choice(LABELS),
            None if code.endswith("3") else rng.choice(amounts),
            sales_actual=to_decimal(rng.choice([None, 3])),
            customer_code=rng.choice(
                ["", "CASH", f"C{rng.randrange(9000)}", *[code * 2] * 9]
            ),
            invoice_number=None if code.endswith("5") else str(rng.randrange(35)),
            country=country,
            region=region,
            loaded_at=datetime(2026, 7, 1)
            + timedelta(days=rng.choice([-300, -9, -1, -1, 0, 7])),
        )
        if not code.endswith("9") or rng.maybe(0.06):
            yield rng.holes(row, keep=["loaded_at"])


def _generate_bookings(rng):
    metrics = [
        "sales_actual_mtd",
        "sales_target_mtd",
        "purchase_actual_mtd",
        "purchase_target_mtd",
    ]
    for _ in range(900):
        values = {name: rng.choice([*AMOUNTS, 16, 80, 400]) for name in metrics}
        year = rng.choice([2025, 2026, 2026])
        month = rng.choice([1, 4, 5, 6, 6, 12, 13])
        row = make_booking(
            rng.dealer(), year, month, sales_actual_ytd=rng.choice(AMOUNTS), **values
        )
        yield rng.holes(row)


def _generate_dealer_register(rng, dealer_locations):
    for code in [*list(dealer_locations)[:-3], *rng.sample(DEALERS, 8), "IDLE", None]:
        country, region = dealer_locations.get(
            rng.dealer() if rng.maybe(0.1) else code, ("GB", "UK IR")
        )
        yield rng.holes(dealer(code, country, region, dealer_name=rng.choice(NAMES)))


def _saves(rng):
    for seq in range(500):
        form = {
            **{
                name: rng.choice(NAMES)
                for name in ("topics_discussed", "biggest_challenge")
            },
            "contact_met": "Zoë \U0001f697",
            "visit_notes": rng.choice(["Going well.", "Lost accounts.", "", "..."]),
            "overall_status": rng.choice(["green", "amber", "red", "Red"]),
            "competitor_activity": rng.members(
                {
                    "observed": rng.choice([True, False, "true"]),
                    "comment": "100% cheaper",
                }
            ),
            "actions_agreed": rng.choices(
                ["Call", "Quote", "", None, 3], k=rng.randrange(4)
            ),
        }
        body = {
            "status": rng.choice(
                ["draft", "draft", "submitted", "submitted", "Submitted"]
            ),
            "form_type": rng.choice(FORM_TYPES),
            "visit_date": rng.choice(VISIT_DATES),
            "updated_at": rng.choice(["2026-07-01T10:00:00Z", "2026-07-02", ""]),
            "submitted_by": "rep-1",
            "recommendation_id": rng.choice(["", "0"]) + str(rng.randrange(20)),
            "form_data": rng.members(form),
        }
        if rng.maybe(0.2):
            body[rng.choice(["dealer_code", "visit_id"])] = rng.dealer()
        text = rng.spoil(json.dumps(rng.members(body), indent=rng.choice([None, 1])))
        yield save(seq, text, rng.dealer(), f"V{rng.randrange(12)}", rng.moment())


def _generate_replies(rng):
    for reply_id in range(260):
        pitch_point = {"issue": "Stock", "data": "5%", "action": "Count it"}
        issue = {
            "num": rng.choice([1, 2**40]),
            "title": rng.choice(LABELS),
            "impact": "Some",
        }
        payload = {
            "summary": rng.choice(NAMES),
            "pitch": [
                rng.choice([rng.members(pitch_point)] * 5 + MISTYPED_VALUES[:2])
                for _ in range(6)
            ],
            "top_issues": [rng.members(issue) for _ in range(rng.randrange(4))],
        }
        template = rng.choice(
            ["%s"] * 4
            + ["```json\n%s\n```", "\n ```%s``` Done.", "```json%s", "```JSON\n%s```"]
        )
        text = template % rng.spoil(json.dumps(rng.members(payload)))
        blocks = [
            ("text", text[:9]),
            ("thinking", "{"),
            ("text", None),
            ("text", text[9:]),
        ]
        yield reply(
            reply_id,
            "",
            rng.dealer(),
            rng.moment(),
            run_date=date(2026, 7, rng.choice([14, 15, 15, 16])),
            stop_reason=rng.choice(["end_turn"] * 6 + ["max_tokens", None]),
            content_blocks=rng.choice(
                [[None, *[{"block_type": k, "block_text": t} for k, t in blocks]]] * 20
                + [None, []]
            ),
        )


def _generate_requests(rng):
    for request_id in range(900):
        yield {
            "request_id": request_id,
            "requested_at": rng.moment(),
            "route_name": rng.choice(ROUTES),
            "dealer_code": rng.choice([rng.dealer()] * 9 + ["NOBODY"]),
            "form_type": rng.choice([*FORM_TYPES, None]),
            "visit_date": rng.choice([*VISIT_DATES[:2], "", None, None]),
        }


def _generate_exports(rng):
    keys = [
        "dealer_mix_pct",
        "country_benchmark_mix_pct",
        "gap_pct",
        " gap_pct\t",
        "Gap_pct",
        "x",
    ]
    values = [
        "1.5",
        "-2",
        "+.5",
        "3.",
        " 1e2 ",
        "1e999",
        "NaN",
        "1f",
        "0x1p3",
        "4,5",
        "1=2",
        "",
    ]

    def generate_cell():
        entries = [
            f"{rng.choice(keys)}={rng.choice(values)}" for _ in range(rng.randrange(5))
        ]
        entries.insert(
            rng.randint(0, len(entries)), rng.choice(["junk", "gap_pct", ""])
        )
        template = rng.choice(["{%s}", "\t{{%s}} ", "%s", "}%s{"])
        return rng.choice([template % ", ".join(entries)] * 9 + [None, "", "null"])

    aliases = [row["category_alias"] for row in category_list()]
    for line_no in rng.sample(range(60), 60):
        row = {
            "line_no": line_no,
            "dealer_code": rng.dealer(),
            "country": rng.choice(COUNTRIES),
        }
        yield rng.holes(
            {**row, **{alias: generate_cell() for alias in aliases}}, keep=["line_no"]
        )


def _generate_benchmarks(rng, countries, segments):
    metrics = [
        "avg_sales_per_dealer",
        "median_sales_per_dealer",
        "avg_customers_per_dealer",
    ]
    values = [0.0, 1.005, 2.67, 2.68, 25.0, -3.125, float("nan"), float("inf"), None]
    for _ in range(200):
        row = {name: rng.choice(values) for name in metrics}
        row.update(country=rng.choice(countries), segment=rng.choice(segments))
        yield rng.holes({**row, "aftersales_category": rng.choice(LABELS)})
    yield {"country": "IM", "segment": "A", "aftersales_category": ""}


def _generate_rules():
    kinds = {
        "units": "currency",
        "segment_a": "talking_point",
        "segment_c": "talking_point",
    }
    for order, (code, kind) in enumerate({**kinds, "span": "period"}.items()):
        yield {
            "rule_code": code,
            "rule_order": -order,
            "kpi_name": "abc_segmentation",
            "rule_kind": kind,
            "rule_text": f"On {code}: 100% in €.",
        }


def generate_edge_case_tables(seed):
    """Return the rows of every input table. The output is deterministic for a given seed."""
    rng = _RandomDataGenerator(seed)
    dealer_locations = {
        code: (rng.choice(COUNTRIES), rng.choice(REGIONS)) for code in DEALERS
    }
    dealer_locations = {"HOT": ("GB", "UK IR"), **dealer_locations}
    tables_with_duplicates = {
        "sellout_lines": _generate_sales_lines(rng, dealer_locations),
        "dealer_months": _generate_bookings(rng),
        "dealer_master": _generate_dealer_register(rng, dealer_locations),
        "visit_saves": _saves(rng),
        "capture_saves": _saves(rng),
        "model_replies": _generate_replies(rng),
        "api_requests": _generate_requests(rng),
        "market_benchmarks": _generate_benchmarks(rng, ["GB", "IE", "gb", ""], [None]),
        "segment_benchmarks": _generate_benchmarks(rng, ["GB", ""], ["A", "B"]),
    }
    return {
        **{
            table: rng.with_copies(list(rows))
            for table, rows in tables_with_duplicates.items()
        },
        "mix_exports": list(_generate_exports(rng)),
        "kpi_rules": list(_generate_rules()),
    }
