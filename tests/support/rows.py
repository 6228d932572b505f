"""Row builders for the input tables, with defaults so that tests set only the relevant fields."""

import json
import os
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from channelkpi.sources.schemas import SCHEMAS

START = datetime(2026, 7, 1)


def get_data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@cache
def category_list():
    data_dir = get_data_dir() / "sf0.001"
    return (
        pq.read_table(data_dir / "category_list.parquet")
        .sort_by("category_order")
        .to_pylist()
    )


def to_decimal(value):
    return None if value is None else Decimal(str(value))


def make_sales_line(
    dealer="D1",
    day="2026-06-10",
    amount=100,
    category="Filters",
    purchase=None,
    **others,
):
    return {
        "dealer_code": dealer,
        "customer_code": "C1",
        "invoice_number": "I1",
        "invoice_date": date.fromisoformat(day) if day else None,
        "aftersales_category": category,
        "net_amount": to_decimal(amount),
        "dealer_landing_price": to_decimal(purchase),
        "country": "GB",
        "dealer_master_country": "GB",
        "region": "UK IR",
        "dealer_city": "Leeds",
        "district_area": "North",
        "loaded_at": START - timedelta(days=1),
        **others,
    }


def dealer(code="D1", country="GB", region="UK IR", **others):
    return {
        "dealer_code": code,
        "dealer_name": f"Garage {code}",
        "country": country,
        "region": region,
        **others,
    }


def make_booking(dealer="D1", year=2026, month=6, **metrics):
    amounts = {name: to_decimal(value) for name, value in metrics.items()}
    return {"dealer_code": dealer, "cal_year": year, "cal_month": month, **amounts}


def save(seq, body, dealer="D1", visit="V1", at=None):
    """Build a save request row. ``at`` defaults to ``seq`` minutes after `START`."""
    return {
        "save_seq": seq,
        "received_at": at or START + timedelta(minutes=seq),
        "dealer_code": dealer,
        "visit_id": visit,
        "body_json": json.dumps(body) if isinstance(body, dict) else body,
    }


def reply(seq, payload, dealer="D1", at=None, **others):
    """Build a model reply row. ``at`` defaults to ``seq`` minutes after `START`."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "reply_id": seq,
        "dealer_code": dealer,
        "run_date": date(2026, 7, 15),
        "replied_at": at or START + timedelta(minutes=seq),
        "stop_reason": "end_turn",
        "content_blocks": [{"block_type": "text", "block_text": text}],
        **others,
    }


def make_request(seq, route, dealer="D1", at=START, **filters):
    """Build a row for an API read request from the field app."""
    return {
        "request_id": seq,
        "requested_at": at,
        "route_name": route,
        "dealer_code": dealer,
        **filters,
    }


def _schemas():
    category_columns = ", ".join(
        f"{row['category_alias']} string" for row in category_list()
    )
    export_schema = (
        f"line_no bigint, dealer_code string, country string, {category_columns}"
    )
    return {**SCHEMAS, "mix_exports": export_schema}


@cache
def _arrow_schema(table):
    columns = _schemas()[table].replace("timestamp_ntz", "timestamp").replace(":", "")
    columns = re.sub(r"array<struct<(.*)>>", r"struct(\1)[]", columns)
    with duckdb.connect() as db:
        return pa.table(
            db.execute(f"CREATE TABLE shape ({columns})").table("shape")
        ).schema


def write_rows(path, table, rows):
    """Write rows to a single Parquet file using the table's declared schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), _arrow_schema(table)), path)


def write_tables(folder, **tables):
    """Write every input table to ``folder`` and return its path."""
    tables.setdefault("category_list", category_list())
    for table in _schemas():
        write_rows(Path(folder) / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)
