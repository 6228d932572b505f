"""Explicit schemas for the input tables. No job relies on schema inference."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Sales location of an invoice line. Geographies are always compared in this column order.
GEOGRAPHY_COLUMNS = (
    "country",
    "dealer_master_country",
    "region",
    "dealer_city",
    "district_area",
)

PEER_METRIC_COLUMNS = (
    "avg_sales_per_dealer",
    "median_sales_per_dealer",
    "avg_customers_per_dealer",
)
MIX_METRIC_COLUMNS = ("dealer_mix_pct", "country_benchmark_mix_pct", "gap_pct")

_SAVES_SCHEMA = """
    save_seq bigint, received_at timestamp_ntz, dealer_code string, visit_id string,
    body_json string
"""

SCHEMAS = {
    "sellout_lines": """
        dealer_code string, customer_code string, invoice_number string, invoice_date date,
        aftersales_category string, net_amount decimal(18,4), sales_actual decimal(18,4),
        dealer_landing_price decimal(18,4), purchase_actual decimal(18,4), country string,
        dealer_master_country string, region string, dealer_city string, district_area string,
        loaded_at timestamp_ntz
    """,
    "dealer_months": """
        dealer_code string, cal_year int, cal_month int, sales_actual_mtd decimal(18,4),
        sales_target_mtd decimal(18,4), purchase_actual_mtd decimal(18,4),
        purchase_target_mtd decimal(18,4), sales_actual_ytd decimal(18,4)
    """,
    "dealer_master": """
        dealer_code string, dealer_name string, country string, region string, dealer_city string
    """,
    "category_list": "aftersales_category string, category_order bigint, category_alias string",
    "visit_saves": _SAVES_SCHEMA,
    "capture_saves": _SAVES_SCHEMA,
    "model_replies": """
        reply_id bigint, dealer_code string, run_date date, replied_at timestamp_ntz,
        stop_reason string, content_blocks array<struct<block_type: string, block_text: string>>
    """,
    "api_requests": """
        request_id bigint, requested_at timestamp_ntz, route_name string, dealer_code string,
        form_type string, visit_date string
    """,
    "market_benchmarks": """
        country string, region string, aftersales_category string, avg_sales_per_dealer double,
        median_sales_per_dealer double, avg_customers_per_dealer double
    """,
    "segment_benchmarks": """
        country string, region string, segment string, aftersales_category string,
        avg_sales_per_dealer double, median_sales_per_dealer double,
        avg_customers_per_dealer double
    """,
    "kpi_rules": """
        rule_code string, rule_order bigint, kpi_name string, rule_kind string, rule_text string
    """,
}


class SchemaError(ValueError):
    """An input table is missing a column or has a column of the wrong type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL(SCHEMAS[table]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
