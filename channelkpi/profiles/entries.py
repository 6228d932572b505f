"""Project KPI results to the entries used by snapshots and profiles.

An entry is a KPI row reduced to the dealer's identifying columns and its profile block fields.
Results with a row or column per category are nested into an array, bounded by the category list.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.config import Run
from channelkpi.functions.columns import quoted
from channelkpi.kpis.catalog import KPIS
from channelkpi.kpis.kept_rollups import open_rollups
from channelkpi.kpis.rollups import Rollups
from channelkpi.kpis.targets import MONTH_OFFSETS
from channelkpi.kpis.turnover import TAGS
from channelkpi.operators.reshape import collect_ordered
from channelkpi.session import resolve_output_dir, run_concurrently, write_parquet
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import PARQUET_CODEC, BucketSpec
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS, MIX_METRIC_COLUMNS
from channelkpi.sources.store import Store

FieldTypes = dict[str, str]


def to_struct_ddl(fields: FieldTypes) -> str:
    """Format field names and types as a struct DDL string."""
    return (
        "struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
        + ">"
    )


_OPPORTUNITY_FIELDS = {
    "country": "string",
    "antecedent_category": "string",
    "below_benchmark_category": "string",
    "country_confidence_pct": "double",
    "dealer_confidence_pct": "double",
    "confidence_gap_pct": "double",
    "dealer_antecedent_baskets": "bigint",
    "dealer_joint_baskets": "bigint",
}
_SHARE_FIELDS = {
    "aftersales_category": "string",
    "category_alias": "string",
    **dict.fromkeys(MIX_METRIC_COLUMNS, "double"),
}
_MONTH_METRIC_FIELDS = {
    "actual": "decimal(18,4)",
    "target": "decimal(18,4)",
    "achv_pct": "double",
}
_ACHIEVEMENT_FIELDS = {
    f"m{offset}_{name}": dtype
    for offset in MONTH_OFFSETS
    for name, dtype in _MONTH_METRIC_FIELDS.items()
}

# Schema of each KPI's profile block. Types are explicit so that a failed KPI yields a typed null.
BLOCK_SCHEMAS: dict[str, FieldTypes] = {
    "abc_segmentation": {
        "country": "string",
        "ytd_sales_eur": "bigint",
        "quantile": "int",
        "segment": "string",
    },
    "mom_decline": {"categories_with_decline_pct": "string"},
    "category_yoy": {
        "changes": "array<struct<category_alias: string, yoy_pct: double>>"
    },
    "revenue_yoy": {
        "cy_revenue_eur": "bigint",
        "ly_revenue_eur": "bigint",
        "sales_gap_eur": "bigint",
        "sales_growth_decline_pct": "double",
        "sales_performance_tag": "string",
        "dealer_health_tag": "string",
        "comparison_month": "int",
    },
    "customer_trend": {
        "customer_count_last_3_months": "string",
        "customer_count_trend": "string",
    },
    "customer_count_yoy": {
        "country": "string",
        "current_month_customer_count": "bigint",
        "last_year_same_month_customer_count": "bigint",
        "growth_degrowth_pct": "double",
        "customer_growth_health_tag": "string",
    },
    "turnover_activity": {
        "country": "string",
        "turnover_score": "double",
        "purchase_growth_pct": "double",
        "sales_growth_pct": "double",
        "invoice_growth_pct": "double",
        **dict.fromkeys(TAGS, "string"),
    },
    "sales_vs_target": _ACHIEVEMENT_FIELDS,
    "purchase_vs_target": _ACHIEVEMENT_FIELDS,
    "basket_gaps": {
        "analysis_period_start": "date",
        "analysis_period_end_exclusive": "date",
        "opportunities": f"array<{to_struct_ddl(_OPPORTUNITY_FIELDS)}>",
    },
    "category_mix": {
        "country": "string",
        "shares": f"array<{to_struct_ddl(_SHARE_FIELDS)}>",
    },
}


def _nest_changes(wide: DataFrame) -> DataFrame:
    yoy_columns = [name for name in wide.columns if name.endswith("_yoy_pct")]
    aliases = F.lit([name.removesuffix("_yoy_pct") for name in yoy_columns])
    changes = F.expr(f"array({', '.join(map(quoted, yoy_columns))})")
    return wide.select(
        "dealer_code",
        *GEOGRAPHY_COLUMNS,
        F.arrays_zip(aliases.alias("category_alias"), changes.alias("yoy_pct")).alias(
            "changes"
        ),
    )


def _rename_revenue(revenue: DataFrame) -> DataFrame:
    return revenue.withColumnsRenamed(
        {
            "current_year_sales_eur": "cy_revenue_eur",
            "last_year_sales_eur": "ly_revenue_eur",
        }
    )


def _nest_opportunities(gaps: DataFrame) -> DataFrame:
    sorted_opportunities = collect_ordered(
        F.struct(*_OPPORTUNITY_FIELDS), "-confidence_gap_pct"
    )
    return gaps.groupBy(
        "dealer_code", "analysis_period_start", "analysis_period_end_exclusive"
    ).agg(sorted_opportunities.alias("opportunities"))


def _nest_shares(mix: DataFrame) -> DataFrame:
    shares = F.sort_array(F.collect_list(F.struct(*_SHARE_FIELDS)))
    return mix.groupBy("dealer_code", "country").agg(shares.alias("shares"))


_RESHAPE_BY_KPI = {
    "category_yoy": _nest_changes,
    "revenue_yoy": _rename_revenue,
    "basket_gaps": _nest_opportunities,
    "category_mix": _nest_shares,
}


def to_entries(kpi: str, result: DataFrame) -> DataFrame:
    """Reshape a KPI result and select its identifying columns and profile block fields."""
    reshaped = _RESHAPE_BY_KPI[kpi](result) if kpi in _RESHAPE_BY_KPI else result
    id_columns = [
        name
        for name in ("dealer_code", "dealer_name", *GEOGRAPHY_COLUMNS)
        if name in reshaped.columns
    ]
    return reshaped.select(*dict.fromkeys([*id_columns, *BLOCK_SCHEMAS[kpi]]))


def materialize_entries(
    kpi: str, result: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Materialize `to_entries` in the shared directory, bucketed if ``buckets`` is given."""
    if not buckets:
        return write_parquet(to_entries(kpi, result))
    spark = result.sparkSession
    entries = to_entries(kpi, buckets.deal(result))
    output_dir = resolve_output_dir(spark, None)
    buckets.write(entries, output_dir, compression=PARQUET_CODEC)
    return buckets.read(spark, entries.schema, output_dir)


def compute_entries(
    inputs: Inputs, run: Run, kpis: Iterable[str] = KPIS, store: Store | None = None
) -> dict[str, DataFrame]:
    """Compute the entries of the given KPIs concurrently.

    If ``store`` is given, its persisted rollups are reused and incrementally updated with new lines.
    """
    rollups = open_rollups(inputs, store, run) if store else Rollups(inputs, run)

    def compute_kpi_entries(name: str) -> tuple[str, DataFrame]:
        kpi = KPIS[name]
        result = kpi.compute(rollups, run)
        return name, materialize_entries(
            name, result, kpi.buckets and kpi.buckets(rollups)
        )

    entries = dict(
        run_concurrently(
            inputs.spark, *[partial(compute_kpi_entries, kpi) for kpi in kpis]
        )
    )
    rollups.keep()
    return entries
