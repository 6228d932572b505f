"""Sales and purchase target achievement, monthly and quarter to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.functions.columns import any_of
from channelkpi.functions.numbers import round_to_cents, percent
from channelkpi.kpis.health import with_health_rating
from channelkpi.operators.ranking import top_rows
from channelkpi.session import materialize, resolve_output_dir
from channelkpi.sources.csv_results import publish_csv, read_csv, write_csv
from channelkpi.sources.inputs import Inputs, aggregate_dealer_geographies
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS

# Months before the run date, oldest first. These map to the m3, m2 and m1 column prefixes.
MONTH_OFFSETS = (3, 2, 1)

_KEYS = ("dealer_code", "dealer_name", *GEOGRAPHY_COLUMNS)


def compute_monthly_achievement(
    dealer_months: DataFrame, measure: str, run: Run
) -> DataFrame:
    """Return three months of actual, target, gap and achievement for ``sales`` or ``purchase``.

    The feed contains duplicate and restated months, so the maximum actual and target are used.
    """
    aggregations, columns = [], []
    for offset in MONTH_OFFSETS:
        actual = f"m{offset}_actual"
        target = f"m{offset}_target"
        in_month = run.in_feed_month(offset)
        aggregations += [
            F.max(F.when(in_month, F.col(f"{measure}_actual_mtd"))).alias(actual),
            F.max(F.when(in_month, F.col(f"{measure}_target_mtd"))).alias(target),
        ]
        columns += [
            actual,
            target,
            round_to_cents(f"{actual} - {target}").alias(f"m{offset}_gap_eur"),
            percent(actual, target, 1).alias(f"m{offset}_achv_pct"),
        ]
    return (
        dealer_months.filter(any_of(map(run.in_feed_month, MONTH_OFFSETS)))
        .groupBy("dealer_code")
        .agg(*aggregations)
        .select("dealer_code", *columns)
    )


def _join_dealer_geographies(
    dealer_master: DataFrame, geographies: DataFrame
) -> DataFrame:
    """Left join each distinct dealer code and name to the geographies the dealer has sold in."""
    dealer_names = dealer_master.select("dealer_code", "dealer_name").distinct()
    return dealer_names.join(geographies, "dealer_code", "left").select(*_KEYS)


def sales_achievement(
    dealer_months: DataFrame, dealer_master: DataFrame, geographies: DataFrame, run: Run
) -> DataFrame:
    """Compare sales with targets for the dealers registered in the run's regions."""
    dealer_geos = _join_dealer_geographies(
        dealer_master.filter(run.in_regions()), geographies
    )
    return dealer_geos.join(
        compute_monthly_achievement(dealer_months, "sales", run), "dealer_code", "left"
    )


def compute_unrated_purchase_achievement(
    dealer_months: DataFrame, dealer_master: DataFrame, geographies: DataFrame, run: Run
) -> DataFrame:
    """Compare purchases with targets for the registered dealers in all regions."""
    dealer_geos = _join_dealer_geographies(dealer_master, geographies)
    return dealer_geos.join(
        compute_monthly_achievement(dealer_months, "purchase", run),
        "dealer_code",
        "left",
    )


def purchase_achievement(
    dealer_months: DataFrame, dealer_master: DataFrame, geographies: DataFrame, run: Run
) -> DataFrame:
    """Rate purchase achievement per country, then filter to dealers selling in the run's regions."""
    unrated = compute_unrated_purchase_achievement(
        dealer_months, dealer_master, geographies, run
    )
    rated = with_health_rating(
        unrated, "m1_achv_pct", 0, _KEYS, "m1_achievement_health_tag"
    )
    return rated.filter(run.in_regions()).withColumnRenamed(
        "health_tile", "m1_achv_tile"
    )


def compute_achievement_by_measure(inputs: Inputs, run: Run) -> dict[str, DataFrame]:
    """Return sales and purchase achievement, skipping the cost of the health rating."""
    tables = inputs["dealer_months"], inputs["dealer_master"], inputs.geographies
    return {
        "sales": sales_achievement(*tables, run),
        "purchase": compute_unrated_purchase_achievement(*tables, run).filter(
            run.in_regions()
        ),
    }


def quarter_achievement(
    dealer_months: DataFrame, dealers: DataFrame, run: Run, listed: int = 5
) -> DataFrame:
    """Sum quarter-to-date sales and targets as of the last full month.

    The bottom and top ``listed`` dealers by achievement get a ``worst_rank`` and a ``best_rank``
    respectively.
    """
    months_in_quarter = (run.month(1).month - 1) % 3 + 1
    totals = materialize(
        dealer_months.filter(
            any_of(map(run.in_feed_month, range(1, months_in_quarter + 1)))
        )
        .groupBy("dealer_code", "cal_month")
        .agg(
            F.max("sales_actual_mtd").alias("actual"),
            F.max("sales_target_mtd").alias("target"),
        )
        .groupBy("dealer_code")
        .agg(F.sum("actual").alias("actual"), F.sum("target").alias("target"))
        .join(dealers.filter(run.in_regions()), "dealer_code")
        .select(
            "dealer_code",
            "dealer_name",
            round_to_cents("actual").alias("qtd_actual"),
            round_to_cents("target").alias("qtd_target"),
            percent("actual", "target", 1).alias("qtd_achv_pct"),
        )
    )
    rankable = totals.filter("qtd_achv_pct IS NOT NULL")
    for rank_col, descending in (("worst_rank", False), ("best_rank", True)):
        ranked = top_rows(
            rankable, ["qtd_achv_pct", "dealer_code"], listed, rank_col, descending
        )
        totals = totals.join(
            F.broadcast(ranked.select("dealer_code", rank_col)), "dealer_code", "left"
        )
    return totals


def _load_sales_achievement(inputs: Inputs, run: Run) -> DataFrame:
    geographies = aggregate_dealer_geographies(inputs.sales)
    return sales_achievement(
        inputs["dealer_months"], inputs["dealer_master"], geographies, run
    )


def sales_vs_target(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compare three months of sales with targets, and write the result as CSV."""
    return publish_csv(
        _load_sales_achievement(Inputs(spark, input_dir), run), output_dir
    )


def purchase_vs_target(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compare three months of purchases with targets, add health ratings, and write as CSV."""
    inputs = Inputs(spark, input_dir)
    result = purchase_achievement(
        inputs["dealer_months"],
        inputs["dealer_master"],
        aggregate_dealer_geographies(inputs.sales),
        run,
    )
    return publish_csv(result, output_dir)


def qtd_achievement(
    spark: SparkSession, input_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare quarter-to-date sales with targets, and rank the bottom and top five dealers."""
    inputs = Inputs(spark, input_dir)
    return quarter_achievement(inputs["dealer_months"], inputs.dealers, run)


def result_csv_exchange(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write sales achievement as CSV, and read it back as a plain CSV consumer would.

    Such a consumer reads every number as a double and cannot distinguish empty strings from nulls.
    """
    result = _load_sales_achievement(Inputs(spark, input_dir), run)
    csv_dir = resolve_output_dir(spark, output_dir)
    write_csv(result, csv_dir)
    schema = ", ".join(
        f"{c} {'string' if c in _KEYS else 'double'}" for c in result.columns
    )
    return read_csv(spark, csv_dir, schema, empty_as_null=True)
