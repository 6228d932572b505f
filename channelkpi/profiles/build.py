"""Build profiles from KPI entries and upsert them into the dealer store."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.operators.joins import union_all, anti_join_keys
from channelkpi.profiles.entries import BLOCK_SCHEMAS, compute_entries, to_struct_ddl
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.layouts import BucketSpec, Keys
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS
from channelkpi.sources.store import Store

PROFILES_TABLE = "dealer_profiles"

# KPIs whose ``dealer_name`` is the dealer's single registered name.
_DEALER_NAME_KPIS = ("abc_segmentation", "revenue_yoy")

# This KPI's block has an element per category pair, so it is many times larger than the others.
_LARGEST_KPI = "basket_gaps"


def build_profiles(entries: Mapping[str, DataFrame], run: Run) -> DataFrame:
    """Return a profile for every dealer present in any KPI, with one block per KPI in ``kpis``.

    A block is null if its KPI is missing from ``entries`` or has no row for the dealer. If it has
    several, the row whose geography sorts last is used. The result is bucketed by dealer (see
    `BucketSpec`). Basket gaps keep their bucketing from `materialize_entries`, and all other KPIs
    are co-partitioned with them in a single shuffle.
    """
    large_entries = {kpi: df for kpi, df in entries.items() if kpi == _LARGEST_KPI}
    small_entries = {kpi: df for kpi, df in entries.items() if kpi not in large_entries}
    num_files = max(
        len(df.inputFiles()) for df in (large_entries or small_entries).values()
    )
    parallelism = next(
        iter(entries.values())
    ).sparkSession.sparkContext.defaultParallelism
    buckets = BucketSpec.at_least("dealer_code", max(num_files, parallelism))
    dealers = _pivot_kpi_entries(small_entries or large_entries, buckets)
    if small_entries and large_entries:
        dealers = dealers.join(
            _pivot_kpi_entries(large_entries, buckets).drop("dealer_name"),
            "dealer_code",
            "full",
        )
    blocks = [
        (
            F.col(kpi)
            if kpi in entries
            else F.expr(f"CAST(NULL AS {to_struct_ddl(fields)}) AS {kpi}")
        )
        for kpi, fields in BLOCK_SCHEMAS.items()
    ]
    return dealers.select(
        "dealer_code",
        F.lit(run.run_date).alias("run_date"),
        F.expr("coalesce(dealer_name, '') AS dealer_name"),
        F.struct(*blocks).alias("kpis"),
    )


def _pivot_kpi_entries(
    entries: Mapping[str, DataFrame], buckets: BucketSpec
) -> DataFrame:
    """Return one row per dealer, with its name and one column per KPI."""
    blocks = [
        F.expr(f"max_by({kpi}, IF({kpi} IS NULL, NULL, place)) AS {kpi}")
        for kpi in entries
    ]
    return (
        union_all(_to_kpi_blocks(kpi, df) for kpi, df in entries.items())
        .filter("dealer_code != ''")
        .transform(buckets.deal)
        .groupBy("dealer_code")
        .agg(F.max("dealer_name").alias("dealer_name"), *blocks)
    )


def _to_kpi_blocks(kpi: str, entries: DataFrame) -> DataFrame:
    geography_exprs = [
        name if name in entries.columns else "string(NULL)"
        for name in GEOGRAPHY_COLUMNS
    ]
    return entries.selectExpr(
        "dealer_code",
        "dealer_name" if kpi in _DEALER_NAME_KPIS else "string(NULL) AS dealer_name",
        f"array({', '.join(geography_exprs)}) AS place",
        f"struct({', '.join(BLOCK_SCHEMAS[kpi])}) AS {kpi}",
    )


def non_null_block_names(kpis: Iterable[str] = BLOCK_SCHEMAS) -> Column:
    """Return an array of the names of a profile's non-null blocks, in the order of ``kpis``."""
    names_sql = ", ".join(f"IF(kpis.{kpi} IS NULL, NULL, '{kpi}')" for kpi in kpis)
    return F.expr(f"array_compact(array({names_sql}))")


def get_profiled_dealers(inputs: Inputs, run: Run) -> DataFrame:
    """Return the ``dealer_code`` and ``run_date`` of a run's profiles without building them.

    Every dealer with sales in the run's regions appears in the category comparison, and every
    dealer registered there appears in the sales targets. No KPI includes any other dealer.
    """
    dealer_code_dfs = [
        table.filter(run.in_regions()).select("dealer_code")
        for table in (inputs["sellout_lines"], inputs["dealer_master"])
    ]
    dealers = union_all(dealer_code_dfs).filter("dealer_code != ''").distinct()
    return dealers.withColumn("run_date", F.lit(run.run_date))


def upsert_profiles(store: Store, profiles: DataFrame, stage: bool = True) -> None:
    """Upsert whole profiles, skipping any that are older than the stored one. The caller commits.

    Dealers absent from this run keep their profiles. Only dealer codes and run dates are compared,
    and the write reuses the bucketing from `build_profiles`. A merge reads the profiles several
    times, so they are materialized first. Disable ``stage`` if they are already read from files.
    """
    if PROFILES_TABLE in store:
        profiles = store.stage(profiles) if stage else profiles
        incoming_dates = profiles.select("dealer_code", "run_date")
        stored = store.fetch(
            PROFILES_TABLE, Keys(incoming_dates.select("dealer_code")), exact=False
        )
        stored = stored.selectExpr("dealer_code AS code", "run_date AS stored_date")
        is_outdated = F.expr("dealer_code = code AND run_date < stored_date")
        outdated_keys = store.stage(
            incoming_dates.join(stored, is_outdated, "left_semi")
        )
        if not outdated_keys.isEmpty():
            profiles = store.stage(anti_join_keys(profiles, outdated_keys))
    store.upsert(
        PROFILES_TABLE, profiles, ["dealer_code"], rebalance=False, stage=False
    )


def upsert_run_profiles(store: Store, inputs: Inputs, run: Run) -> None:
    """Compute a run's profiles from the stored rollups and upsert them. The caller commits."""
    upsert_profiles(
        store, build_profiles(compute_entries(inputs, run, store=store), run)
    )


def publish_profiles(store: Store, inputs: Inputs, run: Run) -> DataFrame:
    """Compute and publish a run's profiles, and return all profiles in the store."""
    upsert_run_profiles(store, inputs, run)
    store.commit()
    return store.read(PROFILES_TABLE)


def dealer_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Combine all eleven KPIs into one profile per dealer, and upsert into the dealer store."""
    return publish_profiles(Store(spark, output_dir), Inputs(spark, input_dir), run)
