"""Intermediate aggregates shared by the KPIs, computed once per run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.config import Run
from channelkpi.functions.columns import any_of
from channelkpi.kpis import baskets, turnover
from channelkpi.kpis.customers import TREND_MONTHS, YOY_MONTHS
from channelkpi.kpis.year_over_year import LAST_YEAR
from channelkpi.operators.joins import union_all
from channelkpi.session import write_parquet
from channelkpi.sources.inputs import Inputs, summed_by_month
from channelkpi.sources.schemas import GEOGRAPHY_COLUMNS


class Rollups:
    """Invoice line aggregates that the KPIs need, computed from scratch for a single run.

    This takes three scans: one for additive measures, one for distinct counts and one for baskets.
    Each result is built lazily on first access. If ``run`` is given, months that none of its KPIs
    report by category are aggregated without the category breakdown.
    """

    def __init__(self, inputs: Inputs, run: Run | None = None) -> None:
        self.inputs = inputs
        self._detail_from = run.month(LAST_YEAR) if run else date.min

    def register(self) -> DataFrame:
        """Return `Inputs.dealers`, materialized as Parquet."""
        return self.inputs.once(
            "stored register", lambda: write_parquet(self.inputs.dealers)
        )

    def monthly_sales(self) -> DataFrame:
        """Return all invoice lines aggregated with `summed_by_month`."""

        def build() -> DataFrame:
            category_expr = f"IF(invoice_date >= DATE'{self._detail_from}', aftersales_category, NULL)"
            sales = self.inputs.sales.withColumn(
                "aftersales_category", F.expr(category_expr)
            )
            return write_parquet(summed_by_month(sales))

        return self.inputs.once(f"monthly sales {self._detail_from}", build)

    def geographies(self) -> DataFrame:
        """Return the distinct dealer and geography combinations in the invoice lines."""

        def build() -> DataFrame:
            return write_parquet(
                self.monthly_sales()
                .select("dealer_code", *GEOGRAPHY_COLUMNS)
                .distinct()
            )

        return self.inputs.once("monthly geographies", build)

    def reporting_month(self, run: Run) -> date:
        """Return the month before the latest invoice month."""
        return turnover.reporting_month(self.monthly_sales(), run)

    def monthly_customers(self, run: Run) -> DataFrame:
        """Return ``customers`` counts that sum to the distinct total per dealer and compared month."""
        counts = self._distinct_counts(run, run.month(1)).filter("kind = 'customer'")
        return counts.selectExpr("dealer_code", "sales_month", "codes AS customers")

    def monthly_invoices(self, run: Run, reporting_month: date) -> DataFrame:
        """Return additive ``invoices`` counts per country, dealer and measurement month."""
        counts = self._distinct_counts(run, reporting_month).filter("kind = 'invoice'")
        return counts.selectExpr(
            "country", "dealer_code", "sales_month", "codes AS invoices"
        )

    def basket_pairs(self, run: Run) -> DataFrame:
        """Return `baskets.count_pairs` for the run's regions and its last twelve months."""
        period = run.last_months(baskets.LOOKBACK_MONTHS)
        return baskets.count_pairs(
            self.inputs.sales, self.inputs.categories, run, period
        )

    def measured_turnover(self, run: Run) -> DataFrame:
        """Compute the same result as `turnover.compute_turnover_metrics` from the rollups."""
        sales = self.monthly_sales()
        month = self.reporting_month(run)
        invoices = self.monthly_invoices(run, month).selectExpr(
            "*", "sales_month AS invoice_date"
        )
        activity = turnover.aggregate_monthly_activity(
            union_all([sales, invoices]), month, F.sum("invoices")
        )
        return turnover.compare_with_baselines(activity, sales, month, run)

    def catch_up(self) -> None:
        """Eagerly build the rollups that survive a restart. No-op for single-run rollups."""

    def keep(self) -> None:
        """Persist reusable state for the next run. No-op for single-run rollups."""

    def _distinct_counts(self, run: Run, reporting_month: date) -> DataFrame:
        """Count distinct ``codes`` per month: customers by dealer, invoices by country and dealer.

        The customer KPIs pass the last full month rather than wait for the turnover KPI's
        ``reporting_month``. The two match unless the feed is stale or ahead of the run date, in
        which case this scan runs twice.
        """

        def build() -> DataFrame:
            customer_filter = any_of(map(run.in_month, TREND_MONTHS | YOY_MONTHS))
            invoice_filter = turnover.get_measurement_period(reporting_month).holds()
            kinds = F.array(
                F.when(customer_filter, "customer"), F.when(invoice_filter, "invoice")
            )
            return write_parquet(
                self.inputs.sales.filter(customer_filter | invoice_filter)
                .withColumn("kind", F.explode(kinds))
                .filter("kind IS NOT NULL")
                .selectExpr(
                    "kind",
                    "IF(kind = 'invoice', country, NULL) AS country",
                    "dealer_code",
                    "sales_month",
                    "IF(kind = 'invoice', invoice_number, customer_code) AS code",
                )
                .groupBy("kind", "country", "dealer_code", "sales_month")
                .agg(F.count_distinct("code").alias("codes"))
            )

        return self.inputs.once(
            f"distinct counts {run.month(0)} {reporting_month}", build
        )
