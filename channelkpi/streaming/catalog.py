"""Registry of the streaming jobs and their input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql.streaming import StreamingQuery

from channelkpi.config import Run
from channelkpi.sources.inputs import Inputs
from channelkpi.streaming.customers import start_customer_counts
from channelkpi.streaming.insights import start_insight_updates
from channelkpi.streaming.runner import read_landing_stream
from channelkpi.streaming.sales import start_kpi_refresh, start_target_progress
from channelkpi.streaming.visits import start_open_drafts, start_record_upserts
from channelkpi.visits.saves import CAPTURE, VISIT


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job's start function, source tables and static keyword arguments."""

    function: Callable[..., StreamingQuery]
    tables: tuple[str, ...]
    fixed: Callable[[Inputs, Run], dict[str, Any]] = lambda inputs, run: {}

    def start(
        self,
        inputs: Inputs,
        store_dir: str,
        run: Run,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query. Each streamed table in ``inputs`` must be a landing folder."""
        streams = [
            read_landing_stream(
                inputs.spark, table, inputs.path(table), files_per_batch
            )
            for table in self.tables
        ]
        return self.function(
            *streams, store_dir=store_dir, every=every, **self.fixed(inputs, run)
        )


STREAMS = {
    "visits": StreamSpec(
        start_record_upserts, (VISIT.log,), lambda inputs, run: {"form": VISIT}
    ),
    "captures": StreamSpec(
        start_record_upserts, (CAPTURE.log,), lambda inputs, run: {"form": CAPTURE}
    ),
    "open_drafts": StreamSpec(start_open_drafts, (CAPTURE.log,)),
    "insights": StreamSpec(start_insight_updates, ("model_replies", CAPTURE.log)),
    "kpis": StreamSpec(
        start_kpi_refresh,
        ("sellout_lines",),
        lambda inputs, run: {"categories": inputs.categories, "run": run},
    ),
    "customer_counts": StreamSpec(start_customer_counts, ("sellout_lines",)),
    "target_progress": StreamSpec(
        start_target_progress,
        ("sellout_lines",),
        lambda inputs, run: {"dealer_months": inputs["dealer_months"]},
    ),
}
