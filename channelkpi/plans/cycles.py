"""Processing cycles: the time windows in which a service ingests saves and answers requests."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.functions.columns import timestamp
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.store import Store

# Arrival timestamp column of each service log table.
_ARRIVAL_TIME_COLUMNS = {
    "visit_saves": "received_at",
    "capture_saves": "received_at",
    "model_replies": "replied_at",
    "api_requests": "requested_at",
}


@dataclass(frozen=True)
class Cycle:
    """A time window from ``start`` (inclusive) to ``end`` (exclusive). None means unbounded."""

    number: int
    start: datetime | None = None
    end: datetime | None = None

    def holds(self, column: str) -> Column:
        """Return a range predicate on a timestamp column, using literals for predicate pushdown."""
        start_filter = (
            F.col(column) >= timestamp(self.start) if self.start else F.lit(True)
        )
        return (
            start_filter & (F.col(column) < timestamp(self.end))
            if self.end
            else start_filter
        )

    def logs(self, inputs: Inputs) -> Inputs:
        """Return ``inputs`` with saves, replies and requests filtered to this cycle's window."""
        return inputs.restricted(
            **{
                table: self.holds(column)
                for table, column in _ARRIVAL_TIME_COLUMNS.items()
            }
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Prepend a ``cycle_no`` column with this cycle's number."""
        return df.select(F.lit(self.number).alias("cycle_no"), "*")

    def is_done(self, store: Store, step: str) -> bool:
        """Return whether ``step`` has been committed for this cycle."""
        committed_period = store.notes.get(step, {}).get(str(self.number))
        if committed_period not in (None, self._period):
            raise ValueError(
                f"Cycle {self.number} was run for {committed_period}, not for {self._period}"
            )
        return committed_period is not None

    def commit(self, store: Store, step: str) -> None:
        """Commit a step's writes together with its completion marker."""
        store.commit(
            **{step: {**store.notes.get(step, {}), str(self.number): self._period}}
        )

    @property
    def _period(self) -> str:
        return f"{self.start or 'the beginning'} to {self.end or 'the end'}"


def split_into_cycles(
    cut_offs: Iterable[datetime], first_number: int = 1
) -> list[Cycle]:
    """Return consecutive cycles covering the time before, between and after ``cut_offs``."""
    bounds = pairwise([None, *sorted(cut_offs), None])
    return [
        Cycle(number, *period) for number, period in enumerate(bounds, first_number)
    ]
