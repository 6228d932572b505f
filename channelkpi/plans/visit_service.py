"""Visit service: each cycle loads its saves, then answers its requests from the store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.plans.cycles import Cycle, split_into_cycles
from channelkpi.session import run_concurrently
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.store import Store
from channelkpi.visits.lookups import answer_requests, read_requested_records
from channelkpi.visits.saves import FORMS
from channelkpi.visits.upserts import load_saves

ANSWERS_TABLE = "visit_answers"

_LOADED_CYCLES_KEY = "loaded_visit_cycles"
_ANSWERED_CYCLES_KEY = "answered_visit_cycles"


def load_cycle(store: Store, inputs: Inputs, cycle: Cycle) -> None:
    """Upsert the cycle's saves into the stored visits and captures, quarantining rejected saves."""
    if not cycle.is_done(store, _LOADED_CYCLES_KEY):
        logs = cycle.logs(inputs)
        run_concurrently(
            store.spark, *[partial(load_saves, store, logs, form) for form in FORMS]
        )
        cycle.commit(store, _LOADED_CYCLES_KEY)


def answer_cycle(store: Store, requests: DataFrame, cycle: Cycle) -> None:
    """Append the answers to the cycle's draft and search requests to ``visit_answers``.

    Reads only the requested dealers' stored records and does not modify them. Each cycle is
    answered once, so later saves never change a response already sent to the field app.
    """
    if not cycle.is_done(store, _ANSWERED_CYCLES_KEY):
        cycle_requests = requests.filter(cycle.holds("requested_at"))
        answers = answer_requests(
            cycle_requests, read_requested_records(store, cycle_requests)
        )
        store.append(ANSWERS_TABLE, cycle.numbered(answers))
        cycle.commit(store, _ANSWERED_CYCLES_KEY)


def visit_service_cycles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    cut_offs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Load each cycle's saves, then answer its draft and search requests from the stored tables.

    ``cut_offs`` are the cycle boundaries, by default the start of the run's year and noon on the
    run date. Completed cycles are skipped. Returns the answers from all cycles.
    """
    run_date = run.run_date
    cut_offs = cut_offs or (
        datetime(run_date.year, 1, 1),
        datetime.combine(run_date, time(12)),
    )
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    for cycle in split_into_cycles(cut_offs):
        load_cycle(store, inputs, cycle)
        answer_cycle(store, inputs["api_requests"], cycle)
    return store.read(ANSWERS_TABLE).selectExpr("request_id", "* EXCEPT (request_id)")
