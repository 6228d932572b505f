"""Generate briefs by calling a text model from the executors."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.briefs import template_writer
from channelkpi.briefs.context import request_stale_briefs
from channelkpi.briefs.insights import REPLIES_TABLE, ingest_replies
from channelkpi.briefs.replies import validate_and_materialize
from channelkpi.config import DEFAULT_RUN, Run
from channelkpi.operators.joins import global_aggregate, union_all
from channelkpi.operators.ranking import with_rank
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.store import Store

# Takes a prompt and returns the reply text and stop reason (end_turn or max_tokens).
TextModel = Callable[[str], tuple[str, str]]

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(template_writer)


def call_model(
    requests: DataFrame,
    model: TextModel,
    num_partitions: int | None = None,
    threads_per_task: int = 4,
    waits: tuple[float, ...] = (1, 5),
) -> DataFrame:
    """Call ``model`` for every ``prompt`` and return the raw replies, without reply IDs.

    Concurrency is capped at ``num_partitions * threads_per_task`` calls to respect rate limits.
    A failed call is retried after each delay in ``waits`` (seconds). If all attempts fail, the
    reply has stop reason ``error`` and no text block, so it is rejected downstream and the
    dealer's brief stays stale.
    """

    def call_with_retries(prompt: str) -> tuple[str, str]:
        for delay in (0, *waits):
            time.sleep(delay)
            try:
                return model(prompt)
            except Exception as error:
                last_error = repr(error)
        return last_error, "error"

    @F.pandas_udf("text string, stop_reason string")
    def model_udf(prompts: pd.Series) -> pd.DataFrame:
        with ThreadPoolExecutor(threads_per_task) as pool:
            return pd.DataFrame(
                pool.map(call_with_retries, prompts), columns=["text", "stop_reason"]
            )

    block_sql = "struct(IF(stop_reason <=> 'error', 'error', 'text') AS block_type, text AS block_text)"
    return (
        requests.repartition(
            num_partitions or requests.sparkSession.sparkContext.defaultParallelism,
            "dealer_code",
        )
        .select(
            "dealer_code",
            "run_date",
            model_udf.asNondeterministic()("prompt").alias("answer"),
        )
        .select("dealer_code", "run_date", "answer.*")
        .selectExpr(
            "dealer_code",
            "run_date",
            "convert_timezone('UTC', localtimestamp()) AS replied_at",
            "stop_reason",
            f"array({block_sql}) AS content_blocks",
        )
    )


def generate_briefs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    model: TextModel = template_writer.write_from_template,
    include_baskets: bool = False,
    on_demand: bool = False,
) -> DataFrame:
    """Regenerate stale briefs with ``model``, write them to the insight store and return replies.

    The default model is a template writer, not a language model. The raw replies match the reply
    log schema and get consecutive IDs after the highest existing one. They are committed together
    with the briefs, so a rerun only requests briefs that failed or have since been invalidated.
    ``on_demand`` limits generation to briefs that the last `brief_lookup` could not serve.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    requests = request_stale_briefs(store, inputs, run, include_baskets, on_demand)
    raw_replies = store.stage(call_model(requests, model))

    reply_logs = [
        inputs["model_replies"],
        *([store.read(REPLIES_TABLE)] if REPLIES_TABLE in store else []),
    ]
    max_reply_id = global_aggregate(union_all(reply_logs), "coalesce(max(reply_id), 0)")
    replies_with_ids = with_rank(raw_replies, [], ["dealer_code"], "place").select(
        (max_reply_id + F.col("place")).alias("reply_id"), *raw_replies.columns
    )
    replies = store.append(REPLIES_TABLE, replies_with_ids)
    ingest_replies(store, validate_and_materialize(replies))
    store.commit()
    return replies
