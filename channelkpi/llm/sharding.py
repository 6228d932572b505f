"""Sharding by vector bin packing, based on Panigrahy et al., "Heuristics for vector bin packing".

A group's demand is its share of total bytes, tokens and rows. Among the shards with room for its
bytes, it is assigned to the one whose residual capacity has the highest dot product with its demand.

Groups are assigned in waves, from largest to smallest. Each wave is hash-partitioned into lanes of
bounded size that run in parallel, each using its own slice of every shard's residual capacity. Only
the shard loads are collected to the driver between waves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.batches import map_texts, lengths_to_offsets
from channelkpi.llm.prefix_sums import with_prefix_sums
from channelkpi.llm.rows import (
    key_documents,
    numbered,
    row_key,
    text_or_empty,
    join_documents,
)
from channelkpi.llm.tokens import ENCODER_CHUNK_BYTES, Encoder
from channelkpi.operators.joins import union_all
from channelkpi.session import write_parquet

_LOAD_DIMENSIONS = ("size", "n_tokens", "n_rows")

# The first wave takes groups with over 2^-12 of any dimension, so it has at most 3 * 2^12 of them.
# Each later wave spans a factor of 2^7, so that no group in it is large relative to a full lane.
_FIRST_WAVE_BITS = 12
_WAVE_BITS = 7

# Each lane makes this many largest-to-smallest passes, so that a shard that is underfilled in one
# dimension still has groups of every demand profile available near the end. Groups that take a large
# share of a shard are assigned first, and the smallest last, to even out the remaining imbalance.
_BALANCING_PASSES = 8
_LARGE_ITEM_SHARE = 1 / 32
_BALANCING_SHARE = 1 / 4


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    encoder: Encoder,
    row_overhead_bytes: int = 16,
    lane_groups: int = 500,
) -> DataFrame:
    """Distribute ``docs`` (``doc_id``, ``text``) over ``n_shards``, co-locating identical texts.

    Returns each row's ``doc_id``, ``size`` (UTF-8 bytes plus ``row_overhead_bytes``), ``n_tokens``,
    ``text_crc32``, ``shard``, ``slot`` (consecutive from 0, ordered by id) and ``row_key``. A lane
    holds about ``lane_groups`` groups per shard. Shard sizes are nearly equal unless a single group
    exceeds a shard's share; such a group is still not split, but no single task handles all its rows.

    Null text is treated as empty. Texts are measured without truncation. Duplicate rows each get a
    slot, and null ids sort last. Ties are broken by lowest digest and shard, so the result is
    deterministic. Empty input gives empty output.
    """

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [np.diff(encoder.encode(texts)[1])]

    doc_stats = docs.select(
        "doc_id",
        "text",
        row_key(),
        F.unhex(F.md5(text_or_empty())).alias("digest"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        (F.octet_length(text_or_empty()).cast("bigint") + row_overhead_bytes).alias(
            "size"
        ),
    )
    rows = numbered(
        map_texts(doc_stats, count_tokens, "n_tokens bigint", ENCODER_CHUNK_BYTES)
    )
    groups = write_parquet(_sum_by(rows.withColumn("n_rows", F.lit(1)), "digest"))
    group_shards, loads = _assign_groups_to_shards(
        groups, n_shards, lane_groups * n_shards
    )

    assigned_rows = write_parquet(
        rows.join(group_shards.select("digest", "shard"), "digest").drop("digest")
    )
    sort_keys = ["shard", F.asc_nulls_last("doc_id"), "row_key", "row_no"]
    shard_offsets_sql = ", ".join(
        f"{offset}L" for offset in lengths_to_offsets(loads[:, -1])
    )
    return with_prefix_sums(assigned_rows, sort_keys, position=F.lit(1)).selectExpr(
        "doc_id",
        "size",
        "n_tokens",
        "text_crc32",
        "shard",
        f"position - array({shard_offsets_sql})[shard] AS slot",
        "row_key",
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``slot`` and the ``document`` struct to a new directory per shard, sorted by slot."""
    rows = join_documents(assignment, key_documents(docs, row_key())).select(
        "shard", "slot", "document"
    )
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.parquet(output_dir, partitionBy="shard")


def fill_shards(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row of ``demands`` to a shard (a row of ``capacity``). Column 0 holds bytes."""
    residual = capacity.copy()
    weights = demands.sum(axis=1)
    by_weight = np.argsort(-weights, kind="stable")
    pass_index = np.arange(len(demands)) % _BALANCING_PASSES
    pass_index[weights[by_weight] >= _LARGE_ITEM_SHARE * capacity.mean()] = 0
    pass_index[math.ceil((1 - _BALANCING_SHARE) * len(demands)) :] = _BALANCING_PASSES
    shard_ids = np.empty(len(demands), np.int32)
    for group in by_weight[np.argsort(pass_index, kind="stable")]:
        demand = demands[group]
        byte_capacity = residual[:, 0]
        fits = byte_capacity >= min(demand[0], byte_capacity.max())
        shard_ids[group] = np.where(fits, residual @ demand, -np.inf).argmax()
        residual[shard_ids[group]] -= demand
    return shard_ids


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in _LOAD_DIMENSIONS]
    return df.groupBy(*keys).agg(F.count("*").alias("count"), *sums)


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, lane_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the groups with their ``shard``, and each shard's load in every dimension."""
    _, *sums = _sum_by(groups).first()
    totals = np.maximum(sums, 1)
    max_share = F.greatest(
        *[
            F.col(name) / int(n)
            for name, n in zip(_LOAD_DIMENSIONS, totals, strict=True)
        ]
    )
    wave = F.greatest(
        F.floor((-F.log2(max_share) - _FIRST_WAVE_BITS) / _WAVE_BITS) + 1, F.lit(0)
    )
    groups = groups.select("digest", *_LOAD_DIMENSIONS, wave.alias("wave"))

    loads = np.zeros((n_shards, len(_LOAD_DIMENSIONS)), np.int64)
    assignments = [groups.limit(0).withColumn("shard", F.lit(0))]
    for wave_id, n_groups, *_ in sorted(_sum_by(groups, "wave").collect()):
        wave_groups = groups.filter(f"wave = {wave_id}")
        n_lanes = math.ceil(n_groups / lane_size)
        assignments.append(
            write_parquet(_assign_wave_to_shards(wave_groups, n_lanes, totals, loads))
        )
        for shard, _, *load in _sum_by(assignments[-1], "shard").collect():
            loads[shard] += load
    return union_all(assignments), loads


def _assign_wave_to_shards(
    groups: DataFrame, n_lanes: int, totals: np.ndarray, loads: np.ndarray
) -> DataFrame:
    residual = np.maximum(totals / len(loads) - loads, 1e-9)
    capacity_shares = residual / residual.sum(axis=0)

    def assign_lane(lane: pa.Table) -> pa.Table:
        lane = lane.select(["digest", *_LOAD_DIMENSIONS]).sort_by("digest")
        demands = (
            np.column_stack([lane[name].to_numpy() for name in _LOAD_DIMENSIONS])
            / totals
        )
        shard_ids = fill_shards(demands, capacity_shares * demands.sum(axis=0))
        return lane.append_column("shard", pa.array(shard_ids))

    schema = "digest binary, size bigint, n_tokens bigint, n_rows bigint, shard int"
    lane_id = F.pmod(F.xxhash64("digest"), F.lit(n_lanes))
    return (
        groups.withColumn("lane", lane_id)
        .groupBy("lane")
        .applyInArrow(assign_lane, schema)
    )
