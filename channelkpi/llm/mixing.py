"""Mixing sources to target weights on a low-discrepancy schedule. No Python runs on the executors.

Each source's documents are reshuffled every epoch and concatenated into one stream of words, which
is split into fixed-size blocks. Van der Corput points, mapped through the sources' cumulative
weights, assign each schedule slot to a source, and a source's n-th slot gets its n-th block. Every
contiguous range of the schedule therefore matches the target proportions to within a few blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.prefix_sums import with_prefix_sums
from channelkpi.llm.rows import (
    explode_range,
    key_documents,
    numbered,
    row_key,
    join_documents,
    word_count,
)
from channelkpi.operators.joins import prepare_skew_join_lookup, join_null_safe
from channelkpi.session import write_parquet

# Bin size, in blocks, that turns the range join between points and sources into an equi-join.
_BLOCKS_PER_CELL = 64


@dataclass(frozen=True)
class MixPlan:
    """The result of `mix_sources`.

    ``schedule`` has one row per document segment within a block: the block's gapless ``slot``, the
    segment's ``offset`` in the block, ``source``, ``epoch``, ``doc_id``, and the segment's
    ``start`` and ``length`` in the document. ``documents`` has one row per input row: ``doc_id``,
    ``source``, ``size``, ``source_size``, its source's ``target``, the number of words ``taken``
    (including repeats), and the ``slots`` that contain them. Sizes and offsets are in words, and
    both DataFrames include ``row_key``.
    """

    schedule: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) by ``weights`` (``source``, ``weight``).

    The total target is ``budget`` times the corpus word count. Each source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Targets
    are met to the nearest word, so one document per source may be truncated.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    duplicate weight rows are summed. Null, empty and blank texts have no words and are never
    sampled. A long text spans as many blocks as it needs. Every row is a separate document,
    including duplicates and rows with null ids. The shuffle order depends only on content and
    ``seed``, so it is deterministic and only identical rows tie. Other columns are not read. Empty
    input produces an empty mix.
    """
    rows = numbered(
        docs.select("doc_id", "source", row_key("source"), word_count().alias("size"))
    )
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = join_null_safe(source_sizes, weights, ["source"], "left")
    weighted_sources = write_parquet(
        weighted_sources.withColumn("weight", F.expr("greatest(weight, 0)"))
    )
    sources = _with_stream_offsets(
        _with_targets(weighted_sources, budget, max_epochs), block_words
    )

    rows = join_null_safe(rows, sources, ["source"])
    schedule = write_parquet(
        _build_shuffled_blocks(rows, block_words, seed)
        .join(_assign_slots(sources), "block")
        .drop("block")
    )
    usage_by_row = schedule.groupBy("row_no").agg(
        F.sum("length").alias("taken"),
        F.sort_array(F.collect_set("slot")).alias("slots"),
    )
    documents = rows.join(usage_by_row, "row_no", "left").selectExpr(
        *("doc_id", "source", "size", "source_size", "target"),
        *("nvl(taken, 0) AS taken", "nvl(slots, array()) AS slots", "row_key"),
    )
    return MixPlan(schedule.drop("row_no"), documents)


def get_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once per epoch in which it is sampled.

    Rows are in schedule order, which is preserved when writing to files. Texts are not split: each
    document is positioned at its first segment, and a source's partially sampled document is
    returned in full.
    """
    samples = prepare_skew_join_lookup(
        plan.schedule.filter("start = 0").select("row_key", "slot", "offset")
    )
    documents = key_documents(docs, row_key("source"))
    has_duplicates = (
        not plan.documents.groupBy("row_key").count().filter("count > 1").isEmpty()
    )
    sampled_docs = (
        join_documents(samples, documents)
        if has_duplicates
        else documents.join(samples, "row_key")
    )

    # Slots are equally sized, so they can be range-partitioned without a sampling pass over texts.
    n_slots = samples.selectExpr("nvl(max(slot), 0) + 1").first()[0]
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sampled_docs.repartitionById(
            n_partitions, F.expr(f"int(slot * {n_partitions} div {n_slots})")
        )
        .sortWithinPartitions("slot", "offset")
        .select("document.*")
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = write_parquet(docs.select("source").distinct())
    ranked = with_prefix_sums(sources, [F.asc_nulls_last("source")], place=F.lit(1))
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[F.col("place") % len(cycle)].alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling, until no further source reaches its cap."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        n_capped, total_words, capped_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.zeroifnull(F.sum("source_size")),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(allocation, cap))
        allocation = (
            weight * float(budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _with_stream_offsets(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's starting word and block offsets within the concatenated streams."""
    sources = sources.selectExpr(
        "*",
        "CAST(round(target) AS bigint) AS quota",
        f"(quota + {block_words - 1:d}) div {block_words:d} AS blocks",
        "IF(quota = 0, 0, (quota - 1) div source_size + 1) AS epochs",
    )
    return prepare_skew_join_lookup(
        with_prefix_sums(
            sources,
            ["source"],
            first_block=F.col("blocks"),
            first_word=F.expr("epochs * source_size"),
        )
    )


def _build_shuffled_blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's shuffled stream, up to its quota, into segments per ``block``."""
    epoch_rows = rows.filter("size > 0 AND epochs > 0").selectExpr(
        "* EXCEPT (source_size, weight, target, blocks, epochs)",
        "explode(sequence(0, CAST(epochs AS int) - 1)) AS epoch",
    )
    sort_keys = [
        "first_word",
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "row_key"),
        "row_no",
    ]
    block_size = f"{block_words:d}"
    return (
        with_prefix_sums(epoch_rows, sort_keys, position=F.col("size"))
        .selectExpr(
            "*", "position - first_word AS head", "least(head + size, quota) AS tail"
        )
        .filter("head < tail")
        .selectExpr(
            "*",
            f"explode(sequence(head div {block_size}, (tail - 1) div {block_size})) AS n",
        )
        .selectExpr(
            "first_block + n AS block",
            f"greatest(head - n * {block_size}, 0) AS offset",
            "source",
            "epoch",
            "doc_id",
            f"greatest(n * {block_size} - head, 0) AS start",
            f"least(tail, (n + 1) * {block_size}) - greatest(head, n * {block_size}) AS length",
            "row_key",
            "row_no",
        )
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``block`` a ``slot`` in the schedule.

    The first 2^k van der Corput points, scaled by 2^k, are the bit-reversed integers below 2^k.
    Each source covers one of those integers per block, so it gets exactly one slot per block,
    evenly spread. Points beyond the last source are skipped.
    """
    n_blocks = sources.select(F.zeroifnull(F.sum("blocks"))).first()[0]
    n_bits = max(n_blocks - 1, 1).bit_length()
    reversed_bits = (
        f"CAST(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10) AS bigint)"
    )
    points = (
        sources.sparkSession.range(1 << n_bits)
        .selectExpr(
            "id", f"{reversed_bits} AS point", f"point div {_BLOCKS_PER_CELL} AS cell"
        )
        .filter(f"point < {n_blocks}")
    )
    first_cell = f"first_block div {_BLOCKS_PER_CELL}"
    last_cell = f"last_block div {_BLOCKS_PER_CELL}"
    block_ranges = sources.filter("blocks > 0").selectExpr(
        "first_block", "first_block + blocks - 1 AS last_block"
    )
    source_cells = explode_range(block_ranges, "cell", first_cell, last_cell)
    source_slots = write_parquet(
        with_prefix_sums(points, ["id"], slot=F.lit(1))
        .join(prepare_skew_join_lookup(source_cells), "cell")
        .filter("point BETWEEN first_block AND last_block")
        .select("first_block", "slot")
    )
    return with_prefix_sums(
        source_slots, ["first_block", "slot"], block=F.lit(1)
    ).select("block", "slot")
