"""Near-duplicate detection with HyperMinHash.

1. Sketch every text, and collapse texts with identical shingle sets into one node.
2. Bucket nodes that match on a band of registers (LSH banding).
3. Within each bucket, use the collision-corrected similarity estimate to form candidate groups
   (``family``) of bounded size. To avoid losing matches, members of skewed buckets are regrouped
   by an exact prefix filter into small buckets and dense clusters (``crowd``). Each dense cluster
   is a candidate group of its own.
4. Verify the links within each group on the full shingle sets, and return the connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.batches import flatten_to_bytes, map_texts, with_valid_text
from channelkpi.llm.hyperminhash import (
    REGISTER_DTYPE,
    HyperMinHash,
    may_reach_threshold,
)
from channelkpi.llm.key_filter import might_contain_key
from channelkpi.llm.prefix_filter import find_prefix_filter_edges
from channelkpi.llm.rows import (
    filter_kept_documents,
    key_documents,
    numbered,
    row_key,
    priority_sort_key,
    stored,
    join_documents,
)
from channelkpi.llm.set_links import (
    BlockSize,
    SimilarityConfig,
    find_verified_components,
    find_tile_representatives,
    compute_components,
)
from channelkpi.llm.shingles import build_shingle_sets


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sketch: HyperMinHash = HyperMinHash(),
    max_bucket_size: int = 64,
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of similar texts.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    minimum id), ``kept`` (true for exactly one row per group, which has that id) and ``row_key``.
    There are no false positives; see `HyperMinHash` for the false negative rate. Buckets larger
    than ``max_bucket_size`` are treated as skewed.

    Null, empty and blank texts have no shingles and form singleton groups. Texts are compared in
    full, regardless of length. Duplicate rows each get a result, and at most one of them is kept.
    Rows that share an id are evaluated independently. Null ids sort last. Empty input produces an
    empty result.
    """
    rows = numbered(
        _compute_sketches(docs.select("doc_id", row_key(), "text"), similarity, sketch)
    )
    distinct_sets = stored(
        rows.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min(priority_sort_key()).alias("senior"))
        .withColumn("node", F.col("senior.row_no"))
    )
    candidates = _find_candidate_groups(
        docs, distinct_sets, similarity, sketch, max_bucket_size, block_size.sets
    )
    components = find_verified_components(candidates, similarity, sketch, block_size)
    return rows.join(
        _select_canonical_docs(distinct_sets, components), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(keeper IS NULL, doc_id, keeper.doc_id) AS component_id",
        "coalesce(keeper.row_no = row_no, true) AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, similarity), row_key()
    )


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, sketch: HyperMinHash
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list[list]:
        shingle_sets = build_shingle_sets(texts, similarity.width)
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            [registers.tobytes() for registers in sketch.registers(shingle_sets)],
        ]

    return map_texts(
        docs, sketch_batch, "n_shingles bigint, digest binary, registers binary"
    )


def _find_candidate_groups(
    docs: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    sketch: HyperMinHash,
    max_bucket_size: int,
    max_component_size: int,
) -> DataFrame:
    """Return the candidate nodes with their text, one row per node and group (``family``)."""
    bands = distinct_sets.select(
        "node", F.explode(sketch.band_keys("registers")).alias("bucket")
    )
    shared_buckets = stored(bands.groupBy("bucket").count().filter("count > 1"))
    collisions = stored(bands.join(shared_buckets, "bucket"))
    is_skewed = F.col("count") > max_bucket_size
    # The more skewed buckets a node falls into, the closer it is to the centre of its cluster.
    skewed_nodes = stored(
        collisions.filter(is_skewed)
        .groupBy("node")
        .agg(F.count("*").alias("centrality"))
    )
    initial_clusters = skewed_nodes.selectExpr("node", "0 AS crowd")
    candidate_links = _find_candidate_links(
        collisions.filter(~is_skewed),
        initial_clusters,
        distinct_sets,
        similarity,
        sketch,
    )

    candidate_nodes = stored(
        candidate_links.selectExpr("explode(array(a, b)) AS node", "0 AS centrality")
        .unionByName(skewed_nodes)
        .groupBy("node")
        .agg(F.max("centrality").alias("centrality"))
        .join(distinct_sets.select("node", "n_shingles", "senior.row_key"), "node")
    )
    documents = key_documents(docs.select("doc_id", "text"), row_key()).filter(
        might_contain_key(candidate_nodes)
    )
    texts = stored(
        join_documents(candidate_nodes, documents).select(
            "node", "n_shingles", "centrality", "document.text"
        )
    ).transform(with_valid_text)

    clusters, prefix_buckets = _partition_skewed_texts(
        texts.filter("centrality > 0"), similarity, max_bucket_size
    )
    candidate_links = candidate_links.unionByName(
        _find_candidate_links(
            prefix_buckets, clusters, distinct_sets, similarity, sketch
        )
    )
    # Clusters get negative group ids to avoid collisions, as a member may also lead another group.
    groups = _group_candidate_links(candidate_links, max_component_size).union(
        clusters.selectExpr("node", "-1 - crowd")
    )
    return texts.join(stored(groups), "node")


def _partition_skewed_texts(
    texts: DataFrame, similarity: SimilarityConfig, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return clusters (``node, crowd``) and buckets (``node, bucket``); linked texts share either.

    Only high-frequency shingles form clusters, so a few outlier texts cannot merge two clusters.
    """
    edges = find_prefix_filter_edges(texts, similarity)
    is_frequent = F.col("holders") > max_bucket_size
    clusters = stored(
        compute_components(edges.filter(is_frequent)).toDF("node", "crowd")
    )
    return clusters, edges.filter(~is_frequent).selectExpr(
        "a AS node", "shingle AS bucket"
    )


def _group_candidate_links(
    candidate_links: DataFrame, max_component_size: int
) -> DataFrame:
    """Make each connected component one group (``family``), so that each text is shuffled once.

    Components can be arbitrarily large. Those with more than ``max_component_size`` nodes are split
    into one group per representative ``b`` and its linked nodes, bounded by its bucket sizes.
    """
    components = stored(compute_components(candidate_links).toDF("b", "chain"))
    small_components = stored(
        components.groupBy("chain").count().filter(F.col("count") <= max_component_size)
    )
    return (
        candidate_links.join(
            components.join(small_components, "chain", "left_semi"), "b", "left"
        )
        .selectExpr("explode(array(a, b)) AS node", "coalesce(chain, b) AS family")
        .distinct()
    )


def _find_candidate_links(
    collisions: DataFrame,
    clusters: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    sketch: HyperMinHash,
) -> DataFrame:
    """Link the members of each bucket whose estimated similarity may reach the threshold.

    Buckets entirely within one of ``clusters`` are skipped, since that cluster is searched anyway.
    """
    threshold = similarity.percent / 100

    def is_candidate(members: pa.StructArray) -> np.ndarray:
        registers = flatten_to_bytes(members.field("registers"))[0].view(REGISTER_DTYPE)
        sizes = members.field("n_shingles").to_numpy()
        estimate, observed = sketch.similarities(
            registers.reshape(len(sizes), -1), sizes
        )
        return may_reach_threshold(threshold, estimate, observed)

    # Near duplicates collide in many bands, so deduplicate buckets with identical members.
    members = (
        collisions.join(clusters, "node", "left")
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list("node")).alias("nodes"),
            F.expr(
                "count(crowd) = count(*) AND min(crowd) = max(crowd) AS in_one_crowd"
            ),
        )
        .filter("size(nodes) > 1 AND NOT in_one_crowd")
        .select("nodes")
        .distinct()
        .selectExpr("xxhash64(nodes) AS bucket", "explode(nodes) AS node")
        .join(distinct_sets.select("node", "n_shingles", "registers"), "node")
    )
    representatives = find_tile_representatives(members, ["bucket"], is_candidate)
    return stored(
        representatives.filter("node != leader").selectExpr("node AS a", "leader AS b")
    )


def _select_canonical_docs(
    distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each set's ``digest`` to the highest-priority row of its component, as ``keeper``."""
    labelled_sets = stored(
        distinct_sets.join(components, "node", "left").selectExpr(
            "digest", "senior", "coalesce(component, node) AS component"
        )
    )
    canonical_docs = stored(
        labelled_sets.groupBy("component").agg(F.min("senior").alias("keeper"))
    )
    return labelled_sets.join(canonical_docs, "component").select("digest", "keeper")
