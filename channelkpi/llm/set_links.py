"""Exact Jaccard similarity edges between shingle sets, for groups of any size.

Each set is a row of ``node``, ``n_shingles`` and ``text``. Pairs are only compared within a tile
of bounded size, which emits one edge per member rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.batches import release_memory
from channelkpi.llm.bitmap_filter import BitmapFilter
from channelkpi.llm.hyperminhash import HyperMinHash
from channelkpi.llm.rows import explode_range, stored
from channelkpi.llm.shingles import compute_overlap_matrix, build_shingle_sets
from channelkpi.operators.components import connected_components
from channelkpi.operators.ranking import top_per_group

# Initial number of candidates for an unmatched node, and the most it is compared with in one tile.
_MAX_CANDIDATES_PER_NODE = 12

# A block of sketches can hold this many times as many sets as a block of texts.
_SKETCHES_PER_TEXT = 16

# The graph is contracted across all tasks until it has at most this many edges (4 MB).
_EDGES_PER_TASK = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``width``-word shingles reaches ``percent``."""

    width: int = 5
    percent: int = 75

    def links(self, members: pa.StructArray) -> np.ndarray:
        """Return the adjacency matrix of members whose full texts meet the similarity threshold."""
        overlap = compute_overlap_matrix(
            build_shingle_sets(members.field("text"), self.width)
        )
        sizes = overlap.diagonal()
        return 100 * overlap >= self.percent * (sizes[:, None] + sizes - overlap)


@dataclass(frozen=True)
class BlockSize:
    """Limits on the average size of a group's blocks. They do not affect the result."""

    sets: int = 512
    shingles: int = 400_000

    def blocks_needed(self) -> Column:
        """Return an aggregate expression for the number of blocks to split a group of sets into."""
        return F.ceil(
            F.greatest(F.count("*") / self.sets, F.sum("n_shingles") / self.shingles)
        )


def find_tile_representatives(
    df: DataFrame,
    tile_keys: Sequence[str],
    adjacency_fn: Callable[[pa.StructArray], np.ndarray],
) -> DataFrame:
    """Label each ``node`` in each tile with the first member of its component, as ``leader``.

    A tile is a bounded group of rows with equal ``tile_keys``, which are bigint columns and are
    passed through. Its members are sorted by the remaining columns, and ``adjacency_fn`` maps them
    to a symmetric boolean matrix.
    """

    def label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tiles = batch["members"]
        representatives = [
            tile.values.field("node").to_numpy()[
                _find_adjacency_roots(adjacency_fn(tile.values))
            ]
            for tile in tiles
        ]
        keys = {
            name: batch[name].take(tiles.value_parent_indices()) for name in tile_keys
        }
        nodes = tiles.flatten().field("node")
        return pa.record_batch(
            {**keys, "node": nodes, "leader": np.concatenate(representatives)}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(label_batch, batches)
        release_memory()

    member_struct = F.struct(*df.drop(*tile_keys).columns)
    tiles = df.groupBy(*tile_keys).agg(
        F.sort_array(F.collect_list(member_struct)).alias("members")
    )
    return tiles.mapInArrow(
        label_partition,
        ", ".join(f"{name} bigint" for name in (*tile_keys, "node", "leader")),
    )


def compute_components(
    edges: DataFrame, max_local_edges: int = _EDGES_PER_TASK
) -> DataFrame:
    """Run `connected_components` on integer nodes, finishing ``max_local_edges`` edges in one task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if endpoints := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
            nodes, (src, dst) = np.unique_inverse(np.hstack(endpoints))
            yield pa.record_batch(
                {
                    "node": nodes,
                    "component": nodes[_find_component_roots(len(nodes), src, dst)],
                }
            )

    def finish_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return stored(
            remaining_edges.coalesce(1).mapInArrow(
                label_partition, "node bigint, component bigint"
            )
        )

    return connected_components(edges, finish_in_single_task, max_local_edges)


def find_verified_components(
    sets: DataFrame,
    similarity: SimilarityConfig,
    sketch: HyperMinHash,
    block_size: BlockSize,
) -> DataFrame:
    """Verify edges within each ``family`` and return each connected ``node``'s ``component``.

    A set may belong to several families. Large families are split into blocks. Each block is
    compared internally and with the family's hub (the member with the highest ``centrality``),
    which connects most near-duplicates in linear time. Nodes not connected to the hub are then
    compared only with members of other blocks that pass the bitmap filter and the sketch estimate.
    """
    hub = F.max(F.struct("centrality", "node"))["node"].alias("hub")
    families = stored(
        sets.groupBy("family").agg(hub, block_size.blocks_needed().alias("blocks"))
    )
    members = stored(
        sets.join(families, "family").withColumn(
            "block", F.expr("pmod(xxhash64(node), blocks)")
        )
    )
    hubs = members.filter("node = hub AND blocks > 1").withColumnRenamed(
        "block", "home"
    )
    replicated_hubs = (
        explode_range(hubs, "block", "0", "blocks - 1")
        .filter("block != home")
        .drop("home")
    )
    blocks_with_hub = members.unionByName(replicated_hubs).selectExpr(
        "family", "block", "node != hub AS follows", "node", "text"
    )
    representatives = find_tile_representatives(
        blocks_with_hub, ["family", "block"], similarity.links
    )
    representatives = stored(representatives.drop("block").distinct())

    edges = representatives.selectExpr("node AS a", "leader AS b")
    multi_block_nodes = representatives.join(families.filter("blocks > 1"), "family")
    unmatched = stored(
        multi_block_nodes.filter("leader != hub").select("family", "node")
    )
    if unmatched.isEmpty():
        return compute_components(edges)

    candidate_pool = members.join(unmatched.select("family").distinct(), "family")
    sketches_per_block = _SKETCHES_PER_TEXT * block_size.sets
    bitmap_filter = BitmapFilter(
        similarity.width, similarity.percent, sketch, sketches_per_block
    )
    sketches = stored(bitmap_filter.outlines(candidate_pool))
    labelled = sketches.join(
        representatives.withColumnRenamed("leader", "component"), ["family", "node"]
    )
    max_candidates = _MAX_CANDIDATES_PER_NODE
    while True:
        flagged = labelled.join(
            unmatched.selectExpr("*", "true AS seeking"), ["family", "node"], "left"
        )
        candidates = bitmap_filter.partners(
            stored(flagged.fillna(False, ["seeking"])), max_candidates + 1
        )
        nearest = top_per_group(
            candidates, ["family", "node"], ["distance", "partner"], max_candidates + 1
        )
        nearest = stored(nearest)
        edges = edges.union(
            _verify_candidate_pairs(
                nearest.filter("is_likely"), candidate_pool, similarity
            )
        )
        components = compute_components(edges)
        # Nodes with more candidates get another round, skipping those now in the same component.
        unmatched = nearest.filter(F.col("list_rank") > max_candidates).select(
            "family", "node"
        )
        if unmatched.isEmpty():
            return components
        relabelled = sketches.join(components, "node", "left")
        labelled = relabelled.withColumn("component", F.coalesce("component", "node"))
        max_candidates = 8 * max_candidates


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each ``node`` with its ranked candidates and return the verified edges."""
    tile_assignments = pairs.selectExpr(
        "family",
        "node AS seeker",
        f"list_rank div {_MAX_CANDIDATES_PER_NODE} AS part",
        "explode(array(node, partner)) AS node",
    )
    texts = sets.select("family", "node", "text")
    tiles = texts.join(stored(tile_assignments.distinct()), ["family", "node"])
    representatives = find_tile_representatives(
        tiles, ["family", "seeker", "part"], similarity.links
    )
    return stored(representatives.filter("node != leader").select("node", "leader"))


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _find_adjacency_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in the component of each row of an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
