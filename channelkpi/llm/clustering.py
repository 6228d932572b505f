"""Lloyd's centroid clustering in exact integers, sharded by dimension.

The vectors are cut once into tiles: blocks of rows by shards of columns. A task holds tiles of one
shard, and works with that shard's slice of the centroids alone. In each round the tiles' partial
distances are added up per block, the nearest centroids go back to the tiles, and every shard
computes its own new slice. Tiles never move again, and no key is a cluster or a vector, so a
cluster or a repeated vector may hold any share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from channelkpi.llm.vectors import IS_FINITE_SQL, to_padded_matrix
from channelkpi.session import materialize, write_parquet

_INT64_MAX = np.iinfo(np.int64).max
_MAX_EXACT_DOUBLE_INT = 1 << 53

# Maximum number of cells in a tile or in a block's distance matrix.
_BLOCK_CELLS = 1 << 17
_CELLS_PER_TASK = 1 << 23


@dataclass(frozen=True)
class ClusteringResult:
    """The final centroids, and the ``cluster`` and squared ``distance`` of each ``vec_id``."""

    centroids: list[list[int]]
    assignments: DataFrame

    def inertias(self) -> list[int | None]:
        """Collect each cluster's sum of squared distances, or None if it overflows 64 bits."""
        inertia = F.expr("IF(count(distance) = count(*), try_sum(distance), NULL)")
        inertia_by_cluster = dict(
            self.assignments.groupBy("cluster").agg(inertia).collect()
        )
        return [
            inertia_by_cluster.get(cluster, 0) for cluster in range(len(self.centroids))
        ]


def select_seeds_by_hash(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """Collect the first ``count`` vectors, ordered by the SHA-256 of ``<seed>:<vec_id>``.

    Null ids sort last, and ties between duplicate ids go to the smaller vector.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    valid_df = vectors.filter(IS_FINITE_SQL).select(digest.alias("digest"), "vector")
    seeds_df = valid_df.orderBy(F.asc_nulls_last("digest"), "vector").limit(count)
    return [row.vector for row in seeds_df.collect()]


def cluster_vectors(
    vectors: DataFrame,
    seeds: Sequence[Sequence[int]],
    max_iterations: int,
    shard_width: int = 16,
) -> ClusteringResult:
    """Run up to ``max_iterations`` of k-means from ``seeds``, then assign every integer vector.

    Each vector is assigned to the nearest centroid, with ties going to the lowest index. Each
    centroid is updated to the floor of its cluster's mean, or left unchanged if the cluster is
    empty. A shard covers ``shard_width`` dimensions.

    Rows are skipped if ``vector`` is null, contains a null or differs in length from the seeds.
    All other rows are included, even with a null or duplicate ``vec_id``. Empty input or seeds
    produce no assignments. Distances that overflow 64 bits are still compared exactly, but are
    returned as null. Other columns are not read.
    """
    dimension = len(seeds[0]) if seeds else 0
    vectors_df = vectors.select("vec_id", F.col("vector").cast("array<bigint>"))
    if not dimension:
        empty_df = vectors_df.limit(0).selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance"
        )
        return ClusteringResult([], empty_df)
    shard_boundaries = range(shard_width, dimension, shard_width)
    centroid_slices = np.hsplit(np.array(seeds, np.int64), shard_boundaries)
    cells_per_row = max(min(shard_width, dimension), len(seeds))
    valid_df = vectors_df.filter(IS_FINITE_SQL).filter(F.size("vector") == dimension)
    blocks = _split_into_blocks(
        valid_df, dimension, shard_boundaries, max(_BLOCK_CELLS // cells_per_row, 1)
    )
    grid = _TileGrid(blocks, len(centroid_slices), cells_per_row)
    for _ in range(max_iterations):
        previous_slices = centroid_slices
        centroid_slices = grid.moved(centroid_slices)
        if all(map(np.array_equal, previous_slices, centroid_slices)):
            break
    assignments = write_parquet(_join_vector_ids(grid.nearest(centroid_slices), blocks))
    return ClusteringResult(np.hstack(centroid_slices).tolist(), assignments)


def _split_into_blocks(
    vectors: DataFrame, dimension: int, shard_boundaries: range, block_rows: int
) -> DataFrame:
    """Return one row per ``block``, with its ``vec_ids`` and its ``tiles`` as raw bytes.

    The checkpoint keeps the assignment of vectors to blocks stable across task retries.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                rows = batch.slice(start, block_rows)
                matrix = _downcast_ints(to_padded_matrix(rows["vector"], dimension))
                yield pa.record_batch(
                    {
                        "vec_ids": pa.ListArray.from_arrays(
                            [0, len(rows)], rows["vec_id"]
                        ),
                        "cell_type": [matrix.dtype.str],
                        "tiles": [
                            [
                                tile.tobytes()
                                for tile in np.hsplit(matrix, shard_boundaries)
                            ]
                        ],
                    }
                )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_ids array<{id_type}>, cell_type string, tiles array<binary>"
    return materialize(
        vectors.mapInArrow(build_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


class _TileGrid:
    """Checkpointed tiles keyed by ``(block, shard)``; each partition holds tiles from one shard."""

    def __init__(self, blocks: DataFrame, num_shards: int, cells_per_row: int) -> None:
        num_rows = blocks.selectExpr("nvl(sum(size(vec_ids)), 0)").first()[0]
        parallelism = blocks.sparkSession.sparkContext.defaultParallelism
        num_groups = max(
            math.ceil(num_rows * cells_per_row / _CELLS_PER_TASK),
            parallelism // num_shards,
            1,
        )

        def get_partition(key: tuple[int, int]) -> int:
            block, shard = key
            # A block id has its partition id in the upper bits and a sequence number in the lower.
            return shard * num_groups + sum(divmod(block, 1 << 33)) % num_groups

        def decode_tile(row: Row) -> tuple[tuple[int, int], np.ndarray]:
            values = np.frombuffer(row.cells, row.cell_type)
            return (row.block, row.shard), values.reshape(row.height, -1)

        self._groups = num_groups
        self._place = get_partition
        self._partitions = num_shards * num_groups
        tiles = blocks.selectExpr(
            "block",
            "size(vec_ids) AS height",
            "cell_type",
            "posexplode(tiles) AS (shard, cells)",
        )
        self._tiles = tiles.rdd.map(decode_tile).partitionBy(
            self._partitions, get_partition
        )
        self._tiles.checkpoint()
        self._tiles.count()

    def nearest(self, centroid_slices: list[np.ndarray]) -> RDD:
        """Return each row's nearest centroid index and squared distance, keyed by block."""
        dimension = sum(centroids.shape[1] for centroids in centroid_slices)

        def compute_tile_distances(
            item: tuple[tuple[int, int], np.ndarray],
        ) -> tuple[int, np.ndarray]:
            (block, shard), tile = item
            return block, _compute_partial_distances(
                tile, centroid_slices[shard], dimension
            )

        get_partition = self._place
        return (
            self._tiles.map(compute_tile_distances)
            .reduceByKey(
                _add_upcast, self._groups, lambda block: get_partition((block, 0))
            )
            .mapValues(
                lambda distances: (distances.argmin(axis=1), distances.min(axis=1))
            )
        )

    def moved(self, centroid_slices: list[np.ndarray]) -> list[np.ndarray]:
        """Run one k-means iteration and collect each shard's updated centroid slice."""
        num_shards = len(centroid_slices)
        num_clusters = len(centroid_slices[0])

        def replicate_labels(
            item: tuple[int, tuple],
        ) -> list[tuple[tuple[int, int], np.ndarray]]:
            block, (labels, _) = item
            return [
                ((block, shard), _downcast_ints(labels)) for shard in range(num_shards)
            ]

        def aggregate_tile(
            item: tuple[tuple[int, int], Iterable[np.ndarray]],
        ) -> tuple[int, np.ndarray]:
            (_, shard), labels_and_tile = item
            labels, tile = sorted(labels_and_tile, key=np.ndim)
            return shard, _compute_cluster_totals(tile, labels, num_clusters)

        def update_centroids(item: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
            shard, totals = item
            counts, sums = totals[:, :1], totals[:, 1:]
            means = np.where(
                counts > 0, sums // np.maximum(counts, 1), centroid_slices[shard]
            )
            return shard, means.astype(np.int64)

        # Co-partition the labels with the tiles so that grouping them needs no further shuffle.
        partitioning = self._partitions, self._place
        labels = (
            self.nearest(centroid_slices)
            .flatMap(replicate_labels)
            .partitionBy(*partitioning)
        )
        labelled_tiles = labels.union(self._tiles).groupByKey(*partitioning)
        updates = (
            labelled_tiles.map(aggregate_tile)
            .reduceByKey(_add_upcast, num_shards)
            .map(update_centroids)
        )
        updated_slices = updates.collectAsMap()
        updates.cleanShuffleDependencies()
        return [
            updated_slices.get(shard, previous)
            for shard, previous in enumerate(centroid_slices)
        ]


def _compute_partial_distances(
    tile: np.ndarray, centroids: np.ndarray, dimension: int
) -> np.ndarray:
    """Return the exact squared distance from each row to each centroid, within one shard.

    Uses doubles when even the sum over all shards is exactly representable, else Python integers.
    """
    use_doubles = (
        dimension * (_max_abs(tile) + _max_abs(centroids)) ** 2 < _MAX_EXACT_DOUBLE_INT
    )
    rows, centers = (
        matrix.astype(float if use_doubles else object) for matrix in (tile, centroids)
    )
    distances = (
        (rows**2).sum(axis=1)[:, None]
        - 2 * (rows @ centers.T)
        + (centers**2).sum(axis=1)
    )
    return _downcast_ints(distances) if use_doubles else distances


def _compute_cluster_totals(
    tile: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return one row per cluster: its count followed by its column sums, as Python integers."""
    dtype = np.int64 if len(tile) * _max_abs(tile) <= _INT64_MAX else object
    counts = np.bincount(labels, minlength=num_clusters)
    sorted_rows = tile[np.argsort(labels, kind="stable")].astype(dtype)
    sums = np.zeros((num_clusters, tile.shape[1]), dtype)
    sums[counts > 0] = np.add.reduceat(
        sorted_rows, (np.cumsum(counts) - counts)[counts > 0]
    )
    return np.column_stack([counts.astype(object), sums.astype(object)])


def _join_vector_ids(block_assignments: RDD, blocks: DataFrame) -> DataFrame:
    """Join each block's assignments to its vector ids, returning one row per vector."""

    def to_row(item: tuple[int, tuple]) -> tuple[int, list[int], list[int | None]]:
        block, (labels, distances) = item
        return (
            block,
            labels.tolist(),
            [d if d <= _INT64_MAX else None for d in distances.tolist()],
        )

    schema = "block bigint, cluster array<int>, distance array<bigint>"
    return (
        blocks.sparkSession.createDataFrame(
            block_assignments.map(to_row), schema, verifySchema=False
        )
        .join(blocks.selectExpr("block", "vec_ids AS vec_id"), "block")
        .selectExpr("inline(arrays_zip(vec_id, cluster, distance))")
    )


def _add_upcast(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.add(first, second, dtype=np.result_type(first, second, np.int64))


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the smallest signed dtype that can hold them."""
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -int(values.max()) - 1, -1))
    )
