"""Test dimension-sharded k-means against an exact-integer Python version of Lloyd's algorithm."""

import math
import random
from collections import Counter
from hashlib import sha256

import pytest

from channelkpi.llm import clustering
from channelkpi.llm.clustering import cluster_vectors, select_seeds_by_hash
from channelkpi.llm.queries import embedding_clusters
from tests.llm.embeddings import read_embeddings, make_vector_df, write_embeddings


def digest(text):
    return sha256(text.encode()).hexdigest()


def nearest(vector, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, p, strict=True)) for p in centroids
    ]
    return distances.index(min(distances)), min(distances)


def run_lloyd(rows, centroids, iterations):
    """Run Lloyd's algorithm and return the centroids and ``(vec_id, cluster, distance)`` rows."""
    for _ in range(iterations):
        members = [[] for _ in centroids]
        for _, vector in rows:
            members[nearest(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(column) // len(group) for column in zip(*group, strict=True)]
            or old_centroid
            for group, old_centroid in zip(members, centroids, strict=True)
        ]
    return centroids, [(vec_id, *nearest(vector, centroids)) for vec_id, vector in rows]


def reference_clustering(embeddings):
    rows = [
        (vec_id, [math.floor(1024 * x) for x in values])
        for vec_id, values in embeddings
        if len(values or []) == 64
        and all(x is not None and math.isfinite(x) for x in values)
    ]
    seeds = [
        vector for _, vector in sorted(rows, key=lambda row: digest(f"3:{row[0]}"))[:8]
    ]
    centroids, assignments = run_lloyd(rows, seeds, 10)
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (*row, inertias[row[1]], inertias.total(), digests[row[1]])
        for row in assignments
    ]


def make_random_rows(count, dimension, max_abs):
    rng = random.Random(max_abs)
    return [
        (n, [rng.randint(-max_abs, max_abs) for _ in range(dimension)])
        for n in range(count)
    ]


def test_embedding_clusters_matches_reference(spark, small_dir):
    result = embedding_clusters(spark, small_dir)
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,"
        "centroid_sha256:string>"
    )
    assert sorted(result.collect()) == sorted(
        reference_clustering(read_embeddings(small_dir))
    )


@pytest.mark.parametrize(
    ("largest", "shard_width"), [(1, 1), (200, 3), (2**29, 2), (50, 99)]
)
def test_result_is_exact_for_any_shard_width(spark, monkeypatch, largest, shard_width):
    monkeypatch.setattr(clustering, "_BLOCK_CELLS", 64)
    monkeypatch.setattr(clustering, "_CELLS_PER_TASK", 500)
    rows = make_random_rows(120, 5, largest)
    rows += [rows[7]] * 60
    seeds = [vector for _, vector in rows[:4]]
    result = cluster_vectors(make_vector_df(spark, rows), seeds, 3, shard_width)
    centroids, assignments = run_lloyd(rows, seeds, 3)
    assert result.centroids == centroids
    assert sorted(result.assignments.collect()) == sorted(assignments)


def test_assignments_are_exact_when_distances_overflow_int64(spark):
    int64_max = 2**63 - 1
    rows = [
        (1, [int64_max, 0]),
        (2, [int64_max, 2]),
        (3, [-int64_max - 1, 5]),
        (4, [0, 1]),
        (5, [int64_max, 10]),
    ]
    seeds = [[int64_max, 0], [int64_max, 3], [0, 0]]
    result = cluster_vectors(make_vector_df(spark, rows), seeds, 2, shard_width=1)
    centroids, assignments = run_lloyd(rows, seeds, 2)
    assert result.centroids == centroids
    expected = [
        (n, cluster, d if d <= int64_max else None) for n, cluster, d in assignments
    ]
    assert sorted(result.assignments.collect()) == expected
    assert result.inertias() == [2, 0, None]


def test_handles_ties_empty_clusters_and_invalid_rows(spark):
    valid = [(1, [0, -1]), (1, [0, -1]), (None, [-1, 0]), (2, [9, 9])]
    invalid = [(3, None), (4, [1, None]), (5, []), (6, [1, 2, 3])]
    result = cluster_vectors(
        make_vector_df(spark, valid + invalid), [[0, 0], [0, 0], [99, 99]], 1
    )
    assert result.centroids == [[2, 1], [0, 0], [99, 99]]
    assert Counter(result.assignments.collect()) == {
        (1, 1, 1): 2,
        (None, 1, 1): 1,
        (2, 0, 113): 1,
    }
    assert result.inertias() == [113, 3, 0]


def test_empty_input_keeps_initial_centroids(spark):
    result = cluster_vectors(make_vector_df(spark, []), [[1, 2]], 3)
    assert result.centroids == [[1, 2]] and result.assignments.isEmpty()


def test_seeds_are_ordered_by_id_hash(spark):
    rows = [(n, [n]) for n in range(-3, 4)]
    expected = [
        vector for n, vector in sorted(rows, key=lambda row: digest(f"5:{row[0]}"))
    ]
    vectors = make_vector_df(spark, [(None, [9]), (8, None), *rows])
    assert select_seeds_by_hash(vectors, 20, seed=5) == [*expected, [9]]


@pytest.mark.parametrize("usable", [0, 3])
def test_embedding_clusters_with_fewer_vectors_than_clusters(spark, tmp_path, usable):
    rows = [(n, [n / 7 - 0.2] * 64) for n in range(usable)]
    rows += [(10, None), (11, [0.5] * 63), (12, [math.inf] * 64), (13, [None] * 64)]
    result = embedding_clusters(spark, write_embeddings(tmp_path, rows))
    assert sorted(result.collect()) == reference_clustering(read_embeddings(tmp_path))


def test_iteration_shuffles_distances_labels_and_sums_but_not_tiles(spark):
    vectors = make_vector_df(spark, make_random_rows(200, 4, 99))
    sc = spark.sparkContext

    def count_stages(iterations):
        sc.setLocalProperty("spark.jobGroup.id", f"clustering in {iterations}")
        cluster_vectors(vectors, [[0] * 4, [9] * 4], iterations, shard_width=2)
        sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        job_ids = tracker.getJobIdsForGroup(f"clustering in {iterations}")
        return sum(len(tracker.getJobInfo(job_id).stageIds) for job_id in job_ids)

    assert count_stages(2) - count_stages(1) == 4
