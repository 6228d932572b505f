"""Tests comparing distributed operators with window functions and brute force on skewed input."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from channelkpi.functions.columns import build_sort_keys
from channelkpi.operators.components import connected_components
from channelkpi.operators.itemsets import compute_co_occurrence, find_frequent_itemsets
from channelkpi.operators.ranking import (
    top_rows,
    with_median_flag,
    with_rank,
    with_running_max,
    with_ntile,
)
from tests.support.compare import collect_by_key

SORT_ORDER = ["-value", "id"]


@pytest.fixture(params=["scattered", "spark"], ids=["many slices", "one slice"])
def skewed(request):
    spark = request.getfixturevalue(request.param)
    rng = random.Random(3)
    groups = (
        ["hot"] * 500
        + [None] * 20
        + [f"g{size}" for size in range(9) for _ in range(size)]
    )
    rows = [
        (
            row_id,
            group,
            rng.choice([None, *range(9)]),
            rng.choice([None] * 30 + [row_id]),
        )
        for row_id, group in enumerate(groups)
    ]
    return spark.createDataFrame(rows, "id int, team string, value int, event int")


def make_window(partition_keys):
    return Window.partitionBy(*partition_keys).orderBy(*build_sort_keys(SORT_ORDER))


@pytest.mark.parametrize("keys", [[], ["team"]])
def test_rank_and_group_size_match_window_functions(skewed, keys):
    group_size = F.count("*").over(Window.partitionBy(*keys))
    ranked_df = with_rank(skewed, keys, SORT_ORDER, "rank", "size")
    expected = collect_by_key(
        skewed, "id", F.row_number().over(make_window(keys)), group_size
    )
    assert collect_by_key(ranked_df, "id", "rank", "size") == expected


@pytest.mark.parametrize("tiles", [1, 3, 5])
def test_ntile_matches_window_function(skewed, tiles):
    result_df = with_ntile(skewed, ["team"], SORT_ORDER, "tile", tiles)
    expected = collect_by_key(skewed, "id", F.ntile(tiles).over(make_window(["team"])))
    assert collect_by_key(result_df, "id", "tile") == expected


def test_running_max_matches_window_function(skewed):
    result_df = with_running_max(skewed, ["team"], SORT_ORDER, ["event"])
    expected = collect_by_key(skewed, "id", F.max("event").over(make_window(["team"])))
    assert collect_by_key(result_df, "id", "event") == expected


def test_median_flagged_rows_average_to_median(skewed):
    median_rows_df = with_median_flag(skewed, ["team"], ["id"], "middle").filter(
        "middle"
    )
    ids_by_team = collect_by_key(
        skewed.groupBy("team").agg(F.collect_list("id").alias("ids")), "team", "ids"
    )
    actual = collect_by_key(
        median_rows_df.groupBy("team").agg(F.avg("id").alias("median")),
        "team",
        "median",
    )
    assert actual == {team: statistics.median(ids) for team, ids in ids_by_team.items()}


@pytest.mark.parametrize("count", [4, 1000])
def test_top_rows_matches_global_sort_in_both_directions(skewed, count):
    ids = [row.id for row in skewed.orderBy(*build_sort_keys(SORT_ORDER)).collect()]
    for from_end, expected in ((False, ids), (True, ids[::-1])):
        actual = collect_by_key(
            top_rows(skewed, SORT_ORDER, count, from_end=from_end), "list_rank", "id"
        )
        assert actual == dict(enumerate(expected[:count], 1))


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = [f"c{number}" for number in random.Random(1).sample(range(400), 400)]
    star = [f"s{number}" for number in range(300)]
    edges = [*zip(chain, chain[1:]), *[(leaf, "hub") for leaf in star]]
    edges += [("x", "y"), ("y", "x"), ("alone", "alone"), ("x", None)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {"x", "y"},
        {*star, "hub"},
        set(chain),
    ]


def test_frequent_itemsets_match_brute_force_with_per_group_min_support(spark):
    rng = random.Random(2)
    bits = [0, 1, 2, 31, 32, 62]
    subsets = [
        sum(1 << b for i, b in enumerate(bits) if mask >> i & 1)
        for mask in range(1, 64)
    ]
    baskets = [
        (rng.choice("aaaab"), rng.choice(subsets), rng.randint(1, 4))
        for _ in range(150)
    ]
    totals, support = Counter(), Counter()
    for team, items, weight in baskets:
        totals[team] += weight
        support.update(
            {(team, subset): weight for subset in subsets if subset & items == subset}
        )
    expected = {
        (team, subset, count)
        for (team, subset), count in support.items()
        if count >= 6 and 20 * count >= totals[team]
    }
    baskets_df = spark.createDataFrame(
        baskets, "team string, items bigint, weight bigint"
    )
    itemsets_df = find_frequent_itemsets(
        baskets_df, ["team"], 63, min_weight=6, min_share=0.05
    )
    assert sorted(itemsets_df.select("team", "itemset", "support").collect()) == sorted(
        expected
    )


def test_co_occurrence_counts_weighted_pairs(spark):
    baskets_df = spark.createDataFrame(
        [(0b011, 2), (0b001, 5)], "items bigint, weight bigint"
    )
    assert collect_by_key(
        compute_co_occurrence(baskets_df, [], 3), "item", "together"
    ) == {0: [7, 2, 0], 1: [2, 2, 0]}
