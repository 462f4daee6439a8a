from itertools import combinations, pairwise
from random import Random

from pyspark.sql import functions as F

from topicrec.llm.components import connected_components
from topicrec.llm.joins import cut_into_tiles, find_edges_within_tiles


def test_merges_long_path_and_star_components_across_partitions(spark):
    path = Random(1).sample(range(-100, 200), 300)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*pairwise(path), *star, (5000, 5000)], "left long, right long"
    )
    actual = dict(connected_components(edges_df, links_per_task=100).collect())
    assert actual == {n: -100 for n in path if n != -100} | {
        leaf: 1000 for _, leaf in star
    }


def test_tiles_are_bounded_and_compare_each_pair_with_an_active_member_once(spark):
    rows = [(7, member, member < 25) for member in range(120)] + [
        (8, 0, False),
        (8, 1, False),
    ]
    members_df = spark.createDataFrame(rows, "bucket long, member long, active boolean")
    tiles_df = cut_into_tiles(members_df, F.lit(0.1))
    assert (
        tiles_df.groupBy("first_chunk", "second_chunk")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 40
    )

    def emit_all_pairs(tile, comparisons):
        return [
            (tile[i].member, other.member) for i, j in comparisons for other in tile[j:]
        ]

    pairs = sorted(
        tuple(sorted(edge))
        for edge in find_edges_within_tiles(tiles_df, emit_all_pairs).collect()
    )
    assert pairs == [pair for pair in combinations(range(120), 2) if pair[0] < 25]
