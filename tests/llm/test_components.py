import random
from collections import Counter, defaultdict
from itertools import combinations

from meterflow.llm.components import connected_components, merge_components
from meterflow.llm.tiles import open_tiles
from tests.llm.corpora import find_connected_components, create_df


def test_labels_chain_star_and_random_components_with_min_node_id(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-5, n) for n in range(1000, 1200)]
        + [(2**63 - 1, 2**63 - 1)]
    )
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(130)]
    actual = connected_components(create_df(spark, edges, "a long, b long")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        find_connected_components({n for edge in edges for n in edge}, edges).items()
    )


def test_new_edges_merge_components_and_isolated_nodes(spark):
    components_df = create_df(
        spark,
        [(3, 3), (4, 3), (5, 5), (6, 5), (8, 8), (9, 8)],
        "node long, component long",
    )
    merged_df = merge_components(
        components_df, create_df(spark, [(3, 5), (1, 5)], "a long, b long")
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        (1, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (8, 8),
        (9, 8),
    ]


def test_tiles_are_bounded_and_cover_each_unconnected_pair_once(spark):
    members = [(1, node, 1) for node in range(230)] + [
        (2, node, 1) for node in range(200)
    ]
    components_df = create_df(
        spark, [(node, 0) for node in range(200)], "node long, component long"
    )
    tiles = defaultdict(list)
    for row in open_tiles(
        create_df(spark, members, "group long, node long, weight long"),
        components_df,
        10,
    ).collect():
        tiles[row.group, row.first_block, row.second_block].append(row)
    pair_counts = Counter(
        (min(left.node, right.node), max(left.node, right.node))
        for (_, first_block, second_block), rows in tiles.items()
        for left, right in combinations(rows, 2)
        if first_block == second_block or left.block != right.block
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(230), 2) if pair[1] >= 200
    )
    assert max(map(len, tiles.values())) < 40
